"""Input table schemas and readers. Each table is a file or folder ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from textmon.errors import SchemaError
from textmon.sources.storage import Location

SCHEMAS = {
    "reviews": "review_id bigint, split string, text string, label int",
    "messages": "message_id bigint, split string, text string, label string",
    "file_lines": "line_id bigint, folder string, file_id bigint, line_no int, line string",
    "model_terms": "term string, idf double, coefficient double",
    "holdout_scores": (
        "score_id bigint, task string, model_name string, example_id bigint, probability double"
    ),
    "api_requests": (
        "request_id bigint, ts timestamp, service string, replica_id bigint, endpoint string, "
        "body string"
    ),
    "api_responses": (
        "response_id bigint, task string, example_id bigint, http_status int, body string"
    ),
    "monitor_feed": (
        "record_id bigint, ts timestamp, service string, replica_id bigint, kind string, "
        "probability double, label int"
    ),
    "feature_samples": (
        "sample_id bigint, detector_id bigint, side string, numeric_features array<double>, "
        "category_features array<string>"
    ),
    "container_logs": (
        "entry_id bigint, ts timestamp, container string, log_stream string, line string"
    ),
    "tracking_runs": (
        "run_id string, experiment_id bigint, start_ms bigint, tags map<string,string>, "
        "batches array<struct<epoch:int,n_rows:int,loss:double,n_correct:int>>"
    ),
    "deployments": (
        "deployment_id bigint, experiment_id bigint, service string, run_id string, "
        "run_start_ms bigint, downloaded_at string"
    ),
    "model_releases": (
        "release_id bigint, released_at timestamp, run_id string, package_id bigint, n_rows bigint"
    ),
    "model_packages": (
        "row_id bigint, package_id bigint, term string, idf double, coefficient double"
    ),
}

ROW_GROUP_BYTES = 64 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``reviews`` or ``messages``, partitioned for text processing.

    A scan cannot split a Parquet row group, so a table with fewer row groups than the cluster has
    cores is repartitioned by its ID column. Larger tables keep the scan's partitioning.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        Location(spark, table_path(data_dir, name)).total_bytes()
        < parallelism * ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: int
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    if not Location(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # Use a glob so that the path can be either a single file or a folder.
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}")


def require_columns(
    actual: Mapping[str, Iterable[str]], required: Iterable[str]
) -> None:
    """Raise a single ``SchemaError`` listing any required columns missing from each table."""
    missing = {
        table: sorted(set(required) - set(cols)) for table, cols in actual.items()
    }
    errors = [
        f"{table} lacks {', '.join(cols)}" for table, cols in missing.items() if cols
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def validate_stored_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaError`` unless the files have all declared columns with compatible types.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    stored = spark.read.parquet(table_path(data_dir, name)).schema
    declared = StructType.fromDDL(SCHEMAS[name])
    require_columns({name: stored.names}, declared.names)
    errors = []
    for column in declared.names:
        actual = stored[column].dataType
        expected = declared[column].dataType
        if actual != expected and not _is_narrower_integer(actual, expected):
            errors.append(
                f"{column} is {actual.simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise SchemaError(f"in {name}, " + "; ".join(errors))


def _is_narrower_integer(actual: object, expected: object) -> bool:
    types_by_width = ["tinyint", "smallint", "int", "bigint"]
    if not (isinstance(actual, IntegralType) and isinstance(expected, IntegralType)):
        return False
    return types_by_width.index(actual.simpleString()) < types_by_width.index(
        expected.simpleString()
    )
