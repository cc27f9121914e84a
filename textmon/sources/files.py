"""Read and write the Parquet, CSV and JSON Lines files passed between pipeline stages."""

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable (one task per file), so cap their size.
_CSV_RECORDS_PER_FILE = 200_000


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_splits(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` in one pass, partitioned by ``split``, and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy="split"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Overwrite the text files at ``path`` with one ``line`` per row."""
    df.select(line).write.mode("overwrite").text(path)


def append_run_lines(df: DataFrame, line: Column, path: str) -> None:
    """Append one ``line`` per row as text files in a new ``run`` partition under ``path``."""
    run_timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    df.select(line).write.text(f"{path}/run={run_timestamp}-{uuid.uuid4().hex[:8]}")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV files at ``path``, writing empty strings as ``""`` and nulls as empty fields."""
    writer = df.write.mode("overwrite").option(
        "maxRecordsPerFile", _CSV_RECORDS_PER_FILE
    )
    writer.options(**_CSV_DIALECT).csv(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV with ``schema``, preserving line breaks and distinguishing empty strings from nulls.

    The read fails if a file's header does not match the schema.
    """
    # Spark converts any value equal to nullValue to null, which by default includes quoted empty
    # strings. With a sentinel that matches no value, only unquoted empty fields become null.
    return spark.read.options(**_CSV_DIALECT).csv(
        path, schema, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )


def read_csv_by_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in the CSV header, using types from ``schema`` and defaulting to string."""
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    header = spark.read.options(**_CSV_DIALECT).csv(path, multiLine=True).columns
    fields = [
        StructField(name, column_types.get(name, StringType())) for name in header
    ]
    return read_csv(spark, path, StructType(fields))
