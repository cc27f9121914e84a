"""Operator-scoped intermediate tables, written to shared storage to survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from textmon.sources.storage import Location
from textmon.sources.workspace import resolve_output_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager for a temporary directory. Checkpoint any result needed after it exits."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._folder = resolve_output_folder(spark, None, job_name)
        self._tables: list[DataFrame] = []
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        for df in self._cached:
            df.unpersist()
        Location(self._spark, self._folder).remove()

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until exit. Use for data that is cheap to reread after executor loss."""
        self._cached.append(df.persist())
        return df

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and clean up its upstream shuffle files."""
        path = f"{self._folder}/{len(self._tables)}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        self._tables.append(self._spark.read.schema(df.schema).parquet(path))
        return self._tables[-1]

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``table`` before exit. Other DataFrames are ignored."""
        for index, scratch_table in enumerate(self._tables):
            if any(scratch_table is table for table in tables):
                Location(self._spark, f"{self._folder}/{index}").remove()
