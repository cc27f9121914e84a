"""Ingest raw text files into the ``file_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.operators.ordering import add_running_totals


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path/<folder>/<file>`` into ``file_lines`` rows. Large files are read in parallel.

    ``line_id`` is sequential across all files in name order. ``file_id`` is a hash of
    ``<folder>/<file>``.
    """
    lines_df = spark.read.text(f"{path}/*/*").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    order_cols = ["block", "place"]
    numbered_df = add_running_totals(
        lines_df, ["file"], order_cols, {"line_no": F.lit(1)}
    )
    with_ids_df = add_running_totals(
        numbered_df, [], ["file", "line_no"], {"line_id": F.lit(1)}
    )
    return with_ids_df.select(
        "line_id",
        F.element_at(F.split("file", "/"), -2).alias("folder"),
        F.xxhash64(F.substring_index("file", "/", -2)).alias("file_id"),
        F.col("line_no").cast("int"),
        "line",
    )
