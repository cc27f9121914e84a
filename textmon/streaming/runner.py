"""Shared streaming utilities: trigger configuration and idempotent batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from textmon.session import temporary_setting
from textmon.sources.files import write_lines, write_parquet
from textmon.sources.storage import Location
from textmon.sources.tables import stream_table

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and watermark options for a stream.

    Without ``poll_seconds``, the stream processes the available files and stops; with it, the
    stream polls for new files at that interval until stopped. Streams that require event-time
    order commit a backlog in steps of about ``rows_per_step`` rows.

    Late rows are never dropped. ``watermark_minutes`` only controls how long, in event time, IDs
    stay in the state store; rows that arrive later than that are deduplicated against a table.
    """

    max_files_per_batch: int | None = None
    poll_seconds: int | None = None
    rows_per_step: int = 100_000_000
    watermark_minutes: int = 60


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    options: StreamOptions,
    ordered: bool = False,
) -> DataFrame:
    """Read a table as a stream, splitting a large backlog into multiple micro-batches.

    With ``ordered``, all pending files are read as one batch, because backlog files may not be in
    event-time order; the job then splits that batch by time. Setting ``max_files_per_batch``
    overrides this and assumes the files are already in order.
    """
    rate_limits = {}
    if options.max_files_per_batch:
        rate_limits["maxFilesPerTrigger"] = options.max_files_per_batch
    elif not ordered:
        rate_limits["maxBytesPerTrigger"] = (
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    return stream_table(spark, data_dir, table_name, **rate_limits)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
    output_mode: str = "append",
) -> None:
    """Run ``process_batch`` on each micro-batch, checkpointing progress under ``folder``.

    A restart may replay the last batch with the same ID, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if options.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.poll_seconds} seconds")
    # No output waits on a watermark, so state eviction can be deferred to the next non-empty batch.
    with temporary_setting(stream.sparkSession, _NO_DATA_BATCHES_SETTING, "false"):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a batch to the table at ``path`` and read it back. A replay overwrites its partition."""
    return write_parquet(df, f"{path}/batch={batch_id}")


def append_lines(df: DataFrame, line: Column, path: str, batch_id: int) -> None:
    """Append a batch as text files under ``path``. A replay overwrites its partition."""
    write_lines(df, line, f"{path}/batch={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return all rows written by ``append_rows``, or an empty DataFrame if there are none."""
    paths = [path] if Location(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")
