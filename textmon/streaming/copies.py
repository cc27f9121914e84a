"""Exact stream deduplication with a bounded state store.

Spark keeps the IDs of recent rows in state and evicts them as the watermark advances. By default it
would then drop all late rows. Here they take a separate path and are checked against ``seen``, a
narrow Parquet table of all IDs partitioned by hour. Only the late rows' partitions are read.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.clock import MICROS_PER_MINUTE, time_literal
from textmon.sources.hourly import HourlyPartitionedTable
from textmon.sources.storage import commit_manifest, read_latest_manifest
from textmon.sources.workspace import checkpoint
from textmon.streaming.runner import StreamOptions, run_stream


def run_deduplicated_stream(
    stream_df: DataFrame,
    id_cols: Sequence[str],
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
) -> None:
    """Run a stream like ``run_stream``, keeping only the first row per ``ts`` and ``id_cols``.

    Batches are checkpointed, so they can be read repeatedly. A replayed batch has the same rows.
    """
    spark, key_cols = stream_df.sparkSession, ["ts", *id_cols]
    delay_minutes = _resolve_watermark_delay(
        spark, f"{folder}/seen", options.watermark_minutes
    )

    def to_seen_rows(df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(*key_cols, F.lit(batch_id).cast("bigint").alias("batch"))

    seen = HourlyPartitionedTable(
        spark, f"{folder}/seen", to_seen_rows(stream_df, 0).schema, id_cols
    )
    max_ts = seen.newest() or 0

    def deduplicate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal max_ts
        # Spark's watermark starts at the epoch and never exceeds this cutoff, so it cannot have
        # dropped any row with a later timestamp.
        is_late = F.col("ts") <= time_literal(
            max(max_ts - delay_minutes * MICROS_PER_MINUTE, 0)
        )
        routed_df = batch_df.select("row.*", "_through_state").filter(
            F.col("_through_state") != is_late
        )
        df = checkpoint(routed_df.drop("_through_state"))
        batch_max_ts, n_late = df.agg(
            F.unix_micros(F.max("ts")), F.count_if(is_late)
        ).first()
        if batch_max_ts is None:
            return
        if n_late:
            unseen_df = seen.without_stored(
                df.filter(is_late), among=F.col("batch") < batch_id
            )
            df = df.filter(~is_late).unionByName(checkpoint(unseen_df.distinct()))
        # A replay ignores IDs from its own batch, so they can be written while it is processed.
        with ThreadPoolExecutor(max_workers=1) as pool:
            append_future = pool.submit(seen.append, to_seen_rows(df, batch_id))
            process_batch(df, batch_id)
            append_future.result()
        max_ts = max(max_ts, batch_max_ts)

    # Both paths reuse this shuffle, so the source is scanned and parsed only once.
    watermarked_df = stream_df.withWatermark(
        "ts", f"{delay_minutes} minutes"
    ).repartition(*key_cols)
    deduped_df = watermarked_df.dropDuplicates(key_cols).select(
        F.struct("*"), F.lit(True)
    )
    combined_df = deduped_df.union(watermarked_df.select(F.struct("*"), F.lit(False)))
    run_stream(
        combined_df.toDF("row", "_through_state"),
        deduplicate_and_process,
        folder,
        options,
    )


def _resolve_watermark_delay(spark: SparkSession, folder: str, minutes: int) -> int:
    """Return the smaller of the requested and stored watermark delays, persisting any change.

    A watermark never moves backwards, so a resumed stream can shorten its delay but not extend it.
    """
    manifest = read_latest_manifest(spark, folder)
    if manifest and manifest["watermark_minutes"] <= minutes:
        return manifest["watermark_minutes"]
    commit_manifest(spark, folder, {"watermark_minutes": minutes})
    return minutes
