"""Process a large batch of an ordered stream in time ranges, committing each separately."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmon.functions.clock import epoch_minute
from textmon.sources.storage import Location
from textmon.sources.workspace import resolve_output_folder
from textmon.streaming.runner import StreamOptions

# A step ID encodes the batch ID and the step's first minute. 2^32 minutes span about 8000 years.
_MINUTE_ID_RANGE = 1 << 32

BatchHandler = Callable[[DataFrame, int], None]


def split_into_time_steps(
    handler: BatchHandler,
    options: StreamOptions,
    get_boundaries: Callable[[], Iterable[int]] = tuple,
) -> BatchHandler:
    """Wrap ``handler`` to split each batch into minute-aligned steps, each handled as a batch.

    A step ends once it reaches ``options.rows_per_step`` rows, and before each minute returned by
    ``get_boundaries``. Step IDs increase monotonically and are stable when a batch is replayed.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        minute = epoch_minute("ts")
        step_starts = _compute_step_starts(
            batch_df.groupBy(minute).count().collect(), options, list(get_boundaries())
        )
        step_ids = [
            batch_id * _MINUTE_ID_RANGE + _MINUTE_ID_RANGE // 2 + start
            for start in step_starts
        ]
        if len(step_starts) < 2:
            for step_id in step_ids:
                handler(batch_df, step_id)
            return
        staging_dir = resolve_output_folder(spark, None, "backlog")
        step_col = F.size(
            F.filter(F.lit(step_starts[1:]), lambda start: start <= minute)
        )
        try:
            batch_df.withColumn("step", step_col).write.parquet(
                staging_dir, partitionBy="step"
            )
            for step_index, step_id in enumerate(step_ids):
                handler(
                    spark.read.schema(batch_df.schema).parquet(
                        f"{staging_dir}/step={step_index}"
                    ),
                    step_id,
                )
        finally:
            Location(spark, staging_dir).remove()

    return handle_batch


def _compute_step_starts(
    minute_counts: list[tuple[int, int]], options: StreamOptions, boundaries: list[int]
) -> list[int]:
    step_starts, n_rows = [], options.rows_per_step
    for minute, count in sorted(minute_counts):
        if n_rows >= options.rows_per_step or any(
            step_starts[-1] < boundary <= minute for boundary in boundaries
        ):
            step_starts.append(minute)
            n_rows = 0
        n_rows += count
    return step_starts
