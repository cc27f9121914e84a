"""Single-pass approximate aggregations whose shuffle size does not grow with cardinality."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.sources.workspace import checkpoint

_TOKENS_PER_MERGE = 1_000_000


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles of ``column`` within ``rank_error``, one row per group and ``percent``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = df.groupBy(*keys).agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(column, probabilities, round(1 / rank_error)).alias(column),
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), column)
    return estimates_df.select(*keys, "n_values", F.inline(percentile_pairs))


def approximate_distinct(column: str) -> Column:
    """Estimate the distinct count with HyperLogLog (2^14 registers, 0.8% standard error)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, 14))


def find_frequent_tokens(
    texts: DataFrame, min_support: float, max_error: float
) -> DataFrame:
    """Find heavy hitters in the ``tokens`` array column by merging Misra-Gries summaries.

    Given N tokens in total, every token occurring at least ``min_support * N`` times is reported,
    and none occurring fewer than ``(min_support - max_error) * N`` times. Frequencies are
    underestimated by at most ``max_error * N``.
    """
    capacity = int(2 / max_error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _summarise_tokens(batches, capacity).to_batches()

    summaries_df = texts.select("tokens").mapInArrow(
        summarise_partition, "token string, frequency bigint"
    )
    merged_df = checkpoint(
        summaries_df.groupBy("token").agg(F.sum("frequency").alias("frequency"))
    )
    total = merged_df.agg(F.sum("frequency")).first()[0] or 0
    is_frequent = F.col("token").isNotNull() & (
        F.col("frequency") > (min_support - max_error) * total
    )
    return merged_df.filter(is_frequent).withColumn(
        "total_tokens", F.lit(total).cast("long")
    )


def _summarise_tokens(batches: Iterator[pa.RecordBatch], capacity: int) -> pa.Table:
    """Return at most ``capacity`` token counters, plus a null-token row for the discarded counts."""
    schema = pa.schema([("token", pa.string()), ("frequency", pa.int64())])
    partial_counts, total = [schema.empty_table()], 0
    for batch in batches:
        tokens = batch.column(0).flatten()
        total += len(tokens)
        partial_counts.append(
            pa.table(pc.value_counts(tokens).flatten(), schema=schema)
        )
        if sum(map(len, partial_counts)) > _TOKENS_PER_MERGE:
            partial_counts = [_merge_counters(partial_counts, capacity)]
    counters = _merge_counters(partial_counts, capacity)
    remainder = total - pc.sum(counters["frequency"], min_count=0).as_py()
    return pa.concat_tables([counters, pa.table([[None], [remainder]], schema=schema)])


def _merge_counters(partial_counts: list[pa.Table], capacity: int) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("token", use_threads=False)
    sums = grouped.aggregate([("frequency", "sum")]).sort_by(
        [("frequency_sum", "descending")]
    )
    counts = sums["frequency_sum"]
    if len(counts) > capacity:
        counts = pc.subtract(counts, counts[capacity])
    return pa.table([sums["token"], counts], schema=partial_counts[0].schema).filter(
        pc.greater(counts, 0)
    )
