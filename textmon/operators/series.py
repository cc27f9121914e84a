"""Time series aggregations over sliding windows.

Windows end on a multiple of the step and cover (start, end]. Empty windows produce no row. Entries
are pre-aggregated per step before being exploded into overlapping windows, so the cost per entry
does not grow with the window length.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from textmon.functions.clock import MICROS_PER_MINUTE, TimeRange, add_minutes, ceil_time


def sum_by_tumbling_window(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], step: int = 1
) -> DataFrame:
    """Sum ``measures`` over tumbling windows of ``step`` minutes. Supports streaming DataFrames."""
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return df.groupBy(*keys, ceil_time("ts", step).alias("window_end")).agg(*sums)


def group_by_sliding_window(
    totals_df: DataFrame, keys: Sequence[str], minutes: Column | int, step: int = 1
) -> GroupedData:
    """Group the output of ``sum_by_tumbling_window`` into sliding windows of length ``minutes``.

    ``minutes`` must be a multiple of ``step``. Aggregates can use the ``age`` column: the minutes
    from the end of a row's step to the end of the window.
    """
    if isinstance(minutes, int) and (minutes < step or minutes % step):
        raise ValueError(
            f"a window of {minutes} minutes is no multiple of the step {step}"
        )
    ages = F.explode(F.sequence(F.lit(0), F.lit(minutes) - step, F.lit(step)))
    exploded_df = totals_df.withColumn("age", ages)
    return exploded_df.groupBy(
        *keys, add_minutes("window_end", F.col("age")).alias("window_end")
    )


def recent_rate(count_col: str, minutes: int) -> Column:
    """Return the per-second rate over a window's last ``minutes``.

    Use as an aggregate expression with ``group_by_sliding_window``.
    """
    return F.sum(F.when(F.col("age") < minutes, F.col(count_col))) / (60 * minutes)


def count_over_time(
    df: DataFrame, keys: Sequence[str], minutes: int, step: int = 1
) -> DataFrame:
    """Return the entry count (``n_entries``) and rate (``per_second``) per sliding window."""
    totals_df = sum_by_tumbling_window(df, keys, {"n": F.lit(1)}, step)
    return group_by_sliding_window(totals_df, keys, minutes, step).agg(
        F.sum("n").alias("n_entries"), recent_rate("n", minutes).alias("per_second")
    )


def mean_over_time(
    df: DataFrame, keys: Sequence[str], value_col: str, minutes: int, step: int = 1
) -> DataFrame:
    """Return the count (``n_values``) and mean (``mean_value``) of non-null values per window."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    totals_df = sum_by_tumbling_window(
        non_null_df, keys, {"n": F.lit(1), "total": F.col(value_col)}, step
    )
    return group_by_sliding_window(totals_df, keys, minutes, step).agg(
        F.sum("n").alias("n_values"), (F.sum("total") / F.sum("n")).alias("mean_value")
    )


def get_latest_window_counts(
    totals_df: DataFrame, keys: Sequence[str], minutes: Column, now: Column
) -> DataFrame:
    """Return the count of each group's latest non-empty sliding window ending at or before ``now``.

    ``totals_df`` holds per-minute counts ``n`` up to ``now``. Earlier windows are never computed.
    """
    latest_minute = F.max("window_end").over(Window.partitionBy(*keys))
    with_end_df = totals_df.withColumn(
        "_end", F.least(add_minutes(latest_minute, minutes - 1), now)
    )
    in_window_df = with_end_df.filter(
        F.col("window_end") > add_minutes("_end", -minutes)
    )
    return in_window_df.groupBy(*keys, F.col("_end").alias("window_end")).agg(
        F.sum("n").alias("n_entries")
    )


def get_minute_range(df: DataFrame, period: TimeRange = TimeRange()) -> range:
    """Return the end of every minute in ``period``, in epoch seconds.

    An unbounded start or end defaults to the minute of the first or last entry, respectively.
    """
    if period.start is None or period.end is None:
        bounds = [
            F.unix_seconds(ceil_time(agg_func("ts"))) for agg_func in (F.min, F.max)
        ]
        first, last = df.agg(*bounds).first()
    if period.start is not None:
        first = (period.start // MICROS_PER_MINUTE + 1) * 60
    if period.end is not None:
        last = period.end // MICROS_PER_MINUTE * 60
    return range(0) if first is None or last is None else range(first, last + 1, 60)
