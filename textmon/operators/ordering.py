"""Running totals, row numbers and top-N rows within groups that may be too large for one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

# Groups known to have at most this many rows are sorted in a single task.
MAX_ROWS_PER_GROUP = 1_000_000
MAX_CANDIDATES = 4_000_000
MIN_ROWS_PER_SLICE = 100_000
SAMPLES_PER_SLICE = 50

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
    restart: Column | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add per-group running totals of non-negative ``measures``.

    ``order_by`` must be ascending and have no ties within a group.

    For each measure ``x``, adds ``x`` (the sum up to and including the current row) and ``x_total``
    (the group total). If ``restart`` is given, also adds ``x_since_restart``, the sum accumulated
    after the latest row where ``restart`` is true.

    A window over ``keys`` processes each group in a single task, so it is used only when
    ``largest_group`` is known to be small. Otherwise the rows are range-partitioned into slices of
    roughly equal size, so a large group spans many partitions. Each partition is summed
    independently and then offset by the totals of the preceding partitions.
    """
    if keys and largest_group is not None and largest_group <= MAX_ROWS_PER_GROUP:
        totals_df = _compute_window_totals(df, keys, order_by, measures, restart)
    else:
        totals_df = _compute_range_partitioned_totals(
            df, keys, order_by, measures, restart
        )
    output_cols = []
    for name in measures:
        output_cols += [name, f"{name}_total"]
        if restart is not None:
            since_restart = F.col(name) - F.coalesce(f"_{name}_mark", F.lit(0))
            output_cols.append(since_restart.alias(f"{name}_since_restart"))
    return totals_df.select(*df.columns, *output_cols)


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, for groups of any size."""
    return add_running_totals(df, keys, order_by, {name: F.lit(1)}).drop(
        f"{name}_total"
    )


def top_n_rows(
    df: DataFrame, order_by: SortOrder, n: int, row_id: str | None = None
) -> DataFrame:
    """Return the top ``n`` rows without a global sort.

    Each partition sends its local top ``n`` to a single final task, so the partition count is capped
    to bound that task's input. If ``order_by`` depends only on the unique ``row_id``, pass it to
    rank just the ids and fetch the full rows with a semi join.
    """
    if row_id:
        top_ids_df = top_n_rows(df.select(row_id), order_by, n)
        return df.join(
            F.broadcast(top_ids_df) if n <= MAX_CANDIDATES else top_ids_df,
            row_id,
            "semi",
        )
    return (
        df.coalesce(math.ceil(MAX_CANDIDATES / max(n, 1))).orderBy(*order_by).limit(n)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str,
    copies: bool = False,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Each partition is first reduced to its local top rows, so no task has to rank an entire group.
    Spark does this automatically for small ``n``. If too many candidates would remain, an
    intermediate ranking stage is added. With ``copies``, tied rows are assumed to be duplicates and
    count once; only rows that pass the local filter are deduplicated.
    """

    def filter_top_n(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_function = F.dense_rank() if copies else F.row_number()
        rank = rank_function.over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        top_df = candidates_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
        return top_df.distinct() if copies else top_df

    conf = df.sparkSession.conf
    partition_id = F.spark_partition_id()
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    bucket_exprs = []
    if copies or n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket_exprs.append(partition_id)
    if n * n_partitions > MAX_ROWS_PER_GROUP:
        bucket_exprs.append(partition_id % math.isqrt(n_partitions))
    for bucket_expr in bucket_exprs:
        df = filter_top_n(df.withColumn("_heat", bucket_expr), *keys, "_heat").drop(
            "_heat"
        )
    return filter_top_n(df, *keys)


def _compute_window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
    restart: Column | None,
) -> DataFrame:
    """Add ``x``, ``x_total`` and, with ``restart``, ``_x_mark`` (``x`` at the latest restart)."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(*_CUMULATIVE_FRAME)
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    totals_df = df.select(
        "*",
        *[
            F.sum(measure).over(running_window).alias(name)
            for name, measure in measures.items()
        ],
        *[
            F.sum(measure).over(full_window).alias(f"{name}_total")
            for name, measure in measures.items()
        ],
    )
    if restart is None:
        return totals_df
    restart_totals = {
        f"_{name}_mark": F.max(F.when(restart, F.col(name))).over(running_window)
        for name in measures
    }
    return totals_df.withColumns(restart_totals)


def _compute_range_partitioned_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Column],
    restart: Column | None,
) -> DataFrame:
    df.persist()
    try:
        n_partitions, partition_id = _assign_range_partitions(
            df, F.struct(*keys, *order_by)
        )
        partitioned_df = df.withColumn("_slice", partition_id).repartitionById(
            n_partitions, "_slice"
        )
        local_totals_df = checkpoint(
            _compute_window_totals(
                partitioned_df, [*keys, "_slice"], order_by, measures, restart
            )
        )
    finally:
        df.unpersist()
    if n_partitions == 1:
        return local_totals_df

    # Only the first and last group of a partition can span other partitions, so there are at most
    # two offset rows per partition, regardless of data size.
    offsets_df = checkpoint(
        _compute_partition_offsets(
            local_totals_df, keys, list(measures), with_marks=restart is not None
        )
    )
    adjusted_cols = {}
    for name in measures:
        offset = F.coalesce(f"_{name}_before", F.lit(0))
        adjusted_cols[name] = offset + F.col(name)
        adjusted_cols[f"{name}_total"] = F.coalesce(f"_{name}_overall", f"{name}_total")
        if restart is not None:
            mark_col = f"_{name}_mark"
            adjusted_cols[mark_col] = F.coalesce(
                offset + F.col(mark_col), f"{mark_col}_before"
            )
    keyed_df = local_totals_df.withColumn("_piece", F.struct(*keys, "_slice"))
    return keyed_df.join(F.broadcast(offsets_df), "_piece", "left").withColumns(
        adjusted_cols
    )


def _assign_range_partitions(df: DataFrame, sort_key: Column) -> tuple[int, Column]:
    """Return the partition count and a partition id expression for range partitioning by ``sort_key``.

    With Spark's built-in range partitioning, a later window would not know that each range is in one
    partition and would shuffle again. The boundaries come from a sample whose size depends only on
    the partition count.
    """
    n_rows = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(n_rows // MIN_ROWS_PER_SLICE, shuffle_partitions)
    if n_partitions < 2:
        return 1, F.lit(0)
    sample_modulus = max(n_rows // (n_partitions * SAMPLES_PER_SLICE), 1)
    sampled_keys_df = df.select(sort_key.alias("place")).filter(
        F.xxhash64("place") % sample_modulus == 0
    )
    sorted_sample_df = sampled_keys_df.agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    boundary_indices = F.sequence(F.lit(1).cast("long"), F.lit(n_partitions - 1))
    quantiles = F.transform(
        boundary_indices,
        lambda i: F.get("places", (i * F.size("places") / n_partitions).cast("int")),
    )
    bounds_json = sorted_sample_df.select(F.to_json(quantiles)).first()[0]
    bounds = F.sort_array(
        F.from_json(F.lit(bounds_json), sorted_sample_df.schema["places"].dataType)
    )

    def bisect(key: Column) -> Column:
        steps = F.lit([1 << bit for bit in reversed(range(n_partitions.bit_length()))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: F.when(
                key >= F.get(bounds, acc + step - 1), acc + step
            ).otherwise(acc),
        )

    return n_partitions, let(sort_key, bisect)


def _compute_partition_offsets(
    local_totals_df: DataFrame,
    keys: Sequence[str],
    measure_names: Sequence[str],
    with_marks: bool,
) -> DataFrame:
    """Compute per-partition offsets and overall totals for groups that span multiple partitions."""
    agg_exprs = [F.max(f"{name}_total").alias(name) for name in measure_names]
    if with_marks:
        agg_exprs += [
            F.max(f"_{name}_mark").alias(f"_{name}_mark") for name in measure_names
        ]
    partition_totals_df = local_totals_df.groupBy(*keys, "_slice").agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = window.rowsBetween(*_PRECEDING_FRAME)
    full_window = window.rowsBetween(*_UNBOUNDED_FRAME)
    offset_cols = {
        "_piece": F.struct(*keys, "_slice"),
        "_n_pieces": F.count("*").over(full_window),
    }
    for name in measure_names:
        offset = F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        offset_cols[f"_{name}_before"] = offset
        offset_cols[f"_{name}_overall"] = F.sum(name).over(full_window)
        if with_marks:
            offset_cols[f"_{name}_mark_before"] = F.max(
                offset + F.col(f"_{name}_mark")
            ).over(preceding_window)
    columns = [column.alias(name) for name, column in offset_cols.items()]
    return partition_totals_df.select(*columns).filter("_n_pieces > 1")
