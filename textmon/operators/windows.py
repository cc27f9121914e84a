"""Count-based windows: the last N items of each key since its last reset.

Spark's built-in windows are time-based. These operators are count-based and never process a hot
key's entire history in a single task. They operate on *records*: rows with a ``role`` column. Only
``essentials`` accepts duplicate records.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from textmon.operators.lookups import skew_safe_join
from textmon.operators.ordering import add_running_totals, top_n_per_group
from textmon.sources.workspace import checkpoint

# An item is added to the window, a reset clears it, and a check queries its contents. Other records
# only indicate that their key exists.
ITEM = "item"
RESET = "reset"
CHECK = "check"
OTHER = "other"


def has_role(*roles: str) -> Column:
    return F.col("role").isin(*roles)


@dataclass(frozen=True)
class CountWindow:
    """Windows of ``size`` items per ``keys``; records are ordered by ``ts``, then ``record_id``."""

    keys: tuple[str, ...]
    record_id: str
    size: int

    @property
    def order(self) -> list[str]:
        return ["ts", self.record_id]

    def essentials(self, records: DataFrame) -> DataFrame:
        """Compact ``records`` to the state needed for each key's current and future windows.

        Retains the items in the window, the reset that bounds it, and the latest record of any
        other role. Evicted records can never re-enter, so compacting the previous state with new
        records is equivalent to compacting the full history, regardless of arrival order.
        """
        flagged = records.withColumn("_shapes_window", has_role(ITEM, RESET))
        keys = [*self.keys, "_shapes_window"]
        recent = top_n_per_group(
            flagged, keys, self._newest_first(), self.size, "_age", copies=True
        )
        newer_rows = (
            Window.partitionBy(*keys)
            .orderBy("_age")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_evicted = F.count_if(~has_role(ITEM)).over(newer_rows) > 0
        return (
            recent.withColumn("_cut_off", is_evicted)
            .filter("not _cut_off")
            .select(*records.columns)
        )

    def newest(self, records: DataFrame) -> DataFrame:
        """Return the latest record for each key."""
        return top_n_per_group(
            records, self.keys, self._newest_first(), 1, "_age"
        ).drop("_age")

    def latest_items(self, state: DataFrame) -> DataFrame:
        """Return the current windows' items with ``position`` (1 is oldest) and ``window_size``."""
        oldest_first = self._per_key().orderBy(*self.order)
        return state.filter(has_role(ITEM)).withColumns(
            {
                "position": F.row_number().over(oldest_first),
                "window_size": F.count("*").over(self._per_key()),
            }
        )

    def latest_sizes(self, state: DataFrame) -> DataFrame:
        """Return the current ``window_size`` for each key, including keys with an empty window."""
        return state.groupBy(*self.keys).agg(
            F.count_if(has_role(ITEM)).alias("window_size")
        )

    def count_items(
        self, records: DataFrame, measures: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add the per-key running item counts ``seen`` and ``seen_since_restart``.

        Any additional ``measures`` get running totals in the same way.
        """
        measures = {"seen": has_role(ITEM).cast("long"), **(measures or {})}
        return add_running_totals(
            records, self.keys, self.order, measures, has_role(RESET)
        )

    def with_sizes(self, running_counts: DataFrame) -> DataFrame:
        """Add the ``window_size`` after each record to the output of ``count_items``."""
        return running_counts.withColumn(
            "window_size", F.least("seen_since_restart", F.lit(self.size))
        )

    def checks(self, running_counts: DataFrame) -> DataFrame:
        """Return the check records from ``count_items``, with the ``window_size`` at each check."""
        checks = self.with_sizes(running_counts.filter(has_role(CHECK)))
        return checks.select(self.record_id, "ts", *self.keys, "seen", "window_size")

    def with_sums(
        self, windows: DataFrame, items: DataFrame, measure_cols: list[str]
    ) -> DataFrame:
        """Add per-window sums of ``measure_cols``, using the running totals in ``items``.

        Each sum is the running total at the window's last item minus the total before its first,
        so it takes two lookups regardless of window size.
        """

        def build_lookup(alias: str, item_number: Column) -> tuple[DataFrame, Column]:
            item_key = F.struct(*self.keys, F.col("seen").alias("number")).alias(
                f"{alias}_place"
            )
            lookup_key = F.struct(*self.keys, item_number.alias("number"))
            return items.select(
                item_key, F.struct(*measure_cols).alias(alias)
            ), lookup_key == F.col(f"{alias}_place")

        base_df = windows.drop(*measure_cols)
        joined = base_df.join(*build_lookup("_last", F.col("seen")), "left")
        joined = joined.join(
            *build_lookup("_before", F.col("seen") - F.col("window_size")), "left"
        )
        sums = [
            F.expr(f"ifnull(_last.{x}, 0) - ifnull(_before.{x}, 0) AS {x}")
            for x in measure_cols
        ]
        return joined.select(*base_df.columns, *sums)

    def answer(
        self, checks: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``evaluate`` to the distinct windows and join the columns it adds to ``checks``.

        Checks with no item or reset between them share a window, which is deduplicated to one row
        with one ``window_id`` and evaluated once.
        """
        join_keys = [*self.keys, "seen", "window_size"]
        windows = checkpoint(
            checks.groupBy(*join_keys).agg(F.min(self.record_id).alias("window_id"))
        )
        joined = skew_safe_join(
            checks, checkpoint(evaluate(windows)), join_keys, spread_by=[self.record_id]
        )
        return joined.drop("seen", "window_size", "window_id")

    def items_in(self, windows: DataFrame, items: DataFrame) -> DataFrame:
        """Range join ``items`` from ``count_items`` to windows, adding each window's ID and size.

        Items are binned by sequence number into blocks of ``size`` items. A window spans at most
        two blocks, so joining on (key, block) avoids skew on both sides.
        """

        def get_block_id(item_number: Column | str) -> Column:
            return F.floor(F.try_divide(item_number, F.lit(self.size)))

        window_start = F.col("seen") - F.col("window_size") + 1
        window_ranges = windows.filter("window_size > 0").select(
            *self.keys,
            "window_id",
            "window_size",
            window_start.alias("_first"),
            F.col("seen").alias("_last"),
            F.explode(
                F.sequence(get_block_id(window_start), get_block_id("seen"))
            ).alias("_block"),
        )
        joined = window_ranges.join(
            items.withColumn("_block", get_block_id("seen")), [*self.keys, "_block"]
        )
        window_items = joined.filter(
            F.col("seen").between(F.col("_first"), F.col("_last"))
        )
        return window_items.select("window_id", "window_size", *items.columns)

    def _per_key(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    def _newest_first(self) -> list[Column]:
        return [F.desc(name) for name in self.order]
