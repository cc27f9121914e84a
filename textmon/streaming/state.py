"""Count-based window state persisted across micro-batches.

``RingBuffers`` expose the window state at the end of a batch. Streams that need the state as of each
check within a batch, or that derive their records inside the batch, store the windows in a table
instead and update them with the batch operators, which distribute hot keys across the cluster.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.operators.frames import union_by_name
from textmon.operators.lookups import skew_safe_join
from textmon.operators.windows import ITEM, CountWindow, has_role
from textmon.sources.upserts import UpsertTable
from textmon.sources.workspace import checkpoint
from textmon.streaming.runner import append_rows


class WindowStateStore:
    """Per-key window state: at most one window of items, one reset and one other record.

    Items visible to checks include the running totals of ``amounts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        window: CountWindow,
        amounts: Mapping[str, Column] | None = None,
    ):
        self.window = window
        self._folder = folder
        self._amounts = amounts
        self._table = UpsertTable(
            spark, f"{folder}/windows", schema, window.keys, compact_after=4
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def has_taken(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed.

        Window state is committed after all other writes of a batch, so a committed batch is
        complete and an uncommitted one starts from the correct state.
        """
        return batch_id < self._table.next_version()

    def commit(self, state_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(state_df, batch_id)

    def advance(
        self,
        records: DataFrame,
        batch_id: int,
        publish: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Merge a possibly unordered batch and ``publish`` the updated state of its keys."""
        if self.has_taken(batch_id):
            return
        state_df = self.window.essentials(
            union_by_name([records, self._carried_for(records)])
        )
        if publish:
            state_df = checkpoint(state_df)
            publish(state_df)
        self.commit(state_df, batch_id)

    def answer_checks(
        self,
        records: DataFrame,
        batch_id: int,
        evaluate_checks: Callable[[DataFrame, DataFrame], None],
    ) -> None:
        """Merge the next batch of an ordered stream and evaluate its checks.

        ``evaluate_checks`` receives the new checks and the items visible to them, as in
        ``CountWindow.answer``. Late items still count toward subsequent checks, but late checks
        can no longer be evaluated and are quarantined.
        """
        if self.has_taken(batch_id):
            return
        counted_df = self.window.count_items(self.with_carried(records), self._amounts)
        new_checks = checkpoint(self.window.checks(counted_df.filter("is_new")))
        on_time_checks = quarantine_late_records(
            new_checks, self.read(), self.window, self._folder, batch_id
        )
        if not on_time_checks.isEmpty():
            evaluate_checks(on_time_checks, counted_df.filter(has_role(ITEM)))
        self.commit(
            self.window.essentials(counted_df.select(*records.columns)), batch_id
        )

    def unseen(
        self,
        records: DataFrame,
        batch_id: int,
        parse: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Deduplicate an ordered stream's next batch, quarantine late records and return the rest.

        ``parse`` runs after deduplication, so the columns it adds are never shuffled.
        """
        state_df = self.read()
        new_records = parse(
            records.distinct().join(state_df, self.window.record_id, "left_anti")
        )
        return quarantine_late_records(
            new_records, state_df, self.window, self._folder, batch_id
        )

    def with_carried(self, records: DataFrame) -> DataFrame:
        """Union the batch with the stored state of its keys, deduplicate and add an ``is_new`` flag."""
        combined_df = union_by_name(
            [records.withColumn("is_new", F.lit(True)), self._carried_for(records)]
        )
        is_new = F.min(F.coalesce("is_new", F.lit(False)))
        return combined_df.groupBy(*records.columns).agg(is_new.alias("is_new"))

    def _carried_for(self, records: DataFrame) -> DataFrame:
        join_keys = list(self.window.keys)
        return self.read().join(
            records.select(*join_keys).distinct(), join_keys, "left_semi"
        )


def quarantine_late_records(
    records: DataFrame,
    state_df: DataFrame,
    window: CountWindow,
    folder: str,
    batch_id: int,
) -> DataFrame:
    """Write late records to ``quarantine`` and return the rest.

    A record is late if it is older than the latest record for its key in ``state_df``.
    """
    if state_df.isEmpty():
        return records
    sort_key = F.struct(*window.order)
    watermarks = checkpoint(
        window.newest(state_df).select(*window.keys, sort_key.alias("_reached"))
    )
    joined_df = skew_safe_join(
        records, watermarks, window.keys, spread_by=[window.record_id], how="left"
    )
    is_late = F.coalesce(sort_key < F.col("_reached"), F.lit(False))
    late_records = joined_df.filter(is_late).select(*records.columns)
    append_rows(
        late_records.withColumn("reason", F.lit("out_of_order")),
        f"{folder}/quarantine",
        batch_id,
    )
    return joined_df.filter(~is_late).select(*records.columns)
