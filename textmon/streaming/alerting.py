"""Streaming alerts driven by a rule table that can be edited at runtime."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.clock import (
    MICROS_PER_MINUTE,
    TimeRange,
    epoch_micros,
    time_literal,
)
from textmon.operators.alert_rules import AlertRule
from textmon.operators.frames import union_by_name
from textmon.operators.logs import Selector, normalize_container_names
from textmon.operators.notifications import (
    FIRING_SCHEMA,
    find_firing_minutes,
    detect_state_changes,
)
from textmon.plans.alerts import MONITORING_RULES
from textmon.plans.dashboards import RELOADED_LINE, TASKS
from textmon.sources.log_store import LogStore
from textmon.sources.rule_table import RuleEdit, RuleTable
from textmon.sources.storage import commit_manifest, read_latest_manifest
from textmon.sources.workspace import checkpoint, resolve_output_folder
from textmon.streaming.runner import (
    StreamOptions,
    append_rows,
    read_appended,
    read_stream,
    run_stream,
)
from textmon.streaming.steps import split_into_time_steps

NOTIFICATIONS_SCHEMA = "rule string, container string, notified_at timestamp, state string, n_entries bigint"


def _model_updated(task: str) -> AlertRule:
    filters = {
        "container": f"{task}-model-updater",
        "line": RELOADED_LINE.format(task=task),
    }
    return AlertRule(
        f"{task}_model_updated", Selector(contains=filters), minutes=1, severity="info"
    )


# Removes a redundant rule, lowers the drift event threshold, and adds model update alerts.
SCHEDULED_RULE_EDIT = RuleEdit(
    valid_from="2025-03-04T09:10Z",
    rules=(
        *[
            replace(r, limit=1)
            for r in MONITORING_RULES
            if r.name == "multiple_drift_events"
        ],
        *map(_model_updated, TASKS),
    ),
    removed=("very_low_p_value",),
)


def alert_notifications_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    rules: Sequence[AlertRule] = MONITORING_RULES,
    planned_edits: Sequence[RuleEdit] = (SCHEDULED_RULE_EDIT,),
    feed_has_ended: bool = False,
) -> DataFrame:
    """Emit a notification whenever a rule starts or stops firing for a container.

    Logs are processed in time order. If ``out_dir/rules`` is new, it is seeded with ``rules``. The
    table is reloaded for every batch, so it can be edited externally with ``RuleTable.apply``.
    The ``planned_edits`` are applied when their effective time is reached.

    A minute is evaluated once a later log line arrives, and the rows appended to ``notifications``
    are final: late lines and backdated edits only affect minutes not yet evaluated. The result
    extends past the last log line until all alerts resolve. Further input could change these
    trailing notifications, so they are only persisted if ``feed_has_ended`` is set or ``out_dir``
    is None.
    """
    folder = resolve_output_folder(spark, out_dir, "alert-notifications")
    rule_table = RuleTable(spark, f"{folder}/rules")
    store = LogStore(spark, f"{folder}/events")
    if rule_table.is_new():
        rule_table.apply(RuleEdit(rules=rules))
    notifier = _AlertNotifier(spark, folder, rule_table, store, planned_edits)

    def process_step(logs_df: DataFrame, step_id: int) -> None:
        store.load(logs_df)
        notifier.advance((store.newest() - 1) // MICROS_PER_MINUTE * MICROS_PER_MINUTE)

    stream_df = normalize_container_names(
        read_stream(spark, data_dir, "container_logs", options, ordered=True)
    )
    run_stream(stream_df, split_into_time_steps(process_step, options), folder, options)
    if feed_has_ended or out_dir is None:
        notifier.finish()
        return notifier.sent()
    return notifier.sent().unionByName(notifier.outlook().drop("severity"))


class _AlertNotifier:
    """Evaluates rules minute by minute, committing progress only after all output is written.

    Output batches are numbered by progress revision, so a retry overwrites any partial output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RuleTable,
        store: LogStore,
        planned_edits: Sequence[RuleEdit],
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        self._store = store
        self._planned_edits = planned_edits
        progress = read_latest_manifest(spark, f"{folder}/progress") or {
            "revision": -1,
            "until": None,
        }
        self._number = progress["revision"] + 1
        self._until = progress["until"]

    def advance(self, until: int) -> None:
        """Evaluate all pending minutes up to ``until`` and commit their notifications."""
        if self._until is None or until > self._until:
            period = TimeRange(self._until, until)
            firing_df = self._firing(period)
            self._commit(detect_state_changes(firing_df, period), firing_df, until)

    def outlook(self) -> DataFrame:
        """Return the pending notifications, assuming no further log lines arrive."""
        period = TimeRange(self._until)
        return detect_state_changes(self._firing(period), period)

    def finish(self) -> None:
        period = TimeRange(self._until)
        firing_df = self._firing(period)
        (max_ts,) = firing_df.agg(F.unix_micros(F.max("evaluated_at"))).first()
        if max_ts is not None:
            self._commit(
                detect_state_changes(firing_df, period),
                firing_df,
                max_ts + MICROS_PER_MINUTE,
            )

    def sent(self) -> DataFrame:
        return read_appended(
            self._spark, f"{self._folder}/notifications", NOTIFICATIONS_SCHEMA
        )

    def _firing(self, period: TimeRange) -> DataFrame:
        for edit in self._planned_edits:
            effective_ts = epoch_micros(edit.valid_from or 0)
            if period.overlaps(effective_ts - 1, effective_ts):
                self._rules.apply(edit)
        dfs = [
            find_firing_minutes(
                self._store.entries, checkpoint(self._rules.versions()), period
            )
        ]
        if self._number:
            previous_state_path = f"{self._folder}/firing/batch={self._number - 1}"
            dfs.append(
                self._spark.read.schema(FIRING_SCHEMA).parquet(previous_state_path)
            )
        return checkpoint(union_by_name(dfs))

    def _commit(
        self, notifications_df: DataFrame, firing_df: DataFrame, until: int
    ) -> None:
        append_rows(notifications_df, f"{self._folder}/notifications", self._number)
        still_firing_df = firing_df.filter(F.col("evaluated_at") == time_literal(until))
        append_rows(still_firing_df, f"{self._folder}/firing", self._number)
        commit_manifest(self._spark, f"{self._folder}/progress", {"until": until})
        self._number, self._until = self._number + 1, until
