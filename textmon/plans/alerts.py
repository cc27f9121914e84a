"""Alert rules on the container logs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import (
    LOW_CONFIDENCE_MESSAGE,
    MONITORING_ALERT,
    to_json_line,
)
from textmon.operators import alert_rules
from textmon.operators.alert_rules import AlertRule
from textmon.operators.logs import Selector
from textmon.operators.series import get_minute_range
from textmon.plans.dashboards import (
    DETECTED_DRIFTS,
    RELOADED_LINE,
    STATISTICS_EVENTS,
    TASKS,
)
from textmon.plans.inputs import LogScope, container_logs
from textmon.sources.files import write_lines, write_parquet
from textmon.sources.workspace import checkpoint, resolve_output_folder


def _low_confidence_selector(task: str) -> Selector:
    contains = {"service": f"{task}-api", "line": LOW_CONFIDENCE_MESSAGE}
    return Selector({"event": MONITORING_ALERT}, contains)


def _reloads(task: str) -> Selector:
    updater_filter = {"container": f"deployment-{task}-model-updater-1"}
    return Selector(updater_filter, contains={"line": RELOADED_LINE.format(task=task)})


MONITORING_RULES = (
    AlertRule("drift_detected", DETECTED_DRIFTS, minutes=5),
    AlertRule("very_low_p_value", DETECTED_DRIFTS, minutes=5, severity="critical"),
    AlertRule(
        "multiple_drift_events",
        DETECTED_DRIFTS,
        minutes=10,
        limit=3,
        severity="critical",
    ),
    AlertRule(
        "low_confidence_sentiment", _low_confidence_selector("sentiment"), minutes=5
    ),
    AlertRule("low_confidence_spam", _low_confidence_selector("spam"), minutes=5),
)
MODEL_UPDATE_RULES = tuple(
    AlertRule(f"{task}_model_updated", _reloads(task), minutes=1, severity="info")
    for task in TASKS
)

# A report's p-value is the mean over all terms, which is about 0.5 or more unless many have drifted.
_BROAD_DRIFT_SELECTOR = replace(DETECTED_DRIFTS, below={"p_value": 0.5})
# Exclude a confidence of 0, which a monitor reports when its window is empty.
_LOW_MEAN_CONFIDENCE_SELECTOR = replace(
    STATISTICS_EVENTS, above={"avg_confidence": 0}, below={"avg_confidence": 0.6}
)
VALUE_RULES = (
    AlertRule("broad_drift", _BROAD_DRIFT_SELECTOR, minutes=5, severity="critical"),
    AlertRule("low_mean_confidence", _LOW_MEAN_CONFIDENCE_SELECTOR, minutes=5),
)


def monitoring_alert_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Sequence[AlertRule] = MONITORING_RULES,
    scope: LogScope = LogScope(),
) -> DataFrame:
    """Evaluate the rules per container and minute in one scan, and write the ``alerts`` table."""
    output_path = resolve_output_folder(spark, out_dir, "alert-rules")
    return write_parquet(
        _evaluate_rules(spark, data_dir, rules, scope), f"{output_path}/alerts"
    )


def value_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[AlertRule] = VALUE_RULES,
    scope: LogScope = LogScope(),
) -> DataFrame:
    """Find each container's episodes of low mean confidence or drift with a low mean p-value.

    Episodes are clipped to the time range.
    """
    return alert_rules.find_firing_episodes(
        _evaluate_rules(spark, data_dir, rules, scope)
    )


def model_update_alert_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: Sequence[AlertRule] = MODEL_UPDATE_RULES,
    scope: LogScope = LogScope(),
) -> DataFrame:
    """Return per-minute model update alert states, and write a notification when one starts firing.

    Every minute in the time range gets a state, including those after the last log line. A rule
    that was already firing in the minute before the range does not notify again.
    """
    output_path = resolve_output_folder(spark, out_dir, "model-update-alerts")
    lookback_scope = scope.for_windows(max(rule.minutes for rule in rules) + 1)
    logs = container_logs(spark, data_dir, lookback_scope)
    counts = alert_rules.count_per_minute(
        alert_rules.match_rule_entries(logs, rules).distinct(), ["rule"]
    )
    evaluations = checkpoint(alert_rules.evaluate_rules(counts, rules, ["rule"]))
    new_episodes = alert_rules.find_firing_episodes(evaluations, ["rule"]).filter(
        scope.holds("started_at")
    )
    write_lines(
        new_episodes,
        to_json_line("rule", "severity", "started_at"),
        f"{output_path}/notifications",
    )

    states = alert_rules.fill_missing_minutes(
        evaluations, rules, get_minute_range(logs, scope)
    )
    return states.select(
        "rule", "evaluated_at", F.col("n_entries").alias("n_lines"), "state"
    )


def _evaluate_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[AlertRule], scope: LogScope
) -> DataFrame:
    logs = container_logs(
        spark, data_dir, scope.for_windows(max(rule.minutes for rule in rules))
    )
    entries = alert_rules.match_rule_entries(logs, rules).distinct()
    evaluations = alert_rules.evaluate_rules(
        alert_rules.count_per_minute(entries), rules
    )
    return evaluations.filter(scope.holds("evaluated_at"))
