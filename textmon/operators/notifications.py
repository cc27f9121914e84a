"""Evaluate versioned alert rules against logs and detect firing and resolved transitions."""

import json
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions.clock import TimeRange, add_minutes
from textmon.operators.alert_rules import FIRING, SERIES_KEYS, count_per_minute
from textmon.operators.frames import union_by_name
from textmon.operators.logs import Selector, classify_entries
from textmon.operators.lookups import fits_broadcast
from textmon.operators.series import group_by_sliding_window

RESOLVED = "resolved"
FIRING_SCHEMA = "rule string, container string, evaluated_at timestamp, severity string, n_entries bigint"


def find_firing_minutes(
    read_logs: Callable[[TimeRange], DataFrame],
    rule_versions: DataFrame,
    period: TimeRange,
) -> DataFrame:
    """Return each rule, container and minute of ``period`` at which the active rule version fires.

    ``rule_versions`` holds stored rows of ``RuleTable.versions``, and ``read_logs`` must return
    deduplicated entries. Entries are counted per minute and distinct selector, however many rules
    share it. The counts are then joined to the rules to apply windows, thresholds and validity
    intervals.
    """
    lookback_by_selector = dict(
        rule_versions.groupBy("selector").agg(F.max("minutes")).collect()
    )
    if not lookback_by_selector:
        return rule_versions.sparkSession.createDataFrame([], FIRING_SCHEMA)
    logs = read_logs(period.for_windows(max(lookback_by_selector.values())))
    counts = count_per_minute(
        _apply_selectors(logs, list(lookback_by_selector)), ["selector", "container"]
    )
    lookup_df = (
        F.broadcast(rule_versions) if fits_broadcast(rule_versions) else rule_versions
    )
    joined_df = counts.join(lookup_df, "selector")

    group_cols = [*SERIES_KEYS, "valid_from", "valid_until", "limit", "severity"]
    windows = group_by_sliding_window(joined_df, group_cols, F.col("minutes")).agg(
        F.sum("n").alias("n_entries")
    )
    is_active = "(valid_from <= window_end AND window_end < valid_until) IS NOT FALSE"
    firing_df = (
        windows.filter(is_active)
        .filter("n_entries > limit")
        .filter(period.holds("window_end"))
    )
    return firing_df.selectExpr(
        *SERIES_KEYS, "window_end AS evaluated_at", "severity", "n_entries"
    )


def detect_state_changes(firing_df: DataFrame, period: TimeRange) -> DataFrame:
    """Return a row for each minute of ``period`` at which a series starts firing or resolves.

    ``firing_df`` must include the period's firing minutes and those at its start boundary. Each
    series has at most one row per minute, regardless of log volume.
    """
    evaluated_at = F.col("evaluated_at")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("evaluated_at")
    continuity_flags = {
        "goes_on": F.lag(evaluated_at)
        .over(series_window)
        .eqNullSafe(add_minutes(evaluated_at, -1)),
        "will_go_on": F.lead(evaluated_at)
        .over(series_window)
        .eqNullSafe(add_minutes(evaluated_at, 1)),
    }
    states = F.array(
        F.when(~F.col("goes_on"), FIRING), F.when(~F.col("will_go_on"), RESOLVED)
    )
    transitions = firing_df.withColumns(continuity_flags).withColumn(
        "state", F.explode(F.array_compact(states))
    )
    is_firing = F.col("state") == FIRING
    return transitions.select(
        *SERIES_KEYS,
        F.when(is_firing, evaluated_at)
        .otherwise(add_minutes(evaluated_at, 1))
        .alias("notified_at"),
        "state",
        F.when(is_firing, F.col("n_entries")).alias("n_entries"),
        "severity",
    ).filter(period.holds("notified_at"))


def _apply_selectors(logs: DataFrame, serialized_selectors: list[str]) -> DataFrame:
    """Apply JSON-serialized selectors, sharing one scan among those with the same field types."""
    selectors_by_types = defaultdict(list)
    for selector_json in serialized_selectors:
        selector = Selector(**json.loads(selector_json))
        selectors_by_types[frozenset(selector.types.items())].append(
            (selector_json, selector)
        )
    matched_dfs = [
        classify_entries(logs, selector_group, "_selector")
        for selector_group in selectors_by_types.values()
    ]
    return union_by_name(
        df.selectExpr("_selector AS selector", "container", "ts") for df in matched_dfs
    )
