"""Evaluate alert rules on log counts and find the episodes in which they fire."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions.clock import add_minutes
from textmon.functions.expressions import map_lookup
from textmon.operators.logs import Selector, classify_entries
from textmon.operators.series import group_by_sliding_window, sum_by_tumbling_window

FIRING, OK, NO_DATA = "firing", "ok", "no_data"
SERIES_KEYS = ("rule", "container")


@dataclass(frozen=True)
class AlertRule:
    """Fires while more than ``limit`` entries match ``selector`` within the last ``minutes``."""

    name: str
    selector: Selector
    minutes: int
    limit: int = 0
    severity: str = "warning"


def match_rule_entries(logs: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one narrow row per entry and matching rule. Duplicate entries yield identical rows."""
    matched = classify_entries(
        logs, [(rule.name, rule.selector) for rule in rules], "rule"
    )
    return matched.select("entry_id", "ts", *SERIES_KEYS)


def count_per_minute(
    entries: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count rows per minute as ``n``. Expects the deduplicated output of ``match_rule_entries``."""
    return sum_by_tumbling_window(entries, keys, {"n": F.lit(1)})


def evaluate_rules(
    counts: DataFrame, rules: Sequence[AlertRule], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the ``state`` of each series for every minute with a non-empty window."""
    windows = group_by_sliding_window(
        counts, keys, _lookup_rule_attribute(rules, "minutes")
    ).agg(F.sum("n").alias("n_entries"))
    state = F.when(
        F.col("n_entries") > _lookup_rule_attribute(rules, "limit"), FIRING
    ).otherwise(OK)
    return windows.select(
        *keys,
        F.col("window_end").alias("evaluated_at"),
        _lookup_rule_attribute(rules, "severity").alias("severity"),
        "n_entries",
        state.alias("state"),
    )


def fill_missing_minutes(
    evaluations: DataFrame, rules: Sequence[AlertRule], minutes: range
) -> DataFrame:
    """Return one row per rule and minute in ``minutes``, filling gaps with ``no_data``."""
    grid = evaluations.sparkSession.range(
        minutes.start, minutes.stop, minutes.step
    ).select(
        F.explode(F.lit([rule.name for rule in rules])).alias("rule"),
        F.timestamp_seconds("id").alias("evaluated_at"),
    )
    return grid.join(evaluations, ["rule", "evaluated_at"], "left").fillna(
        {"state": NO_DATA}
    )


def find_firing_episodes(
    evaluations: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Group consecutive firing minutes into episodes spanning ``[started_at, resolved_at)``.

    Each series has at most one row per minute, regardless of log volume.
    """
    firing = evaluations.filter(F.col("state") == FIRING)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("evaluated_at"))
    # Gaps and islands: time minus row number is constant within an episode, so it identifies it.
    with_episode_id = firing.withColumn(
        "_run", add_minutes("evaluated_at", -row_number)
    )
    summary = with_episode_id.groupBy(*keys, "_run", "severity").agg(
        F.min("evaluated_at").alias("started_at"),
        add_minutes(F.max("evaluated_at"), 1).alias("resolved_at"),
        F.max("n_entries").alias("peak_entries"),
    )
    return summary.select(
        *keys, "started_at", "resolved_at", "severity", "peak_entries"
    )


def merge_adjacent_episodes(episodes: DataFrame) -> DataFrame:
    """Merge episodes of a series where one starts exactly when the previous one is resolved."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("started_at")
    flagged = episodes.withColumn(
        "_new", F.lag("resolved_at").over(window) != F.col("started_at")
    )
    with_episode_id = flagged.withColumn("_run", F.count_if("_new").over(window))
    summary = with_episode_id.groupBy(*SERIES_KEYS, "_run", "severity").agg(
        F.min("started_at").alias("started_at"),
        F.max("resolved_at").alias("resolved_at"),
        F.max("peak_entries").alias("peak_entries"),
    )
    return summary.select(
        *SERIES_KEYS, "started_at", "resolved_at", "severity", "peak_entries"
    )


def _lookup_rule_attribute(rules: Sequence[AlertRule], attribute: str) -> Column:
    return map_lookup("rule", {rule.name: getattr(rule, attribute) for rule in rules})
