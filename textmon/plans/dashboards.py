"""Service dashboard panels, computed from the container logs.

Every job applies its filters and column pruning before deduplicating, so that raw log lines are
filtered at the scan instead of being shuffled. The ``scope`` parameter specifies the time range
and the log store to read that range from.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions import events
from textmon.functions.clock import ceil_time, time_literal
from textmon.functions.events import SENTIMENT_SERVICE, SPAM_SERVICE
from textmon.functions.expressions import bucketize, map_lookup
from textmon.operators import series
from textmon.operators.drift import DRIFT_DETECTED, NO_DRIFT
from textmon.operators.logs import (
    Selector,
    extract_app_name,
    extract_call_status,
    classify_entries,
    deduplicate_entries,
    select_entries,
)
from textmon.operators.ordering import add_row_numbers
from textmon.operators.requests import PREDICT_ENDPOINT
from textmon.plans.inputs import LogScope, container_logs, load_production_model

TASKS = ("sentiment", "spam")
CALLS = "calls"
HIGH_PROBABILITY = "high_probability"

# Selectors and patterns for the logs of the services, their model updaters and the front end.
PREDICTION_EVENTS = Selector(equals={"event": events.PREDICTION})
STATISTICS_EVENTS = Selector(equals={"event": events.PREDICTION_STATS})
DRIFT_REPORTS = Selector({"event": events.DRIFT_REPORT}, {"service": SENTIMENT_SERVICE})
DETECTED_DRIFTS = Selector(
    {"event": events.DRIFT_REPORT, "status": DRIFT_DETECTED},
    {"service": SENTIMENT_SERVICE},
)
LOW_CONFIDENCE_ALERTS = Selector(
    equals={"event": events.MONITORING_ALERT},
    contains={"line": "Low confidence"},
    matches={"service": f"(?s).*({SPAM_SERVICE}|{SENTIMENT_SERVICE}).*"},
)
PREDICTION_LINES = {
    task: Selector(contains={"container": f"{task}-api", "line": f"Predicted {task}"})
    for task in TASKS
}
NEW_SESSIONS = Selector(
    contains={"container": "ui", "line": "New user session started"}
)
UP_TO_DATE_LINE = "Local {task}_model is up to date"
RELOADED_LINE = "{task}-api reloaded successfully"
LOGGED_TEXT_START = "Predicted sentiment for input text: '"
LOGGED_TEXT_END = (
    r"' has sentiment: (positive|negative) with probability: ([0-9]+\.[0-9]+)\z"
)


class StatusTile(NamedTuple):
    """A tile counting entries that match any selector; green below all thresholds in ``colours``."""

    selectors: Sequence[Selector]
    minutes: int
    colours: Mapping[int, str]


TILES = {
    "drift": StatusTile([DETECTED_DRIFTS], 5, {1: "red"}),
    "predictions": StatusTile(list(PREDICTION_LINES.values()), 60, {80: "red"}),
    "low_confidence": StatusTile([LOW_CONFIDENCE_ALERTS], 60, {1: "yellow", 10: "red"}),
}


def drift_event_rates(
    spark: SparkSession, data_dir: str, minutes: int = 5, scope: LogScope = LogScope()
) -> DataFrame:
    """Compute the sliding-window count and rate of sentiment service drift reports, by status."""
    logs = container_logs(spark, data_dir, scope.for_windows(minutes))
    reports = select_entries(logs, DRIFT_REPORTS, ["status"])
    conclusive_reports = reports.filter(F.col("status").isin(DRIFT_DETECTED, NO_DRIFT))
    group_cols = ["container", "status"]
    rates = series.count_over_time(
        deduplicate_entries(conclusive_reports, group_cols), group_cols, minutes
    )
    return rates.filter(scope.holds("window_end")).withColumnRenamed(
        "n_entries", "n_events"
    )


def prediction_volume_series(
    spark: SparkSession, data_dir: str, scope: LogScope = LogScope()
) -> DataFrame:
    """Compute each API container's rolling one-hour prediction count and five-minute rate."""
    logs = container_logs(spark, data_dir, scope.for_windows(60))
    group_cols = ["container"]
    lines = classify_entries(logs, PREDICTION_LINES.items(), "task")
    minute_counts = series.sum_by_tumbling_window(
        deduplicate_entries(lines, group_cols), group_cols, {"n": F.lit(1)}
    )
    volumes = series.group_by_sliding_window(minute_counts, group_cols, minutes=60).agg(
        F.sum("n").alias("n_last_hour"),
        series.recent_rate("n", minutes=5).alias("per_second"),
    )
    return volumes.filter(scope.holds("window_end"))


def mean_value_series(
    spark: SparkSession, data_dir: str, minutes: int = 5, scope: LogScope = LogScope()
) -> DataFrame:
    """Compute moving averages of prediction probability and reported confidence per service."""
    selectors = {"probability": PREDICTION_EVENTS, "avg_confidence": STATISTICS_EVENTS}
    logs = container_logs(spark, data_dir, scope.for_windows(minutes))
    matched = classify_entries(
        logs, selectors.items(), "metric", ["service", *selectors]
    )
    metric_values = matched.withColumn(
        "value", map_lookup("metric", {name: F.col(name) for name in selectors})
    )
    entries = deduplicate_entries(
        metric_values.filter("service is not null"), ["service", "metric", "value"]
    )
    means = series.mean_over_time(entries, ["service", "metric"], "value", minutes)
    return means.filter(scope.holds("window_end"))


def api_calls_by_status(
    spark: SparkSession, data_dir: str, scope: LogScope = LogScope()
) -> DataFrame:
    """Count successful and failed prediction calls per service and minute."""
    logs = container_logs(spark, data_dir, scope.for_windows(1))
    lines = logs.filter(F.col("line").contains(PREDICT_ENDPOINT))
    calls = lines.withColumns(
        {"app": extract_app_name("container"), "status_type": extract_call_status()}
    )
    group_cols = ["app", "status_type"]
    entries = deduplicate_entries(calls.filter("app is not null"), group_cols)
    return series.sum_by_tumbling_window(entries, group_cols, {"n_calls": F.lit(1)})


def model_updater_activity(
    spark: SparkSession, data_dir: str, minutes: int = 10, scope: LogScope = LogScope()
) -> DataFrame:
    """Count each model updater's no-op polls and successful reloads per tumbling window."""
    selectors = [
        (task, Selector(contains={"container": f"{task}-model-updater"}))
        for task in TASKS
    ]
    logs = container_logs(spark, data_dir, scope.for_windows(minutes, step=minutes))
    lines = classify_entries(logs, selectors, "task")
    flags = {
        name: F.col("line").contains(
            map_lookup("task", {t: template.format(task=t) for t in TASKS})
        )
        for name, template in (
            ("n_up_to_date", UP_TO_DATE_LINE),
            ("n_reloads", RELOADED_LINE),
        )
    }
    activity = lines.withColumns(flags).filter("n_up_to_date or n_reloads")
    group_cols = ["task", "container"]
    counts = {name: F.col(name).cast("int") for name in flags}
    return series.sum_by_tumbling_window(
        deduplicate_entries(activity, [*group_cols, *flags]),
        group_cols,
        counts,
        minutes,
    )


def ui_sessions(
    spark: SparkSession, data_dir: str, scope: LogScope = LogScope()
) -> DataFrame:
    """Count new front-end user sessions per minute."""
    session_starts = select_entries(
        container_logs(spark, data_dir, scope.for_windows(1)), NEW_SESSIONS
    )
    return series.sum_by_tumbling_window(
        deduplicate_entries(session_starts, []), [], {"n_sessions": F.lit(1)}
    )


def high_probability_events(
    spark: SparkSession, data_dir: str, above: float = 0.8, scope: LogScope = LogScope()
) -> DataFrame:
    """Return the logged prediction events whose probability exceeds ``above``."""
    fields = ["service", "probability"]
    predictions = select_entries(
        container_logs(spark, data_dir, scope), PREDICTION_EVENTS, fields
    )
    return deduplicate_entries(
        predictions.filter(F.col("probability") > above), ["container", *fields]
    )


def drift_report_listing(
    spark: SparkSession, data_dir: str, scope: LogScope = LogScope()
) -> DataFrame:
    """List the sentiment service's drift reports, ranked newest first."""
    fields = ["status", "p_value", "sample_size"]
    matched = select_entries(
        container_logs(spark, data_dir, scope), DRIFT_REPORTS, fields
    )
    reports = deduplicate_entries(matched, ["container", *fields])
    return _newest_first(reports, []).select("position", *reports.columns)


def low_confidence_listing(
    spark: SparkSession, data_dir: str, scope: LogScope = LogScope()
) -> DataFrame:
    """List each service's logged low-confidence alerts, ranked newest first."""
    matched = select_entries(
        container_logs(spark, data_dir, scope), LOW_CONFIDENCE_ALERTS
    )
    with_app = matched.withColumn("app", extract_app_name("service"))
    alerts = deduplicate_entries(with_app, ["app", "container", "line"])
    ranked = _newest_first(alerts, ["app"])
    return ranked.select("app", "position", "entry_id", "ts", "container", "line")


def dashboard_status_tiles(
    spark: SparkSession, data_dir: str, scope: LogScope = LogScope()
) -> DataFrame:
    """Return the latest window count and its colour for each status tile and container.

    Counts are as of the end of the time range or, if it has no end, the minute of the last entry.
    """
    read_scope = scope.for_windows(max(tile.minutes for tile in TILES.values()))
    logs = container_logs(spark, data_dir, read_scope)
    if read_scope.end is None:
        as_of = F.timestamp_seconds(
            F.lit(next(reversed(series.get_minute_range(logs)), 0))
        )
    else:
        as_of = time_literal(read_scope.end)
    selectors = [
        (name, selector) for name, tile in TILES.items() for selector in tile.selectors
    ]
    group_cols = ["tile", "container"]
    entries = deduplicate_entries(classify_entries(logs, selectors, "tile"), group_cols)

    minutes = map_lookup("tile", {name: tile.minutes for name, tile in TILES.items()})
    counts = series.get_latest_window_counts(
        series.sum_by_tumbling_window(entries, group_cols, {"n": F.lit(1)}),
        group_cols,
        minutes,
        as_of,
    )
    colours = {
        name: bucketize(counts.n_entries, "green", tile.colours)
        for name, tile in TILES.items()
    }
    return counts.filter(scope.holds("window_end")).withColumn(
        "colour", map_lookup("tile", colours)
    )


def logged_text_rescore(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    scope: LogScope = LogScope(),
) -> DataFrame:
    """Rescore the texts in the service logs to measure how many predictions a model would change."""
    logs = container_logs(spark, data_dir, scope)
    selector = Selector(
        contains={"container": SENTIMENT_SERVICE, "line": LOGGED_TEXT_START}
    )
    lines = (
        select_entries(logs, selector)
        .select("entry_id", "container", "line")
        .distinct()
    )
    message = F.substr(
        "line", F.instr("line", LOGGED_TEXT_START) + len(LOGGED_TEXT_START)
    )
    logged_predictions = lines.filter(
        message.rlike(LOGGED_TEXT_END) & ~message.contains("\n")
    ).select(
        "entry_id",
        "container",
        F.regexp_replace(message, LOGGED_TEXT_END, "").alias("text"),
        F.regexp_extract(message, LOGGED_TEXT_END, 1).alias("logged_sentiment"),
        F.regexp_extract(message, LOGGED_TEXT_END, 2)
        .cast("double")
        .alias("logged_probability"),
    )
    rescored = load_production_model(spark, data_dir, model_dir).predict(
        logged_predictions
    )
    return rescored.groupBy("container").agg(
        F.count("*").alias("n_texts"),
        F.count_if(F.col("sentiment") != F.col("logged_sentiment")).alias("n_flipped"),
        F.avg(F.abs(F.col("probability") - F.col("logged_probability"))).alias(
            "mean_abs_change"
        ),
    )


def select_operations_entries(
    logs: DataFrame, updater_minutes: int, above: float
) -> DataFrame:
    """Return one narrow row per log entry and matching operations ``metric``, with its window end."""
    selectors = {
        CALLS: Selector(contains={"line": PREDICT_ENDPOINT}),
        HIGH_PROBABILITY: PREDICTION_EVENTS,
    }
    for task in TASKS:
        for name, template in (
            ("up_to_date", UP_TO_DATE_LINE),
            ("reloads", RELOADED_LINE),
        ):
            substrings = {
                "container": f"{task}-model-updater",
                "line": template.format(task=task),
            }
            selectors[f"{task}_{name}"] = Selector(contains=substrings)
    matched = classify_entries(
        logs, selectors.items(), "kind", ["service", "probability"]
    )

    is_call = F.col("kind") == CALLS
    is_prediction = F.col("kind") == HIGH_PROBABILITY
    minute_window_end = F.when(is_call | is_prediction, ceil_time("ts"))
    entries = matched.filter(~is_prediction | (F.col("probability") > above)).select(
        *("entry_id", "ts", "service", "probability"),
        F.concat_ws("_", "kind", F.when(is_call, extract_call_status())).alias(
            "metric"
        ),
        F.when(is_call, extract_app_name("container"))
        .otherwise(F.col("container"))
        .alias("source"),
        minute_window_end.otherwise(ceil_time("ts", updater_minutes)).alias(
            "window_end"
        ),
    )
    return entries.filter("source is not null")


def _newest_first(entries: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    return add_row_numbers(
        entries,
        partition_cols,
        [-F.unix_micros("ts"), F.bitwise_not("entry_id")],
        "position",
    )
