"""Ad-hoc container log queries with a configurable selector, grouping, window and time range."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions import events
from textmon.operators import series
from textmon.operators.logs import (
    LOG_COLUMNS,
    Selector,
    deduplicate_entries,
    select_entries,
)
from textmon.plans.dashboards import PREDICTION_EVENTS
from textmon.plans.inputs import LogScope, container_logs

ALERT_EVENTS = Selector(equals={"event": events.MONITORING_ALERT})
SERVICE_EVENTS = Selector(contains={"event": "", "service": ""})
ALL_EVENTS = Selector(contains={"event": ""})
EVENT_LABELS = (
    "container",
    "log_stream",
    "service",
    "event",
    "status",
    "metric",
    "detector",
)


def log_search(
    spark: SparkSession,
    data_dir: str,
    selector: Selector = ALERT_EVENTS,
    columns: Sequence[str] = ("container", "service", *events.ALERT_FIELDS),
    scope: LogScope = LogScope(),
) -> DataFrame:
    """Return the requested columns and event fields of matching log entries (default: all alerts).

    Fields that the services do not emit are read as strings unless the selector specifies a type.
    """
    fields = [name for name in columns if name not in LOG_COLUMNS]
    entries = select_entries(container_logs(spark, data_dir, scope), selector, fields)
    return deduplicate_entries(entries, columns)


def service_event_rates(
    spark: SparkSession,
    data_dir: str,
    selector: Selector = SERVICE_EVENTS,
    by: Sequence[str] = ("service", "event"),
    minutes: int = 5,
    step: int = 1,
    scope: LogScope = LogScope(),
) -> DataFrame:
    """Compute windowed counts and rates of matching entries (default: per service and event)."""
    entries = log_search(
        spark, data_dir, selector, by, scope.for_windows(minutes, step)
    )
    counts = series.count_over_time(entries, by, minutes, step)
    return counts.filter(scope.holds("window_end")).withColumnRenamed(
        "n_entries", "n_events"
    )


def event_field_means(
    spark: SparkSession,
    data_dir: str,
    selector: Selector = PREDICTION_EVENTS,
    field: str = "probability",
    by: Sequence[str] = ("container",),
    minutes: int = 5,
    step: int = 1,
    scope: LogScope = LogScope(),
) -> DataFrame:
    """Compute the windowed mean of a numeric event field (default: probability per container)."""
    typed_selector = replace(selector, types={field: "number", **selector.types})
    entries = log_search(
        spark, data_dir, typed_selector, [*by, field], scope.for_windows(minutes, step)
    )
    return series.mean_over_time(entries, by, field, minutes, step).filter(
        scope.holds("window_end")
    )


def event_label_sets(
    spark: SparkSession,
    data_dir: str,
    selector: Selector = ALL_EVENTS,
    labels: Sequence[str] = EVENT_LABELS,
    scope: LogScope = LogScope(),
) -> DataFrame:
    """List the label sets available to selectors, with event counts and first and last timestamps.

    When querying a log store with the default labels, the raw log lines are not read.
    """
    entries = log_search(spark, data_dir, selector, labels, scope)
    return entries.groupBy(*labels).agg(
        F.count("*").alias("n_events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
