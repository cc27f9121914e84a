"""Load logs into the log store and query it for full dashboard views over a time range."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    Instant,
    ceil_time,
    epoch_micros,
    time_literal,
)
from textmon.operators.frames import union_by_name
from textmon.operators.logs import split_into_batches
from textmon.plans import dashboards
from textmon.plans.inputs import LogScope, container_logs
from textmon.sources.log_store import LogStore
from textmon.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class ChartRanges:
    """Lookback periods, in minutes, for the service and operations charts."""

    services: int = 60
    operations: int = 360


def log_store_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 1
) -> DataFrame:
    """Load logs into the ``events`` store and return its volume per container and hour.

    Existing entries are skipped, so the job is safe to rerun as the source table grows.
    """
    store_dir = _load_log_store(
        spark, data_dir, resolve_output_folder(spark, out_dir, "log-store"), deliveries
    )
    return aggregate_hourly_volumes(LogStore(spark, store_dir).read())


def dashboard_range_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hours_ago: Sequence[int] = (0, 12),
    ranges: ChartRanges = ChartRanges(),
    deliveries: int = 2,
) -> DataFrame:
    """Load logs into the ``events`` store and refresh all charts at each ``hours_ago`` offset.

    Offsets are relative to the latest entry's timestamp, rounded up to the minute. Use
    ``dashboard_view`` to query the same store again without reloading it.
    """
    store_dir = _load_log_store(
        spark, data_dir, resolve_output_folder(spark, out_dir, "dashboards"), deliveries
    )
    latest_micros = LogStore(spark, store_dir).newest() or 0
    end_micros = latest_micros + -latest_micros % MICROS_PER_MINUTE
    view_times = [
        end_micros - hours * MICROS_PER_HOUR for hours in dict.fromkeys(hours_ago)
    ]
    return union_by_name(
        dashboard_view(spark, data_dir, ts, store_dir, ranges) for ts in view_times
    )


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    viewed_at: Instant,
    store_dir: str | None = None,
    ranges: ChartRanges = ChartRanges(),
) -> DataFrame:
    """Return every chart's data points (metric, source, time and value) as of ``viewed_at``.

    Values match those computed over the full history, even if a window starts before the range.
    When querying a log store, only the hours that overlap these windows are read.
    """
    end_micros = epoch_micros(viewed_at)
    services_scope, operations_scope = (
        LogScope(end_micros - minutes * MICROS_PER_MINUTE, end_micros, store_dir)
        for minutes in (ranges.services, ranges.operations)
    )
    drift = dashboards.drift_event_rates(spark, data_dir, scope=services_scope)
    volume = dashboards.prediction_volume_series(spark, data_dir, scope=services_scope)
    means = dashboards.mean_value_series(spark, data_dir, scope=services_scope)
    calls = dashboards.api_calls_by_status(spark, data_dir, scope=operations_scope)
    updaters = dashboards.model_updater_activity(
        spark, data_dir, scope=operations_scope
    )
    sessions = dashboards.ui_sessions(spark, data_dir, scope=operations_scope)

    container = F.col("container")
    volume_metrics = {
        "'predictions_last_hour'": "n_last_hour",
        "'prediction_rate'": "per_second",
    }
    updater_metrics = {
        f"task || '_{name}'": f"nullif(n_{name}, 0)"
        for name in ("up_to_date", "reloads")
    }
    charts = [
        _unpivot_series(drift, container, {"status": "per_second"}),
        _unpivot_series(volume, container, volume_metrics),
        _unpivot_series(means, F.col("service"), {"metric": "mean_value"}),
        _unpivot_series(calls, F.col("app"), {"'calls_' || status_type": "n_calls"}),
        _unpivot_series(updaters, container, updater_metrics),
        _unpivot_series(sessions, F.lit("ui"), {"'sessions'": "n_sessions"}),
    ]
    return union_by_name(charts).select(
        time_literal(end_micros).alias("viewed_at"), "*"
    )


def aggregate_hourly_volumes(entries: DataFrame) -> DataFrame:
    """Count the lines, events and bytes in stored ``entries`` per container and hour."""
    return entries.groupBy("container", ceil_time("ts", 60).alias("hour_end")).agg(
        F.count("*").alias("n_lines"),
        F.count_if("is_event").alias("n_events"),
        F.sum(F.coalesce(F.octet_length("line"), F.lit(0))).alias("n_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _load_log_store(
    spark: SparkSession, data_dir: str, folder: str, deliveries: int
) -> str:
    store_dir = f"{folder}/events"
    logs = container_logs(spark, data_dir)
    for batch in split_into_batches(logs, deliveries) or [logs]:
        LogStore(spark, store_dir).load(batch)
    return store_dir


def _unpivot_series(
    series: DataFrame, source: Column, metrics: Mapping[str, str]
) -> DataFrame:
    """Unpivot a series to long format. ``metrics`` maps names to values, both SQL expressions."""
    structs = [
        f"named_struct('metric', {name}, 'value', double({value}))"
        for name, value in metrics.items()
    ]
    unpivot_expr = F.expr(f"inline(array({', '.join(structs)}))")
    points = series.select(source.alias("source"), "window_end", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    return points.select("metric", "source", "window_end", "value")
