"""Model output monitoring: recent prediction statistics, drift checks and alerts per replica."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import (
    ALERT_FIELDS,
    SENTIMENT_SERVICE,
    alert_event,
    statistics_event,
)
from textmon.operators import drift, monitors
from textmon.operators.frames import union_by_name
from textmon.operators.monitors import (
    MONITOR_KEYS,
    STATISTIC_TYPES,
    MonitorSettings,
    OutputReference,
)
from textmon.operators.windows import ITEM, RESET, CountWindow, has_role
from textmon.plans.references import output_reference
from textmon.sources.files import append_run_lines
from textmon.sources.tables import read_table
from textmon.sources.workspace import checkpoint, resolve_output_folder

MAX_RETAINED_ALERTS = 50
MAX_ALERTS_IN_STATISTICS = 10


def prediction_window_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Compute each monitor's current window statistics, append to ``statistics`` and emit events."""
    folder = resolve_output_folder(spark, out_dir, "window-statistics")
    window_records = settings.window.essentials(_read_monitor_feed(spark, data_dir))
    statistics = checkpoint(
        monitors.compute_window_statistics(window_records, MONITOR_KEYS, settings)
    )
    snapshot = statistics.withColumn("taken_at", F.current_timestamp())
    snapshot.write.mode("append").parquet(f"{folder}/statistics")
    append_run_lines(statistics, statistics_event(), f"{folder}/events")
    return statistics


def prediction_stats_history(
    spark: SparkSession, data_dir: str, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Recompute the window statistics as of each scheduled check."""
    measures = monitors.build_window_measures(settings)
    running_counts = settings.window.count_items(_records(spark, data_dir), measures)
    history = settings.window.answer(
        settings.window.checks(running_counts),
        lambda windows: monitors.add_window_statistics(
            windows, running_counts.filter(has_role(ITEM)), settings
        ),
    )
    return history.select("record_id", "ts", *MONITOR_KEYS, *STATISTIC_TYPES)


def low_confidence_alerts(
    spark: SparkSession, data_dir: str, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Return low-confidence alerts, rate-limited by checking only every hundredth prediction."""
    running_counts = settings.window.count_items(_records(spark, data_dir))
    return monitors.find_low_confidence_predictions(running_counts, settings)


def recent_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: MonitorSettings = MonitorSettings(),
    limit: int = MAX_RETAINED_ALERTS,
) -> DataFrame:
    """List the latest alerts of each monitor since its last reset, oldest first."""
    running_counts = settings.window.count_items(_records(spark, data_dir))
    alerts = monitors.find_low_confidence_predictions(
        running_counts, settings
    ).withColumn("role", F.lit(ITEM))
    resets = running_counts.filter(has_role(RESET)).select(
        "record_id", "ts", *MONITOR_KEYS, "role"
    )
    window = CountWindow(MONITOR_KEYS, "record_id", limit)
    retained_alerts = window.latest_items(
        window.essentials(union_by_name([alerts, resets]))
    )
    in_stats = F.col("position") > F.col("window_size") - MAX_ALERTS_IN_STATISTICS
    return retained_alerts.select(
        *MONITOR_KEYS,
        "position",
        "record_id",
        "ts",
        "confidence",
        in_stats.alias("in_stats"),
    )


def positive_ratio_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: MonitorSettings = MonitorSettings(),
    reference_dir: str | None = None,
) -> DataFrame:
    """Compare each monitor's positive ratio with the reference ratio and alert on deviations."""
    folder = resolve_output_folder(spark, out_dir, "ratio-alerts")
    reference = output_reference(spark, data_dir, reference_dir)
    window_records = settings.window.essentials(_read_monitor_feed(spark, data_dir))
    statistics = monitors.compute_window_statistics(
        window_records, MONITOR_KEYS, settings
    )
    ratios = statistics.select(*MONITOR_KEYS, "n_predictions", "positive_ratio")
    levels = checkpoint(reference.with_ratio_level(ratios, settings))
    append_run_lines(
        monitors.build_ratio_alerts(levels), alert_event(), f"{folder}/alerts"
    )
    return levels


def output_drift_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: MonitorSettings = MonitorSettings(),
    reference_dir: str | None = None,
) -> DataFrame:
    """Test each monitor's probability distribution against the reference and alert on drift."""
    folder = resolve_output_folder(spark, out_dir, "output-drift")
    reference = output_reference(spark, data_dir, reference_dir)
    window_records = checkpoint(
        settings.window.essentials(_read_monitor_feed(spark, data_dir))
    )
    statuses = checkpoint(_compute_drift_statuses(window_records, reference, settings))
    append_run_lines(
        monitors.build_drift_alerts(statuses, settings),
        alert_event(),
        f"{folder}/alerts",
    )
    return statuses


def hourly_output_drift(
    spark: SparkSession,
    data_dir: str,
    settings: MonitorSettings = MonitorSettings(),
    reference_dir: str | None = None,
) -> DataFrame:
    """Test sentiment probabilities for drift in hourly windows, pooled across all replicas."""
    reference = output_reference(spark, data_dir, reference_dir)
    is_sentiment = F.col("service") == SENTIMENT_SERVICE
    predictions = _records(spark, data_dir).filter(is_sentiment & has_role(ITEM))
    hour_start = F.window("ts", "1 hour")["start"].alias("hour_start")
    value_counts = checkpoint(
        predictions.groupBy("service", hour_start, "probability").agg(
            F.count("*").alias("n"), F.sum("label").alias("n_positive")
        )
    )
    hourly_stats = value_counts.groupBy("service", "hour_start").agg(
        F.sum("n").alias("sample_size"),
        (F.sum("n_positive") / F.sum("n")).alias("positive_ratio"),
    )
    distances = monitors.compute_period_distances(
        reference.locate(value_counts, "hour_start"), ["hour_start"]
    )
    samples = hourly_stats.join(distances, "hour_start", "left")
    return reference.with_drift_status(samples, settings).select(
        "hour_start", "sample_size", "positive_ratio", "status", "distance", "p_value"
    )


def monitor_status_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: MonitorSettings = MonitorSettings(),
    reference_dir: str | None = None,
) -> DataFrame:
    """Return one row per monitor with its statistics, ratio and drift checks, and latest alerts.

    The emitted ``prediction_stats`` events also include the drift flag and the full alert records.
    """
    folder = resolve_output_folder(spark, out_dir, "monitor-status")
    reference = output_reference(spark, data_dir, reference_dir)
    window_records = checkpoint(
        settings.window.essentials(_read_monitor_feed(spark, data_dir))
    )
    statistics = monitors.compute_window_statistics(
        window_records, MONITOR_KEYS, settings
    )
    latest_alerts = recent_alerts(spark, data_dir, settings, MAX_ALERTS_IN_STATISTICS)
    alert_struct = F.struct(F.col("ts").alias("timestamp"), "record_id", *ALERT_FIELDS)
    alerts_by_monitor = monitors.build_confidence_alerts(
        latest_alerts, settings
    ).groupBy(*MONITOR_KEYS)
    alerts = alerts_by_monitor.agg(
        F.sort_array(F.collect_list(alert_struct)).alias("alerts")
    )
    extra_columns = {
        "prediction_drift_detected": F.col("status") == drift.DRIFT_DETECTED,
        "alerts": F.coalesce("alerts", F.array()),
    }
    report = checkpoint(
        reference.with_ratio_level(statistics, settings)
        .join(
            _compute_drift_statuses(window_records, reference, settings),
            list(MONITOR_KEYS),
        )
        .join(alerts, list(MONITOR_KEYS), "left")
        .withColumns(extra_columns)
    )
    append_run_lines(
        report,
        statistics_event(**{c: F.col(c) for c in extra_columns}),
        f"{folder}/events",
    )
    return report.select(
        *MONITOR_KEYS,
        *STATISTIC_TYPES,
        F.col("level").alias("ratio_level"),
        "prediction_drift_detected",
        F.size("alerts").alias("n_recent_alerts"),
        F.array_max("alerts.timestamp").alias("last_alert_at"),
    )


def _read_monitor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitors.to_monitor_records(read_table(spark, data_dir, "monitor_feed"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_monitor_feed(spark, data_dir).distinct()


def _compute_drift_statuses(
    window_records: DataFrame, reference: OutputReference, settings: MonitorSettings
) -> DataFrame:
    window = settings.window
    reference_positions = reference.locate(window.latest_items(window_records))
    distances = monitors.compute_window_distances(reference_positions, MONITOR_KEYS)
    sizes = window.latest_sizes(window_records).withColumnRenamed(
        "window_size", "sample_size"
    )
    statuses = reference.with_drift_status(
        sizes.join(distances, list(MONITOR_KEYS), "left"), settings
    )
    return statuses.select(
        *MONITOR_KEYS, "status", "sample_size", "distance", "p_value"
    )
