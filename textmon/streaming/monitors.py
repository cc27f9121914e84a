"""Streaming jobs for prediction monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import alert_event, statistics_event
from textmon.operators import monitors
from textmon.operators.frames import union_by_name
from textmon.operators.monitors import (
    MONITOR_KEYS,
    RECORD_SCHEMA,
    MonitorSettings,
    OutputReference,
)
from textmon.operators.windows import CHECK, ITEM, RESET, has_role
from textmon.plans.references import output_reference
from textmon.sources.upserts import UpsertTable
from textmon.sources.workspace import checkpoint, resolve_output_folder
from textmon.streaming.buffers import RingBuffers
from textmon.streaming.runner import (
    StreamOptions,
    append_lines,
    append_rows,
    read_appended,
    read_stream,
    run_stream,
)
from textmon.streaming.state import WindowStateStore, quarantine_late_records
from textmon.streaming.steps import split_into_time_steps

COUNTERS_SCHEMA = f"{RECORD_SCHEMA}, weight bigint"
ALERTS_SCHEMA = (
    "record_id bigint, ts timestamp, service string, replica_id bigint, ordinal bigint, "
    "confidence double"
)
STATISTICS_SCHEMA = "service string, replica_id bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in monitors.STATISTIC_TYPES.items()
)
CHECKS_SCHEMA = (
    "record_id bigint, service string, replica_id bigint, sample_size bigint, ratio_level string, "
    "drift_status string, p_value double"
)


def prediction_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    settings: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Maintain each monitor's window statistics, accounting for late records and resets.

    Deduplication needs no separate ID state: a duplicate either matches a record still in the
    window or is too old to enter it.
    """
    folder = resolve_output_folder(spark, out_dir, "prediction-monitor")
    table = UpsertTable(spark, f"{folder}/statistics", STATISTICS_SCHEMA, MONITOR_KEYS)

    def upsert_statistics(window_state: DataFrame, batch_id: int) -> None:
        statistics = monitors.compute_window_statistics(
            window_state, MONITOR_KEYS, settings
        )
        table.upsert(checkpoint(statistics), batch_id)

    RingBuffers(_records(spark, data_dir, options), settings.window, folder).run(
        options, upsert_statistics
    )
    return table.read()


def low_confidence_alert_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    settings: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Emit rate-limited low-confidence alerts. Batches must arrive in event-time order.

    Each monitor's only state is its latest record, which stores the running prediction count and
    is also used to detect a duplicate of that record at the start of the next batch.
    """
    folder = resolve_output_folder(spark, out_dir, "confidence-alerts")
    counters_table = UpsertTable(
        spark, f"{folder}/counters", COUNTERS_SCHEMA, MONITOR_KEYS
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        if batch_id < counters_table.next_version():
            return
        previous_state = counters_table.read()
        on_time_records = quarantine_late_records(
            records, previous_state, settings.window, folder, batch_id
        )
        grouped_records = union_by_name([on_time_records, previous_state]).groupBy(
            *records.columns
        )
        deduplicated_records = grouped_records.agg(F.max("weight").alias("weight"))
        weight = F.coalesce("weight", has_role(ITEM).cast("long"))
        running_counts = settings.window.count_items(
            deduplicated_records, {"seen": weight}
        )

        predictions_to_alert = monitors.find_low_confidence_predictions(
            running_counts.filter("weight is null"), settings
        )
        written_rows = append_rows(predictions_to_alert, f"{folder}/alerts", batch_id)
        alerts = monitors.build_confidence_alerts(written_rows, settings)
        append_lines(alerts, alert_event(), f"{folder}/events", batch_id)
        weighted_records = running_counts.withColumn(
            "weight", F.col("seen_since_restart")
        )
        counters_table.upsert(settings.window.newest(weighted_records), batch_id)

    stream = _records(spark, data_dir, options, ordered=True).filter(
        has_role(ITEM, RESET)
    )
    run_stream(stream, split_into_time_steps(process_batch, options), folder, options)
    return read_appended(spark, f"{folder}/alerts", ALERTS_SCHEMA)


def monitor_checks_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    settings: MonitorSettings = MonitorSettings(),
    reference_dir: str | None = None,
) -> DataFrame:
    """Run the ratio and output-drift checks for each poll in a feed ordered by event time."""
    folder = resolve_output_folder(spark, out_dir, "monitor-checks")
    reference = output_reference(spark, data_dir, reference_dir)
    measures = monitors.build_window_measures(settings)
    state_store = WindowStateStore(
        spark, folder, RECORD_SCHEMA, settings.window, measures
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        def process_checks(checks: DataFrame, predictions: DataFrame) -> None:
            results = checkpoint(
                _evaluate_checks(checks, predictions, reference, settings)
            )
            column_renames = {"level": "ratio_level", "status": "drift_status"}
            append_rows(
                results.withColumnsRenamed(column_renames), f"{folder}/checks", batch_id
            )
            extra_fields = {"checked_at": F.col("ts")}
            append_lines(
                results, statistics_event(**extra_fields), f"{folder}/events", batch_id
            )
            alerts = [
                monitors.build_ratio_alerts(results),
                monitors.build_drift_alerts(results, settings),
            ]
            append_lines(
                union_by_name(alerts),
                alert_event(**extra_fields),
                f"{folder}/alerts",
                batch_id,
            )

        state_store.answer_checks(records, batch_id, process_checks)

    stream = _records(spark, data_dir, options, ordered=True).filter(
        has_role(ITEM, RESET, CHECK)
    )
    run_stream(stream, split_into_time_steps(process_batch, options), folder, options)
    return read_appended(spark, f"{folder}/checks", CHECKS_SCHEMA)


def _records(
    spark: SparkSession, data_dir: str, options: StreamOptions, ordered: bool = False
) -> DataFrame:
    return monitors.to_monitor_records(
        read_stream(spark, data_dir, "monitor_feed", options, ordered)
    )


def _evaluate_checks(
    checks: DataFrame,
    predictions: DataFrame,
    reference: OutputReference,
    settings: MonitorSettings,
) -> DataFrame:
    def evaluate_windows(windows: DataFrame) -> DataFrame:
        window_statistics = monitors.add_window_statistics(
            windows, predictions, settings
        )
        ratio_levels = reference.with_ratio_level(window_statistics, settings)
        return reference.test_windows(
            ratio_levels, settings.window, predictions, settings
        )

    return settings.window.answer(checks, evaluate_windows)
