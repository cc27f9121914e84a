"""A single end-to-end stream for both scoring services, from raw requests to alerts."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmon.functions import events
from textmon.functions.statistics import confidence
from textmon.operators import monitors, requests
from textmon.operators.frames import union_by_name
from textmon.operators.monitors import MONITOR_KEYS, MonitorSettings
from textmon.operators.windows import CHECK, ITEM, RESET, CountWindow, has_role
from textmon.plans.inputs import load_production_model
from textmon.plans.monitoring import MAX_ALERTS_IN_STATISTICS
from textmon.plans.spam import packaged_spam_model
from textmon.sources.workspace import checkpoint, resolve_output_folder
from textmon.streaming.calls import serve_batch
from textmon.streaming.runner import (
    StreamOptions,
    append_lines,
    append_rows,
    read_appended,
    read_stream,
    run_stream,
)
from textmon.streaming.state import WindowStateStore
from textmon.streaming.steps import split_into_time_steps

CLEAR_ALERTS = "clear_alerts"
ENDPOINT_ROLES = {
    "/monitoring/reset": RESET,
    "/monitoring/stats": CHECK,
    "/monitoring/alerts/clear": CLEAR_ALERTS,
}
MONITORED_SCHEMA = (
    "request_id bigint, ts timestamp, service string, replica_id bigint, probability double, "
    "label int, ordinal bigint, alerted boolean, n_predictions bigint, n_positive bigint, "
    "n_low_confidence bigint, avg_confidence double"
)

_RECORD_COLUMNS = ("record_id", "ts", *MONITOR_KEYS, "role", "probability", "label")


def monitored_services_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    settings: MonitorSettings = MonitorSettings(),
    sentiment_model_dir: str | None = None,
    spam_model_dir: str | None = None,
) -> DataFrame:
    """Score both services' requests, maintain replica windows, emit alerts and serve statistics.

    The feed must arrive in event-time order. Each prediction is returned with the statistics of
    the window ending at that prediction. A reset clears a replica's window and buffered alerts and
    restarts its ordinals; a call to ``/monitoring/alerts/clear`` clears only the buffered alerts.
    """
    folder = resolve_output_folder(spark, out_dir, "monitored-services")
    sentiment_model = load_production_model(spark, data_dir, sentiment_model_dir)
    spam_model = packaged_spam_model(spark, data_dir, folder, spam_model_dir)
    predictors = {
        events.SENTIMENT_SERVICE: sentiment_model.predict,
        events.SPAM_SERVICE: lambda texts: spam_model.predict(texts, "request_id"),
    }
    state_schema = f"{monitors.RECORD_SCHEMA}, weight bigint"
    state_store = WindowStateStore(spark, folder, state_schema, settings.window)
    alert_window = CountWindow(MONITOR_KEYS, "record_id", MAX_ALERTS_IN_STATISTICS)
    alert_store = WindowStateStore(
        spark, f"{folder}/held_alerts", monitors.RECORD_SCHEMA, alert_window
    )

    def process_step(calls: DataFrame, step_id: int) -> None:
        if state_store.has_taken(step_id):
            return
        unseen_calls = state_store.unseen(
            calls.withColumn("record_id", calls.request_id), step_id, _parse_calls
        )
        new_calls = checkpoint(
            unseen_calls.withColumn(
                "body", F.when(unseen_calls.reason.isNotNull(), unseen_calls.body)
            )
        )
        records = _serve_calls(new_calls, step_id, folder, predictors)
        numbered_records = _with_ordinals(state_store.with_carried(records), settings)
        is_alert_eligible = has_role(ITEM) & (
            F.col("ordinal") % settings.alert_every == 0
        )
        should_alert = is_alert_eligible & (
            confidence("probability") < settings.low_confidence
        )
        new_records = settings.window.with_sizes(
            numbered_records.filter("is_new")
        ).withColumn("alerted", should_alert)
        monitored_records = checkpoint(
            monitors.add_window_statistics(
                new_records, numbered_records.filter(has_role(ITEM)), settings
            )
        )

        predictions = monitored_records.filter(has_role(ITEM)).withColumnRenamed(
            "record_id", "request_id"
        )
        append_rows(predictions, f"{folder}/monitored", step_id)
        _emit_and_buffer_alerts(
            monitored_records, alert_store, step_id, folder, settings
        )
        state_store.commit(
            _build_carryover_state(numbered_records, settings.window), step_id
        )

    raw_requests = read_stream(spark, data_dir, "api_requests", options, ordered=True)
    # Every action on a micro-batch recomputes all its columns, so defer body parsing to each step.
    stream = raw_requests.filter(F.col("service").isin(*predictors))
    run_stream(stream, split_into_time_steps(process_step, options), folder, options)
    return read_appended(spark, f"{folder}/monitored", MONITORED_SCHEMA)


def _parse_calls(calls: DataFrame) -> DataFrame:
    return requests.parse_requests(calls, ENDPOINT_ROLES)


def _serve_calls(
    calls: DataFrame,
    step_id: int,
    folder: str,
    predictors: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Score calls into per-service folders; return predictions and other calls as monitor records."""
    record_dfs = [
        calls.filter(~has_role(ITEM)).select("request_id", "ts", *MONITOR_KEYS, "role")
    ]
    for service, predict in predictors.items():
        service_calls = calls.filter(F.col("service") == service)
        predictions = serve_batch(
            service_calls, step_id, f"{folder}/{service}", service, predict
        )
        record_dfs.append(
            predictions.withColumns({"service": F.lit(service), "role": F.lit(ITEM)})
        )
    weight = has_role(ITEM).cast("long").alias("weight")
    return (
        union_by_name(record_dfs)
        .withColumnRenamed("request_id", "record_id")
        .select(*_RECORD_COLUMNS, weight)
    )


def _with_ordinals(records: DataFrame, settings: MonitorSettings) -> DataFrame:
    measures = {**monitors.build_window_measures(settings), "n_served": F.col("weight")}
    running_counts = settings.window.count_items(records, measures)
    return running_counts.withColumnRenamed("n_served_since_restart", "ordinal")


def _build_carryover_state(
    numbered_records: DataFrame, window: CountWindow
) -> DataFrame:
    """Build the next state, adding each window's evicted count to its oldest prediction's weight."""
    window_state = window.essentials(
        numbered_records.select(*_RECORD_COLUMNS, "ordinal")
    )
    min_ordinal = F.min("ordinal").over(Window.partitionBy(*MONITOR_KEYS, "role"))
    weight = (
        F.when(~has_role(ITEM), 0)
        .when(F.col("ordinal") == min_ordinal, min_ordinal)
        .otherwise(1)
    )
    return window_state.withColumn("weight", weight)


def _emit_and_buffer_alerts(
    records: DataFrame,
    alert_store: WindowStateStore,
    step_id: int,
    folder: str,
    settings: MonitorSettings,
) -> None:
    def build_alerts(predictions: DataFrame) -> DataFrame:
        low_confidence_predictions = predictions.withColumn(
            "confidence", confidence("probability")
        )
        return monitors.build_confidence_alerts(low_confidence_predictions, settings)

    def process_checks(checks: DataFrame, alerts: DataFrame) -> None:
        alerts_in_window = alert_store.window.items_in(
            checks.withColumn("window_id", F.col("record_id")), alerts
        )
        alert_struct = F.struct(
            F.col("ts").alias("timestamp"), "record_id", *events.ALERT_FIELDS
        )
        alerts_by_call = build_alerts(alerts_in_window).groupBy(
            F.col("window_id").alias("record_id")
        )
        alert_lists = alerts_by_call.agg(
            F.sort_array(F.collect_list(alert_struct)).alias("alerts")
        )
        statistics_calls = records.filter(has_role(CHECK)).join(
            alert_lists, "record_id", "left"
        )
        extra_fields = {
            "checked_at": F.col("ts"),
            "alerts": F.coalesce("alerts", F.array()),
        }
        append_lines(
            statistics_calls,
            events.statistics_event(**extra_fields),
            f"{folder}/statistics",
            step_id,
        )

    new_alerts = build_alerts(records.filter("alerted"))
    append_lines(new_alerts, events.alert_event(), f"{folder}/alerts", step_id)
    alert_and_control_records = records.filter(
        F.col("alerted") | has_role(RESET, CLEAR_ALERTS, CHECK)
    )
    buffer_records = alert_and_control_records.select(*_RECORD_COLUMNS).replace(
        CLEAR_ALERTS, RESET, "role"
    )
    alert_store.answer_checks(buffer_records, step_id, process_checks)
