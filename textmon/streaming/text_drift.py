"""Streaming text buffers and drift checks for the sentiment service replicas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import SENTIMENT_SERVICE, drift_report_event
from textmon.operators import requests
from textmon.operators.drift import SUMMARY_METRICS
from textmon.operators.text_drift import TextDriftSettings
from textmon.operators.windows import CHECK, ITEM, RESET, has_role
from textmon.plans.references import text_reference
from textmon.sources.bundles import load_bundle, save_bundle
from textmon.sources.workspace import resolve_output_folder
from textmon.streaming.buffers import RingBuffers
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

REPORTS_SCHEMA = (
    "request_id bigint, ts timestamp, replica_id bigint, status string, sample_size bigint, "
    + ", ".join(f"{name} double" for name in SUMMARY_METRICS)
)


def text_buffer_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    settings: TextDriftSettings = TextDriftSettings(),
) -> DataFrame:
    """Buffer each sentiment replica's latest request texts since its last reset."""
    folder = resolve_output_folder(spark, out_dir, "text-buffers")
    window = requests.replica_window(settings.window_size)
    buffers = RingBuffers(_records(spark, data_dir, options), window, folder)
    buffers.run(options)
    return window.latest_items(buffers.read()).select(
        "replica_id",
        "position",
        "request_id",
        "text",
        F.col("window_size").cast("int").alias("buffer_size"),
    )


def scheduled_drift_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    settings: TextDriftSettings | None = None,
    reference_dir: str | None = None,
) -> DataFrame:
    """Evaluate each drift check in a time-ordered request stream against its point-in-time buffer.

    ``settings`` defaults to the settings saved with the reference.
    """
    folder = resolve_output_folder(spark, out_dir, "scheduled-drift")
    if reference_dir is None:
        # Save the reference once to avoid rescanning the corpus on each batch or restart.
        reference_dir = f"{folder}/reference"
        if load_bundle(spark, reference_dir) is None:
            save_bundle(spark, text_reference(spark, data_dir).bundle(), reference_dir)
    reference = text_reference(spark, data_dir, reference_dir)
    settings, schema = (
        settings or reference.settings,
        f"{requests.RECORD_SCHEMA}, text string",
    )
    state_store = WindowStateStore(
        spark, folder, schema, requests.replica_window(settings.window_size)
    )

    def handle_batch(records: DataFrame, batch_id: int) -> None:
        def evaluate_checks(checks: DataFrame, items: DataFrame) -> None:
            reports = reference.answer_checks(
                checks, state_store.window, items, settings
            )
            written_reports = append_rows(reports, f"{folder}/reports", batch_id)
            event = drift_report_event(settings.significance, checked_at=F.col("ts"))
            append_lines(written_reports, event, f"{folder}/events", batch_id)

        state_store.answer_checks(records, batch_id, evaluate_checks)

    stream = _records(spark, data_dir, options, ordered=True).filter(
        has_role(ITEM, RESET, CHECK)
    )
    run_stream(stream, split_into_time_steps(handle_batch, options), folder, options)
    return read_appended(spark, f"{folder}/reports", REPORTS_SCHEMA)


def _records(
    spark: SparkSession, data_dir: str, options: StreamOptions, ordered: bool = False
) -> DataFrame:
    request_stream = read_stream(spark, data_dir, "api_requests", options, ordered)
    return requests.to_text_records(request_stream, SENTIMENT_SERVICE)
