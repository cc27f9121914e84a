"""Streaming scoring services that consume requests and emit prediction events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import SENTIMENT_SERVICE, SPAM_SERVICE
from textmon.operators import requests
from textmon.operators.frames import union_by_name
from textmon.operators.monitors import MonitorSettings, compute_window_statistics
from textmon.operators.windows import ITEM, has_role
from textmon.plans.inputs import load_production_model
from textmon.plans.spam import packaged_spam_model
from textmon.sources.upserts import UpsertTable
from textmon.sources.workspace import resolve_output_folder
from textmon.streaming.calls import (
    SENTIMENT_PREDICTIONS_SCHEMA,
    SPAM_PREDICTIONS_SCHEMA,
    run_service_stream,
    serve_batch,
)
from textmon.streaming.runner import StreamOptions, read_appended
from textmon.streaming.state import WindowStateStore

REPLICA_STATISTICS_SCHEMA = (
    "replica_id bigint, n_predictions bigint, n_positive bigint, avg_confidence double, "
    "n_low_confidence bigint"
)


def sentiment_serve_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score each valid sentiment request exactly once and emit a prediction event."""
    folder = resolve_output_folder(spark, out_dir, "sentiment-serving")
    model = load_production_model(spark, data_dir, model_dir)

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        serve_batch(calls, batch_id, folder, SENTIMENT_SERVICE, model.predict)

    run_service_stream(
        spark, data_dir, SENTIMENT_SERVICE, process_batch, folder, options
    )
    return read_appended(spark, f"{folder}/predictions", SENTIMENT_PREDICTIONS_SCHEMA)


def spam_serve_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model_dir: str | None = None,
) -> DataFrame:
    """Score each valid spam request exactly once with the packaged model and emit an event."""
    folder = resolve_output_folder(spark, out_dir, "spam-serving")
    model = packaged_spam_model(spark, data_dir, folder, model_dir)

    def predict(texts: DataFrame) -> DataFrame:
        return model.predict(texts, "request_id")

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        serve_batch(calls, batch_id, folder, SPAM_SERVICE, predict)

    run_service_stream(spark, data_dir, SPAM_SERVICE, process_batch, folder, options)
    return read_appended(spark, f"{folder}/predictions", SPAM_PREDICTIONS_SCHEMA)


def serve_and_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model_dir: str | None = None,
    settings: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Score sentiment requests, maintain each replica's window statistics and apply resets."""
    folder = resolve_output_folder(spark, out_dir, "sentiment-service")
    model = load_production_model(spark, data_dir, model_dir)
    record_schema = f"{requests.RECORD_SCHEMA}, probability double, label int"
    window = requests.replica_window(settings.window_size)
    state_store = WindowStateStore(spark, folder, record_schema, window)
    table = UpsertTable(
        spark, f"{folder}/statistics", REPLICA_STATISTICS_SCHEMA, window.keys
    )

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        def upsert_statistics(window_state: DataFrame) -> None:
            table.upsert(
                compute_window_statistics(window_state, window.keys, settings), batch_id
            )

        predictions = serve_batch(
            calls, batch_id, folder, SENTIMENT_SERVICE, model.predict
        )
        scored_records = predictions.drop("sentiment").withColumn("role", F.lit(ITEM))
        unscored_records = calls.filter(~has_role(ITEM)).select(
            *requests.RECORD_COLUMNS
        )
        state_store.advance(
            union_by_name([scored_records, unscored_records]),
            batch_id,
            upsert_statistics,
        )

    run_service_stream(
        spark, data_dir, SENTIMENT_SERVICE, process_batch, folder, options
    )
    return table.read()
