"""Serving logic shared by all models: ingesting requests and writing predictions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import prediction_event
from textmon.operators import requests
from textmon.operators.windows import ITEM, has_role
from textmon.streaming.copies import run_deduplicated_stream
from textmon.streaming.runner import (
    StreamOptions,
    append_lines,
    append_rows,
    read_stream,
)

SPAM_PREDICTIONS_SCHEMA = (
    "request_id bigint, ts timestamp, replica_id bigint, probability double, label int"
)
SENTIMENT_PREDICTIONS_SCHEMA = f"{SPAM_PREDICTIONS_SCHEMA}, sentiment string"


def run_service_stream(
    spark: SparkSession,
    data_dir: str,
    service: str,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
) -> None:
    """Parse and deduplicate requests to ``service`` and process them in checkpointed batches."""
    stream_df = read_stream(spark, data_dir, "api_requests", options)
    parsed_df = requests.parse_requests(
        stream_df.filter(F.col("service") == service).drop("service")
    )
    requests_df = parsed_df.withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )
    run_deduplicated_stream(requests_df, ["request_id"], process_batch, folder, options)


def serve_batch(
    requests_df: DataFrame,
    batch_id: int,
    folder: str,
    service: str,
    predict: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write a batch's ``quarantine``, ``predictions`` and ``events``; return the predictions."""
    request_cols = ("request_id", "ts", "replica_id")
    invalid_df = requests_df.filter(F.col("reason").isNotNull()).select(
        *request_cols, "body", "reason"
    )
    append_rows(invalid_df, f"{folder}/quarantine", batch_id)
    scored_df = predict(
        requests_df.filter(has_role(ITEM)).select(*request_cols, "text")
    ).drop("text")
    predictions_df = append_rows(scored_df, f"{folder}/predictions", batch_id)
    event = prediction_event(service, *predictions_df.drop(*request_cols).columns)
    append_lines(predictions_df, event, f"{folder}/events", batch_id)
    return predictions_df
