"""Parsing and validation of requests to the scoring services."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmon.functions.expressions import map_lookup
from textmon.functions.json_values import json_object, json_string
from textmon.operators.windows import CHECK, ITEM, OTHER, RESET, CountWindow, has_role

PREDICT_ENDPOINT = "/predict"
ENDPOINT_ROLES = {"/monitoring/reset": RESET, "/monitoring/drift": CHECK}

RECORD_COLUMNS = ("request_id", "ts", "replica_id", "role")
RECORD_SCHEMA = "request_id bigint, ts timestamp, replica_id bigint, role string"


def replica_window(size: int) -> CountWindow:
    return CountWindow(("replica_id",), "request_id", size)


def parse_requests(
    requests_df: DataFrame, roles: Mapping[str, str] = ENDPOINT_ROLES
) -> DataFrame:
    """Add the window ``role``, the ``text`` to score, and a rejection ``reason`` for invalid bodies.

    A prediction request is valid if its body is a JSON object whose ``text`` field is a string.
    """
    is_prediction = F.col("endpoint") == PREDICT_ENDPOINT
    body = F.when(is_prediction, F.col("body"))
    parsed_body = json_object(
        body, ["text"], lambda fields: F.array(json_string(fields["text"]))
    )
    parsed_df = requests_df.select("*", parsed_body.alias("_body")).withColumn(
        "text", F.col("_body")[0]
    )
    has_text = F.col("text").isNotNull()
    reason = (
        F.when(~is_prediction | has_text, None)
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("_body").isNull(), "not_a_json_object")
        .otherwise("no_text_string")
    )
    role = F.coalesce(
        F.when(has_text, ITEM), map_lookup("endpoint", roles), F.lit(OTHER)
    )
    return parsed_df.withColumns({"role": role, "reason": reason}).drop("_body")


def to_text_records(
    requests_df: DataFrame, service: str, roles: Mapping[str, str] = ENDPOINT_ROLES
) -> DataFrame:
    """Convert all requests to ``service`` into window records; valid texts get the ``ITEM`` role."""
    parsed_df = parse_requests(requests_df.filter(F.col("service") == service), roles)
    return parsed_df.select(*RECORD_COLUMNS, "text")


def extract_request_texts(requests_df: DataFrame, service: str) -> DataFrame:
    """Return ``request_id`` and ``text`` of deduplicated, valid prediction requests to ``service``."""
    predict_requests_df = requests_df.filter(
        (F.col("service") == service) & (F.col("endpoint") == PREDICT_ENDPOINT)
    )
    parsed_df = parse_requests(
        predict_requests_df.select("request_id", "endpoint", "body").distinct()
    )
    return parsed_df.filter(has_role(ITEM)).select("request_id", "text")
