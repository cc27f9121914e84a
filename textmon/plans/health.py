"""Hourly health metrics for both services, updated incrementally from log batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions import events
from textmon.functions.clock import ceil_time, utc_date
from textmon.operators.drift import DRIFT_DETECTED
from textmon.operators.logs import (
    extract_app_name,
    extract_call_status,
    split_into_batches,
    add_event_fields,
)
from textmon.operators.lookups import fits_broadcast
from textmon.sources.storage import Location
from textmon.sources.tables import read_table
from textmon.sources.upserts import UpsertTable
from textmon.sources.workspace import checkpoint, resolve_output_folder

HOURLY_KEYS = ["app", "hour_end"]
HEALTH_SCHEMA = (
    "app string, hour_end timestamp, n_calls bigint, n_errors bigint, n_predictions bigint, "
    "mean_probability double, n_alerts bigint, n_drift bigint"
)


def service_hourly_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Load all logs into the hourly health table in ``deliveries`` batches, by entry ID range."""
    folder = resolve_output_folder(spark, out_dir, "hourly-health")
    for batch in split_into_batches(
        read_table(spark, data_dir, "container_logs"), deliveries
    ):
        upsert_log_batch(batch, folder)
    return get_health_table(spark, folder).read()


def get_health_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/hourly", HEALTH_SCHEMA, HOURLY_KEYS)


def upsert_log_batch(logs: DataFrame, folder: str) -> None:
    """Upsert the hourly aggregates affected by a log batch, handling late and duplicate rows.

    Duplicates cannot be detected from aggregates alone, so a narrow fact table, partitioned by day,
    stores one row per entry. Each batch appends its new facts and then recomputes the affected
    hours. This is idempotent, even after a failure between the two steps.
    """
    spark = logs.sparkSession
    facts_path = f"{folder}/facts"
    batch_facts = checkpoint(_extract_line_facts(logs).distinct())
    affected_hours = checkpoint(batch_facts.select(*HOURLY_KEYS, "day").distinct())
    affected_days = [
        row.day for row in affected_hours.select("day").distinct().collect()
    ]
    if not affected_days:
        return

    can_broadcast = fits_broadcast(affected_hours)

    def read_stored_facts() -> DataFrame:
        """Read only the affected day partitions, and shuffle only the affected hours."""
        facts = spark.read.schema(batch_facts.schema).parquet(facts_path)
        hours = F.broadcast(affected_hours) if can_broadcast else affected_hours
        return facts.filter(F.col("day").isin(affected_days)).join(
            hours, HOURLY_KEYS, "left_semi"
        )

    new_facts = batch_facts
    if Location(spark, facts_path).exists():
        new_facts = batch_facts.join(read_stored_facts(), "entry_id", "left_anti")
    new_facts.write.mode("append").parquet(facts_path, partitionBy="day")
    affected_hours = batch_facts.select(*HOURLY_KEYS).distinct()
    get_health_table(spark, folder).upsert(_aggregate_hourly(read_stored_facts()))


def _extract_line_facts(logs: DataFrame) -> DataFrame:
    api_lines = logs.withColumn("app", extract_app_name("container")).filter(
        "app is not null"
    )
    event = F.col("event")
    hour_end = ceil_time("ts", 60)
    return add_event_fields(api_lines, ["event", "status", "probability"]).select(
        "entry_id",
        "app",
        hour_end.alias("hour_end"),
        extract_call_status().alias("call"),
        (event == events.PREDICTION).alias("is_prediction"),
        F.when(event == events.PREDICTION, F.col("probability")).alias("probability"),
        (event == events.MONITORING_ALERT).alias("is_alert"),
        ((event == events.DRIFT_REPORT) & (F.col("status") == DRIFT_DETECTED)).alias(
            "is_drift"
        ),
        utc_date(hour_end).alias("day"),
    )


def _aggregate_hourly(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*HOURLY_KEYS).agg(
        F.count("call").alias("n_calls"),
        F.count_if(F.col("call") == "error").alias("n_errors"),
        F.count_if("is_prediction").alias("n_predictions"),
        F.avg("probability").alias("mean_probability"),
        F.count_if("is_alert").alias("n_alerts"),
        F.count_if("is_drift").alias("n_drift"),
    )
