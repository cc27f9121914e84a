"""Jobs for reporting on experiment runs and refreshing model deployments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.clock import (
    from_epoch_millis,
    parse_offset_time,
    format_utc_time,
)
from textmon.functions.events import build_event_line
from textmon.operators import runs
from textmon.operators.frames import union_by_name
from textmon.sources.files import write_lines
from textmon.sources.tables import SCHEMAS, read_table
from textmon.sources.upserts import UpsertTable
from textmon.sources.workspace import checkpoint, resolve_output_folder


def latest_production_runs(
    spark: SparkSession, data_dir: str, reach: int = runs.MAX_LOOKBACK_RUNS
) -> DataFrame:
    """Select the latest evaluation run tagged for production, per experiment and stage."""
    return runs.get_latest_releases(read_table(spark, data_dir, "tracking_runs"), reach)


def stale_deployments(
    spark: SparkSession, data_dir: str, reach: int = runs.MAX_LOOKBACK_RUNS
) -> DataFrame:
    """List the deployments that are not on the current production model, with the reason."""
    plan = _build_refresh_plan(
        read_table(spark, data_dir, "deployments"), data_dir, reach
    )
    reason = (
        F.when(F.col("run_start_ms").isNull(), "no_metadata")
        .when(F.col("run_start_ms") < F.col("target_start_ms"), "behind")
        .otherwise("ahead")
    )
    download_time = F.coalesce(
        format_utc_time(parse_offset_time(F.col("downloaded_at"))), F.lit("unknown")
    )
    return plan.filter(F.col("action") == runs.UPDATED).select(
        "deployment_id",
        "target_run_id",
        format_utc_time(from_epoch_millis("target_start_ms")).alias("target_started"),
        reason.alias("reason"),
        download_time.alias("downloaded"),
    )


def model_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reach: int = runs.MAX_LOOKBACK_RUNS,
) -> DataFrame:
    """Update stale deployments to their production run and write a reload event for each.

    The job upserts new and updated rows into the copy of ``deployments`` in ``out_dir``. Events
    are written before the upsert commits, and a rerun after an interruption rewrites the same
    events to the same path, so none are lost or duplicated.
    """
    folder = resolve_output_folder(spark, out_dir, "model-refresh")
    table = UpsertTable(
        spark, f"{folder}/deployments", SCHEMAS["deployments"], ["deployment_id"]
    )
    existing_df = table.read()
    new_df = read_table(spark, data_dir, "deployments").join(
        existing_df, "deployment_id", "left_anti"
    )
    deployments = union_by_name([existing_df, new_df.withColumn("is_new", F.lit(True))])

    is_updated = F.col("action") == runs.UPDATED
    updates = {
        "run_id": F.col("target_run_id"),
        "run_start_ms": F.col("target_start_ms"),
        "downloaded_at": F.lit(datetime.now(UTC).isoformat()),
    }
    refreshed_df = checkpoint(
        _build_refresh_plan(deployments, data_dir, reach).withColumns(
            {
                name: F.when(is_updated, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
    )
    reload_event = build_event_line(
        F.col("service"),
        "model_reload",
        deployment_id=F.col("deployment_id"),
        run_id=F.col("run_id"),
    )
    version = table.next_version()
    write_lines(
        refreshed_df.filter(is_updated),
        reload_event,
        f"{folder}/reload_notices/refresh={version}",
    )
    table.upsert(
        refreshed_df.filter(is_updated | F.col("is_new")).select(*existing_df.columns),
        version,
    )
    return refreshed_df.select("deployment_id", "action", "run_id", "run_start_ms")


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logged training batches into per-epoch loss and accuracy for each run."""
    epoch_metrics = runs.aggregate_epochs(read_table(spark, data_dir, "tracking_runs"))
    return epoch_metrics.select("run_id", F.inline_outer("epochs"))


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each training run's best checkpoint: the epoch with the highest accuracy."""
    epoch_metrics = runs.aggregate_epochs(read_table(spark, data_dir, "tracking_runs"))
    return epoch_metrics.withColumn("best", runs.best_epoch("epochs")).select(
        "run_id",
        F.size("epochs").cast("long").alias("n_epochs"),
        F.col("best.epoch").alias("best_epoch"),
        F.col("best.accuracy").alias("best_accuracy"),
    )


def _build_refresh_plan(deployments: DataFrame, data_dir: str, reach: int) -> DataFrame:
    tracking_runs = read_table(deployments.sparkSession, data_dir, "tracking_runs")
    return runs.build_refresh_plan(
        deployments, runs.get_production_targets(tracking_runs, reach)
    )
