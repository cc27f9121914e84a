"""Experiment runs: production releases, deployment refresh plans and training metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.functions.clock import from_epoch_millis
from textmon.functions.events import SENTIMENT_SERVICE, SPAM_SERVICE
from textmon.functions.expressions import let, map_lookup
from textmon.functions.statistics import is_finite
from textmon.operators.lookups import skew_safe_join
from textmon.operators.ordering import top_n_per_group
from textmon.sources.workspace import checkpoint

# The evaluation stage whose released runs each service deploys.
SERVICE_STAGES = {SENTIMENT_SERVICE: "eval", SPAM_SERVICE: "spam_eval"}
RELEASE_MARKER = "production"
# Number of most recent runs per stage that the updater searches.
MAX_LOOKBACK_RUNS = 200

EXPERIMENT_STAGE_KEYS = ("experiment_id", "stage")
UPDATED = "updated"
UP_TO_DATE = "up_to_date"
NO_RUN = "no_run"


def get_evaluation_runs(runs_df: DataFrame) -> DataFrame:
    """Return evaluation runs that have a start time, with their ``stage`` and a ``released`` flag.

    A run is released if any tag key, or the value of the ``labels`` tag, contains the release marker
    (case-insensitive).
    """

    def has_release_marker(text: Column) -> Column:
        return F.lower(text).contains(RELEASE_MARKER)

    stage, labels = (
        F.try_element_at("tags", F.lit(key)) for key in ("stage", "labels")
    )
    is_released = F.exists(F.map_keys("tags"), has_release_marker) | has_release_marker(
        labels
    )
    eval_runs_df = runs_df.filter(
        F.col("start_ms").isNotNull() & stage.isin(*SERVICE_STAGES.values())
    )
    return eval_runs_df.select(
        "experiment_id",
        stage.alias("stage"),
        "run_id",
        "start_ms",
        is_released.alias("released"),
    )


def get_latest_releases(
    runs_df: DataFrame, lookback: int = MAX_LOOKBACK_RUNS
) -> DataFrame:
    """Return the latest released run per experiment and stage, with its rank among the stage's runs.

    The recency rank is computed by counting newer runs, which avoids sorting each experiment.
    """
    eval_runs_df = get_evaluation_runs(runs_df)
    latest_df = checkpoint(
        _select_latest_release(eval_runs_df).select(
            *EXPERIMENT_STAGE_KEYS, _recency_sort_key().alias("release")
        )
    )
    joined_df = skew_safe_join(
        eval_runs_df, latest_df, EXPERIMENT_STAGE_KEYS, spread_by=["run_id"]
    )
    since_release_df = joined_df.filter(_recency_sort_key() <= F.col("release"))
    ranked_df = since_release_df.groupBy(*EXPERIMENT_STAGE_KEYS, "release").agg(
        F.count("*").alias("recency_rank")
    )
    start_ms = F.bitwise_not("release.age")
    return ranked_df.select(
        *EXPERIMENT_STAGE_KEYS,
        "release.run_id",
        start_ms.alias("start_ms"),
        from_epoch_millis(start_ms).alias("started_at"),
        "recency_rank",
        (F.col("recency_rank") <= lookback).alias("in_reach"),
    )


def get_production_targets(
    runs_df: DataFrame, lookback: int = MAX_LOOKBACK_RUNS
) -> DataFrame:
    """Return the latest release among the last ``lookback`` runs of each experiment and stage."""
    recent_df = top_n_per_group(
        get_evaluation_runs(runs_df),
        EXPERIMENT_STAGE_KEYS,
        [F.desc("start_ms"), "run_id"],
        lookback,
        "rank",
    )
    return _select_latest_release(recent_df).select(
        *EXPERIMENT_STAGE_KEYS,
        F.col("run_id").alias("target_run_id"),
        F.col("start_ms").alias("target_start_ms"),
    )


def build_refresh_plan(deployments_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add each deployment's target run and refresh ``action``.

    A deployment is up to date only if its run's start time exactly matches the target's, because a
    release can be rolled back to an older run.
    """
    with_stage_df = deployments_df.withColumn(
        "stage", map_lookup("service", SERVICE_STAGES)
    )
    joined_df = skew_safe_join(
        with_stage_df,
        checkpoint(targets_df),
        EXPERIMENT_STAGE_KEYS,
        spread_by=["deployment_id"],
        how="left",
    )
    action = (
        F.when(F.col("target_run_id").isNull(), NO_RUN)
        .when(F.col("run_start_ms") == F.col("target_start_ms"), UP_TO_DATE)
        .otherwise(UPDATED)
    )
    return joined_df.withColumn("action", action)


def aggregate_epochs(runs_df: DataFrame) -> DataFrame:
    """Aggregate each run's logged batches by epoch, returning ``run_id`` and an ``epochs`` array.

    A run's batches are all in one row, so no shuffle is needed. Batches with a missing field, a
    non-finite loss or no rows are ignored.
    """

    def is_valid_batch(batch: Column) -> Column:
        is_complete = batch["epoch"].isNotNull() & batch["n_correct"].isNotNull()
        return is_complete & is_finite(batch["loss"]) & (batch["n_rows"] > 0)

    def accumulate_batch(acc: Column, batch: Column) -> Column:
        return F.struct(
            (acc["n_batches"] + 1).alias("n_batches"),
            (acc["n_rows"] + batch["n_rows"]).alias("n_rows"),
            (acc["loss"] + batch["loss"] * batch["n_rows"]).alias("loss"),
            (acc["n_correct"] + batch["n_correct"]).alias("n_correct"),
        )

    def summarise_epoch(batches: Column, epoch: Column) -> Column:
        initial_value = F.expr(
            "struct(0L as n_batches, 0L as n_rows, 0D as loss, 0L as n_correct)"
        )
        return F.aggregate(
            F.filter(batches, lambda batch: batch["epoch"] == epoch),
            initial_value,
            accumulate_batch,
            lambda acc: F.struct(
                epoch.alias("epoch"),
                acc["n_batches"].alias("n_batches"),
                acc["n_rows"].alias("n_rows"),
                (acc["loss"] / acc["n_rows"]).alias("loss"),
                (acc["n_correct"] / acc["n_rows"]).alias("accuracy"),
            ),
        )

    def summarise_all_epochs(batches: Column) -> Column:
        return F.transform(
            F.array_distinct(batches["epoch"]),
            lambda epoch: summarise_epoch(batches, epoch),
        )

    valid_runs_df = runs_df.filter(F.exists("batches", is_valid_batch))
    return valid_runs_df.select(
        "run_id",
        let(F.filter("batches", is_valid_batch), summarise_all_epochs).alias("epochs"),
    )


def best_epoch(epochs_col: str) -> Column:
    """Return the earliest epoch with the highest accuracy, or null if no accuracy is above 0."""

    def build_sort_key(epoch: Column) -> Column:
        return F.struct(
            (-epoch["accuracy"]).alias("shortfall"), epoch["epoch"], epoch.alias("all")
        )

    candidate_epochs = F.filter(epochs_col, lambda epoch: epoch["accuracy"] > 0)
    return F.array_min(F.transform(candidate_epochs, build_sort_key))["all"]


def _recency_sort_key() -> Column:
    """Return a key that sorts runs newest first, breaking ties by id.

    Uses bitwise NOT because, unlike negation, it cannot overflow.
    """
    return F.struct(F.bitwise_not("start_ms").alias("age"), "run_id")


def _select_latest_release(eval_runs_df: DataFrame) -> DataFrame:
    latest_run = F.min_by(F.struct("run_id", "start_ms"), _recency_sort_key()).alias(
        "newest"
    )
    return (
        eval_runs_df.filter("released")
        .groupBy(*EXPERIMENT_STAGE_KEYS)
        .agg(latest_run)
        .select(*EXPERIMENT_STAGE_KEYS, "newest.*")
    )
