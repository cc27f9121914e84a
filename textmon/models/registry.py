"""Resolve releases from tracked runs and load their packages from a model registry."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from textmon.errors import ModelError
from textmon.functions.events import SENTIMENT_SERVICE
from textmon.functions.statistics import is_probability
from textmon.models.releases import ServingPeriod
from textmon.models.sentiment import SentimentModel
from textmon.operators import runs
from textmon.sources.storage import commit_manifest, read_latest_manifest
from textmon.sources.tables import read_table

log = logging.getLogger(__name__)

# A package may be missing, have corrupt settings, or have tables that Spark cannot read.
_LOAD_ERRORS = (ValueError, KeyError, TypeError, PySparkException, Py4JError)


@dataclass(frozen=True)
class ModelRegistry:
    """Registry settings for one deployment. Each run's package is stored in ``folder/<run_id>``.

    ``deployments`` and ``tracking_runs`` are read from ``tables_dir``, which defaults to the job's
    data directory.
    """

    folder: str
    deployment_id: int
    tables_dir: str | None = None


class RegistrySchedule:
    """Like ``ReleaseSchedule``, but activates a release when detected, not at its release time.

    The active run is persisted in ``state_dir``, so it survives a restart.
    """

    changes = ()

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        registry: ModelRegistry,
        state_dir: str,
    ):
        self._spark = spark
        self._registry = registry
        self._state_dir = state_dir
        self._tables_dir = registry.tables_dir or data_dir
        deployments = read_table(spark, self._tables_dir, "deployments")
        deployment = deployments.filter(
            F.col("deployment_id") == registry.deployment_id
        ).first()
        if deployment is None or deployment.service != SENTIMENT_SERVICE:
            raise ModelError(
                f"there is no {SENTIMENT_SERVICE} deployment {registry.deployment_id}"
            )
        self._experiment_id = deployment.experiment_id
        initial_run = {name: deployment[name] for name in ("run_id", "run_start_ms")}
        self._state = {**initial_run, "attempts": []} | (
            read_latest_manifest(spark, state_dir) or {}
        )
        self._model: SentimentModel | None = None

    def refresh(self) -> list[dict]:
        """Activate the current release if it is new and valid, and return all attempts so far.

        A failed release is retried on the next refresh, but recorded again only if its error
        changes.
        """
        release = self._current_release()
        attempts = self._state["attempts"]
        if release is None or release.target_start_ms == self._state["run_start_ms"]:
            return attempts
        attempt = {"run_id": release.target_run_id, "fault": None}
        new_run = {}
        try:
            self._model = self._staged(release.target_run_id)
            new_run = {
                "run_id": release.target_run_id,
                "run_start_ms": release.target_start_ms,
            }
        except _LOAD_ERRORS as error:
            log.warning("run %s stays in service: %s", self._state["run_id"], error)
            attempt["fault"] = str(error).partition("\n")[0]
        if new_run or attempts[-1:] != [attempt]:
            self._state |= {**new_run, "attempts": [*attempts, attempt]}
            commit_manifest(self._spark, self._state_dir, self._state)
        return self._state["attempts"]

    def serving(self, calls: DataFrame) -> ServingPeriod:
        return ServingPeriod(run_id=self._state["run_id"])

    def model(self, period: ServingPeriod) -> SentimentModel:
        if self._model is None:
            self._model = self._staged(period.run_id)
        return self._model

    def _current_release(self) -> Row | None:
        tracking_runs = read_table(self._spark, self._tables_dir, "tracking_runs")
        experiment_runs = tracking_runs.filter(
            F.col("experiment_id") == self._experiment_id
        )
        stage = runs.SERVICE_STAGES[SENTIMENT_SERVICE]
        return (
            runs.get_production_targets(experiment_runs)
            .filter(F.col("stage") == stage)
            .first()
        )

    def _staged(self, run_id: str | None) -> SentimentModel:
        """Load a run's package and smoke-test it by scoring every term in its vocabulary."""
        model = SentimentModel.load(self._spark, f"{self._registry.folder}/{run_id}")
        scored = model.score_cleaned(model.vectorizer.terms.select("term"), "term")
        is_valid = is_probability("probability")
        n_terms, n_valid = scored.agg(F.count("*"), F.count_if(is_valid)).first()
        if n_terms == 0 or n_valid < n_terms:
            raise ModelError(
                f"the model of run {run_id} scores {n_valid} of its {n_terms} terms"
            )
        return model
