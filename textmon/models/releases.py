"""Determine which sentiment model release is active at a given time."""

import bisect
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.clock import ceil_time, epoch_minute
from textmon.functions.statistics import is_finite
from textmon.models.sentiment import INTERCEPT, SentimentModel
from textmon.sources.tables import read_table


@dataclass(frozen=True)
class ServingPeriod:
    """The period, beginning at epoch minute ``start``, in which ``run_id``'s package is served.

    ``package_since`` is earlier than ``start`` if the previous run used the same package. All four
    fields are None for the initial model, which is served before any release.
    """

    start: int | None = None
    run_id: str | None = None
    package_id: int | None = None
    package_since: int | None = None


class ReleaseSchedule:
    """Tracks ``model_releases`` and ``model_packages``, with ``first`` as the initial model.

    Releases are rare, so the list is held in memory. Only the most recently used model is cached.
    """

    def __init__(self, spark: SparkSession, data_dir: str, first: SentimentModel):
        self._spark = spark
        self._data_dir = data_dir
        self._first = first
        self._tenures = [ServingPeriod()]
        self._load = functools.lru_cache(maxsize=1)(self._read_package)

    def refresh(self) -> list[dict]:
        """Reload the releases and return all activation attempts in chronological order."""
        tables = ("model_releases", "model_packages")
        attempts = get_release_attempts(
            *[read_table(self._spark, self._data_dir, n) for n in tables]
        )
        attempts = attempts.toArrow().sort_by("minute").to_pylist()
        self._tenures = [ServingPeriod()]
        for minute, run_id, package_id, error in map(dict.values, attempts):
            previous = self._tenures[-1]
            if error is None:
                since = (
                    previous.package_since
                    if package_id == previous.package_id
                    else minute
                )
                self._tenures.append(ServingPeriod(minute, run_id, package_id, since))
        return attempts

    @property
    def changes(self) -> list[int]:
        return [period.start for period in self._tenures[1:]]

    def serving(self, calls: DataFrame) -> ServingPeriod:
        """Return the serving period for ``calls``, which must all fall within a single period."""
        minute = calls.select(epoch_minute("ts")).first()[0]
        return self._tenures[bisect.bisect_right(self.changes, minute)]

    def model(self, period: ServingPeriod) -> SentimentModel:
        return (
            self._first if period.package_id is None else self._load(period.package_id)
        )

    def _read_package(self, package_id: int) -> SentimentModel:
        return load_model_from_package(
            read_table(self._spark, self._data_dir, "model_packages"), package_id
        )


def load_model_from_package(packages: DataFrame, package_id: int) -> SentimentModel:
    package_df = packages.filter(F.col("package_id") == package_id)
    # The intercept and the terms are fetched separately, so persist to scan the table only once.
    package_df.persist()
    try:
        return SentimentModel.from_terms(
            package_df.select("term", "idf", "coefficient")
        )
    finally:
        package_df.unpersist()


def get_release_attempts(releases: DataFrame, packages: DataFrame) -> DataFrame:
    """Return ``minute``, ``run_id``, ``package_id`` and ``fault`` for each attempted release.

    Releases are polled on every minute boundary, and only the latest is attempted. Ties are broken
    by ``release_id``, and releases without a timestamp are ignored. ``fault`` is null on success.
    """
    polls = releases.dropna().groupBy(
        epoch_minute(ceil_time("released_at")).alias("minute")
    )
    release = F.struct("released_at", "release_id", "run_id", "package_id", "n_rows")
    latest = polls.agg(F.max(release).alias("newest")).select("minute", "newest.*")
    return add_package_errors(latest, packages).select(
        "minute", "run_id", "package_id", "fault"
    )


def add_package_errors(releases: DataFrame, packages: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each release's package validation error, or null if valid."""
    package_stats = packages.groupBy("package_id").agg(
        F.count("*").alias("n_found"),
        F.count_distinct("term").alias("n_distinct"),
        F.count_if(F.col("term") != INTERCEPT).alias("n_terms"),
        F.bool_and(is_finite("idf") & is_finite("coefficient")).alias("finite"),
    )
    error = (
        F.when(F.coalesce("n_terms", F.lit(0)) == 0, "no_terms")
        .when(F.col("n_found") != F.col("n_rows"), "incomplete")
        .when(F.col("n_distinct") < F.col("n_found"), "repeated_term")
        .when(~F.col("finite"), "not_finite")
    )
    joined = releases.join(package_stats, "package_id", "left")
    return joined.select(*releases.columns, error.alias("fault"))
