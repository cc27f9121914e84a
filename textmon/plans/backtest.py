"""Backtest released models against the production model on the test reviews."""

import functools
import itertools
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from textmon.models import comparison
from textmon.models.comparison import ShippedPackage
from textmon.models.custom import FileModel, TextModel, score_with
from textmon.models.releases import load_model_from_package, add_package_errors
from textmon.models.sentiment import SentimentModel
from textmon.operators.corpora import REVIEWS, get_valid_rows
from textmon.operators.metrics import compare_with_predecessor
from textmon.plans.inputs import load_production_model
from textmon.plans.reports import ReleaseCriteria
from textmon.sources.files import write_parquet
from textmon.sources.storage import Location
from textmon.sources.tables import read_corpus, read_table
from textmon.sources.workspace import resolve_output_folder

REPORT_SCHEMA = (
    "release_id bigint, run_id string, package_id bigint, loaded boolean, n_test bigint, "
    "accuracy double, f1 double, n_fixed bigint, n_broken bigint, mean_abs_change double, "
    "passed boolean, fault string"
)

# Model files may be missing or corrupt, and custom model code may fail on an executor.
_MODEL_ERRORS = (
    ValueError,
    KeyError,
    ImportError,
    AttributeError,
    PySparkException,
    Py4JError,
)
# Save packages concurrently: each save runs a few small jobs that leave most of the cluster idle.
_MAX_CONCURRENT_SAVES = 4


def release_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    criteria: ReleaseCriteria = ReleaseCriteria(),
    own_models: Mapping[int, TextModel | FileModel] | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate every release on the test reviews against the criteria and the production model.

    Each valid package is saved under ``packages`` and scored once from those files. ``own_models``
    maps a ``release_id``, registered or not, to a custom model. A model that fails to load does not
    block the others; its error is recorded in the ``fault`` column of the ``report`` table. Each
    successfully loaded release gets a JSON file under ``metrics``.
    """
    output_path = resolve_output_folder(spark, out_dir, "release-backtest")
    own_models = {
        int(release_id): model for release_id, model in (own_models or {}).items()
    }
    packages = read_table(spark, data_dir, "model_packages")
    validated = add_package_errors(
        read_table(spark, data_dir, "model_releases"), packages
    )
    release_rows = validated.select(
        "release_id", "run_id", "package_id", "fault"
    ).collect()
    releases = {release_id: {"release_id": release_id} for release_id in own_models}
    releases |= {row.release_id: row.asDict() for row in release_rows}

    reviews = get_valid_rows(read_corpus(spark, data_dir, "reviews"), REVIEWS).where(
        "split = 'test'"
    )
    baseline_scores = load_production_model(spark, data_dir, model_dir).score(
        reviews.select("text", "label")
    )
    test = baseline_scores.withColumnRenamed("probability", "before")
    valid_package_ids = {
        r.package_id
        for r in release_rows
        if r.fault is None and r.release_id not in own_models
    }
    package_results = _evaluate_packages(
        test, packages, sorted(valid_package_ids), f"{output_path}/packages"
    )

    for release_id, release in releases.items():
        if release_id in own_models:
            release |= _evaluate_model(
                test, functools.partial(score_with, model=own_models[release_id])
            )
        elif release["fault"] is None:
            release |= package_results[release["package_id"]]
        release["loaded"] = release["fault"] is None
        release["passed"] = release["loaded"] and criteria.are_met(release)
        if release["loaded"]:
            metrics_file = Location(
                spark, f"{output_path}/metrics/release-{release_id}.json"
            )
            metrics_file.write_json({**release, "release_criteria": asdict(criteria)})
    arrow_schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))
    report = spark.createDataFrame(
        pa.Table.from_pylist(list(releases.values()), arrow_schema)
    )
    return write_parquet(report.coalesce(1), f"{output_path}/report").drop("fault")


def _evaluate_packages(
    test: DataFrame, packages: DataFrame, package_ids: list[int], packages_dir: str
) -> dict[int, dict]:
    """Evaluate packages in batches that share a scan; oversized ones are evaluated individually."""
    spark, results, batchable_packages = test.sparkSession, {}, {}

    def stage_package(package_id: int) -> None:
        path = f"{packages_dir}/{package_id}"
        load_model_from_package(packages, package_id).save(path, force=True)
        try:
            model = SentimentModel.load(spark, path)
            if model.vectorizer.size <= comparison.MAX_TERMS_PER_PACKAGE:
                batchable_packages[package_id] = ShippedPackage.from_folder(spark, path)
            else:
                results[package_id] = _evaluate_model(test, model.score)
        except _MODEL_ERRORS as error:
            results[package_id] = _build_failure_result(error)

    with ThreadPoolExecutor(_MAX_CONCURRENT_SAVES) as pool:
        list(pool.map(stage_package, package_ids))
    for ids in itertools.batched(
        sorted(batchable_packages), comparison.MAX_PACKAGES_PER_BATCH
    ):
        candidates = comparison.probabilities(
            "text", [batchable_packages[package_id] for package_id in ids]
        )
        results |= zip(ids, _compute_metrics(test, candidates))
    return results


def _evaluate_model(test: DataFrame, score: Callable[[DataFrame], DataFrame]) -> dict:
    try:
        return _compute_metrics(score(test), [F.col("probability")])[0]
    except _MODEL_ERRORS as error:
        return _build_failure_result(error)


def _compute_metrics(scored: DataFrame, candidates: list[Column]) -> list[dict]:
    metrics = (
        compare_with_predecessor(scored, candidates).toArrow().sort_by("candidate")
    )
    return [
        {**row, "fault": None} for row in metrics.drop_columns("candidate").to_pylist()
    ]


def _build_failure_result(error: Exception) -> dict:
    """Return the error as a ``fault``, using the last exception line of any executor traceback."""
    message = f"{type(error).__name__}: {error}"
    causes = re.findall(r"^[\w.]+(?:Error|Exception): .*", message, re.MULTILINE)
    return {"fault": causes[-1] if causes else message}
