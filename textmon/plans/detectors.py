"""Self-contained drift detectors that are saved by one job, then loaded and run by another."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.operators.drift import NO_REFERENCE, SUMMARY_METRICS
from textmon.operators.frames import union_by_name
from textmon.operators.text_drift import TextDriftSettings, TextReference
from textmon.plans.drift import (
    COUNT_COLUMNS,
    build_feature_reports,
    build_replica_reports,
    report_to_json,
)
from textmon.plans.references import (
    ReferenceStore,
    load_references,
    read_named_samples,
    text_reference,
)
from textmon.sources.bundles import save_bundle
from textmon.sources.files import append_run_lines
from textmon.sources.tables import read_table
from textmon.sources.workspace import resolve_output_folder

TEXTS, FEATURES = "texts", "features"


@dataclass(frozen=True)
class DetectorConfig:
    """Configuration for monitoring ``texts`` per sentiment replica or ``features`` per ``detector_id``.

    ``detector_type`` selects the features to test. Minimum sample size and window size apply to texts only.
    """

    name: str
    watches: str
    settings: TextDriftSettings = TextDriftSettings()
    detector_type: str = "ks"

    def __post_init__(self) -> None:
        if self.watches not in (TEXTS, FEATURES):
            raise ValueError(f"{self.name} has to watch {TEXTS} or {FEATURES}")


DETECTORS = (
    DetectorConfig("text_default", TEXTS),
    DetectorConfig(
        "text_short",
        TEXTS,
        TextDriftSettings(0.01, min_sample_size=10, window_size=100),
    ),
    DetectorConfig("ks", FEATURES, TextDriftSettings(0.01), "ks"),
    DetectorConfig("chi2", FEATURES, TextDriftSettings(0.01), "chi2"),
    DetectorConfig("tabular", FEATURES, TextDriftSettings(0.01), "tabular"),
)


def saved_detector_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    detectors: Sequence[DetectorConfig] = DETECTORS,
) -> DataFrame:
    """Save detectors with their references and settings, then load and run them on current data.

    Texts are compared with the training reviews, and features with their reference rows. Later checks
    need only ``load_and_check_detectors`` and the ``out_dir/detectors`` directory.
    """
    output_dir = resolve_output_folder(spark, out_dir, "saved-detectors")
    samples = read_named_samples(spark, data_dir)
    get_text_reference = functools.cache(lambda: text_reference(spark, data_dir))
    for detector in detectors:
        path = f"{output_dir}/detectors/{detector.name}"
        settings = detector.settings
        if detector.watches == TEXTS:
            save_bundle(
                spark,
                replace(get_text_reference(), settings=settings).bundle(),
                path,
                replace=True,
            )
        else:
            reference = samples.filter("side = 'reference'")
            store = ReferenceStore(spark, path)
            store.set_feature_references(
                reference, samples, detector.detector_type, settings
            )
    names = [detector.name for detector in detectors]
    return load_and_check_detectors(
        spark, data_dir, f"{output_dir}/detectors", names, output_dir
    )


def load_and_check_detectors(
    spark: SparkSession,
    data_dir: str,
    detectors_dir: str,
    names: Sequence[str],
    out_dir: str | None = None,
) -> DataFrame:
    """Run saved detectors on the current requests and features, and write the reports as JSON.

    Returns one row per detector and replica or ``detector_id``. A detector that was never saved
    produces a single row with a null ``subject_id`` and the status ``no_reference``.
    """
    output_dir = resolve_output_folder(spark, out_dir, "detector-checks")
    reports = union_by_name(
        _run_saved_detector(spark, data_dir, f"{detectors_dir}/{name}").withColumn(
            "detector", F.lit(name)
        )
        for name in names
    )
    append_run_lines(
        reports, report_to_json("detector", "subject_id"), f"{output_dir}/reports"
    )
    return reports.selectExpr(
        *(
            "detector",
            "subject_id",
            "status",
            "sample_size",
            "n_features AS n_tests",
            "n_drifted",
        ),
        *("p_value", "p_min", "drift_score"),
    )


def _run_saved_detector(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    if ReferenceStore(spark, path).exists():
        return build_feature_reports(spark, data_dir, path).withColumnRenamed(
            "detector_id", "subject_id"
        )
    bundle = load_references(spark, path)
    if bundle and "term_steps" in bundle.tables:
        reference = TextReference.from_bundle(bundle)
        api_requests = read_table(spark, data_dir, "api_requests")
        reports = build_replica_reports(api_requests, reference, reference.settings)
        return reports.withColumnRenamed("replica_id", "subject_id")
    return spark.range(1, numPartitions=1).selectExpr(
        "bigint(NULL) AS subject_id",
        f"'{NO_REFERENCE}' AS status",
        "string(NULL) AS detector_type",
        *[f"0L AS {name}" for name in ("sample_size", *COUNT_COLUMNS)],
        *[f"double(NULL) AS {name}" for name in ("significance", *SUMMARY_METRICS)],
    )
