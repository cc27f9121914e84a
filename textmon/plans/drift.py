"""Input drift detection: compare a model's input texts and features with its reference data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import SENTIMENT_SERVICE, drift_report_event, to_json_line
from textmon.operators import drift
from textmon.operators.corpora import REVIEWS
from textmon.operators.requests import (
    replica_window,
    extract_request_texts,
    to_text_records,
)
from textmon.operators.text_drift import (
    TextDriftSettings,
    TextReference,
    build_corpus_drift_reports,
    run_term_ks_tests,
)
from textmon.operators.windows import ITEM, has_role
from textmon.plans.inputs import (
    read_cleaned_corpus,
    load_production_vectorizer,
    train_review_words,
)
from textmon.plans.references import (
    ReferenceStore,
    select_detector_rows,
    feature_samples,
    monitoring_initialize,
    text_reference,
)
from textmon.sources.files import append_run_lines
from textmon.sources.storage import read_latest_manifest
from textmon.sources.tables import read_table
from textmon.sources.workspace import checkpoint, resolve_output_folder

FEATURE_KEYS = ("detector_id", "feature_index")
COUNT_COLUMNS = ("n_features", "n_drifted")


def feature_ks_drift(
    spark: SparkSession, data_dir: str, reference_dir: str | None = None
) -> DataFrame:
    """Run an exact two-sample Kolmogorov-Smirnov test on every numeric feature of each detector."""
    return drift.run_ks_tests(
        _read_numeric_observations(spark, data_dir, reference_dir), FEATURE_KEYS
    )


def feature_ks_approx(
    spark: SparkSession,
    data_dir: str,
    max_error: float = 0.01,
    reference_dir: str | None = None,
) -> DataFrame:
    """Screen numeric features for drift using an approximate KS distance that avoids a sort."""
    observations = _read_numeric_observations(spark, data_dir, reference_dir)
    return drift.approximate_ks_distances(observations, FEATURE_KEYS, max_error)


def feature_chi2_drift(
    spark: SparkSession, data_dir: str, reference_dir: str | None = None
) -> DataFrame:
    """Run a chi-square test on every categorical feature of each detector."""
    samples = feature_samples(spark, data_dir, reference_dir)
    observations = drift.explode_categorical_features(
        samples, ["detector_id"], "category_features"
    )
    return drift.run_chi2_tests(observations, FEATURE_KEYS)


def tabular_drift_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    significance: float | None = None,
    detector_type: str | None = None,
    reference_dir: str | None = None,
) -> DataFrame:
    """Compute each detector's overall feature drift status, and write the reports as JSON.

    Type ``ks`` tests only numeric features, ``chi2`` only categorical features, and ``tabular``
    both. An unknown type falls back to ``ks``. ``detector_type`` and ``significance`` default to
    the values saved with each detector's reference, or to ``tabular`` and 0.05 if there are none.
    """
    output_dir = resolve_output_folder(spark, out_dir, "tabular-drift")
    reports = build_feature_reports(
        spark, data_dir, reference_dir, significance, detector_type
    )
    append_run_lines(reports, report_to_json("detector_id"), f"{output_dir}/reports")
    return reports.select(
        "detector_id", "status", "sample_size", *COUNT_COLUMNS, *drift.SUMMARY_METRICS
    )


def request_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's TF-IDF weights for raw sentiment request texts, as used in drift tests."""
    vectorizer = load_production_vectorizer(spark, data_dir)
    weights = vectorizer.weights(_read_sentiment_texts(spark, data_dir), "text")
    return vectorizer.with_term(weights).select(
        "request_id", "term", "occurrences", "weight"
    )


def term_ks_drift(
    spark: SparkSession, data_dir: str, significance: float = drift.SIGNIFICANCE
) -> DataFrame:
    """Run a KS test on each term's weights, comparing all live requests with the training reviews."""
    vectorizer = load_production_vectorizer(spark, data_dir)
    train = train_review_words(spark, data_dir)
    request_texts = checkpoint(_read_sentiment_texts(spark, data_dir))
    # Checkpoint the reviews, since both the row count and the vectorization need their texts.
    train = checkpoint(train)
    ks_results = run_term_ks_tests(
        vectorizer.weights(train, "text"),
        vectorizer.weights(request_texts, "text"),
        train.count(),
        request_texts.count(),
        vectorizer.size,
    )
    has_drifted = F.col("p_value") < F.try_divide(
        F.lit(significance), F.lit(vectorizer.size)
    )
    return vectorizer.with_term(ks_results).select(
        "term",
        "reference_docs",
        "current_docs",
        "distance",
        "p_value",
        has_drifted.alias("drifted"),
    )


def corpus_drift_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TextDriftSettings = TextDriftSettings(),
    reference_path: str | None = None,
    corpus_paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Check whole corpora for drift before they are served, and write the reports as JSON.

    The paths point to Parquet tables with a ``text`` column, which is used as is. By default, the
    cleaned test reviews and the raw messages are checked against the cleaned training reviews.
    """
    output_dir = resolve_output_folder(spark, out_dir, "corpus-drift")
    read_parquet = spark.read.parquet
    vectorizer = load_production_vectorizer(spark, data_dir)
    reference = (
        read_parquet(reference_path)
        if reference_path
        else train_review_words(spark, data_dir)
    )
    if corpus_paths:
        corpora = {name: read_parquet(path) for name, path in corpus_paths.items()}
    else:
        test_reviews = read_cleaned_corpus(spark, data_dir, REVIEWS, "test").selectExpr(
            "clean_text AS text"
        )
        corpora = {
            "test_reviews": test_reviews,
            "messages": read_table(spark, data_dir, "messages"),
        }
    reports = checkpoint(
        build_corpus_drift_reports(vectorizer, reference, corpora, settings)
    )
    enriched_reports = _with_settings_columns(
        reports.withColumn("n_features", F.lit(vectorizer.size)), settings
    )
    append_run_lines(
        enriched_reports, report_to_json("corpus"), f"{output_dir}/reports"
    )
    return reports


def text_drift_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: TextDriftSettings | None = None,
    reference_dir: str | None = None,
) -> DataFrame:
    """Check each sentiment replica's latest request texts for drift.

    ``settings`` defaults to the settings saved with the reference.
    """
    output_dir = resolve_output_folder(spark, out_dir, "text-drift")
    reference = text_reference(spark, data_dir, reference_dir)
    settings = settings or reference.settings
    reports = build_replica_reports(
        read_table(spark, data_dir, "api_requests"), reference, settings
    )
    append_run_lines(
        reports, drift_report_event(settings.significance), f"{output_dir}/events"
    )
    return reports.select("replica_id", "status", "sample_size", *drift.SUMMARY_METRICS)


def sampled_reference_drift_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check text drift against the saved sample of training reviews, using its saved settings.

    The references are initialised in ``out_dir/references`` on the first run only, so that later
    checks no longer read the corpus.
    """
    output_dir = resolve_output_folder(spark, out_dir, "sampled-text-drift")
    reference_dir = f"{output_dir}/references"
    if read_latest_manifest(spark, reference_dir) is None:
        monitoring_initialize(spark, data_dir, reference_dir)
    return text_drift_check(spark, data_dir, output_dir, reference_dir=reference_dir)


def build_feature_reports(
    spark: SparkSession,
    tables_dir: str,
    reference_dir: str | None,
    significance: float | None = None,
    detector_type: str | None = None,
) -> DataFrame:
    """Build and checkpoint a drift report per feature detector, including the settings used."""
    samples = feature_samples(spark, tables_dir, reference_dir)
    sample_size = F.count_if(F.col("side") == "current").alias("sample_size")
    detectors = samples.groupBy("detector_id").agg(sample_size)
    settings = {
        "detector_type": F.lit("tabular"),
        "significance": F.lit(drift.SIGNIFICANCE),
    }
    if reference_dir is not None:
        saved_settings = select_detector_rows(
            ReferenceStore(spark, reference_dir).feature_settings()
        )
        detectors = detectors.join(saved_settings, "detector_id", "left")
        settings = {
            name: F.coalesce(name, default) for name, default in settings.items()
        }
    if detector_type is not None:
        settings["detector_type"] = F.lit(drift.normalize_detector_type(detector_type))
    if significance is not None:
        settings["significance"] = F.lit(significance)
    return checkpoint(
        drift.build_feature_drift_reports(
            samples, checkpoint(detectors.withColumns(settings))
        )
    )


def build_replica_reports(
    api_requests: DataFrame, reference: TextReference, settings: TextDriftSettings
) -> DataFrame:
    """Build and checkpoint a drift report on each sentiment replica's latest texts, adding the settings used."""
    window = replica_window(settings.window_size)
    window_records = checkpoint(
        window.essentials(to_text_records(api_requests, SENTIMENT_SERVICE))
    )
    replica_sizes = window.latest_sizes(window_records)
    buffered_items = window.latest_items(window_records)
    texts = window_records.filter(has_role(ITEM))
    reports = reference.reports(
        replica_sizes, buffered_items, texts, "replica_id", settings
    )
    return _with_settings_columns(checkpoint(reports.drop("window_size")), settings)


def report_to_json(*key_cols: str) -> Column:
    """Serialize a row from ``build_feature_reports`` or ``build_replica_reports`` as JSON."""
    return to_json_line(
        *key_cols,
        "status",
        (F.col("status") == drift.DRIFT_DETECTED).alias("drift_detected"),
        "p_value",
        F.col("significance").alias("threshold"),
        "drift_score",
        "sample_size",
        F.current_timestamp().alias("timestamp"),
        F.struct(*COUNT_COLUMNS).alias("feature_drifts"),
        F.struct("detector_type", "p_min", "p_median", "p_std").alias("details"),
    )


def _with_settings_columns(
    reports: DataFrame, settings: TextDriftSettings
) -> DataFrame:
    settings_cols = {
        "detector_type": F.lit("ks"),
        "significance": F.lit(settings.significance),
    }
    return reports.withColumns(settings_cols)


def _read_numeric_observations(
    spark: SparkSession, data_dir: str, reference_dir: str | None
) -> DataFrame:
    samples = feature_samples(spark, data_dir, reference_dir)
    return drift.explode_numeric_features(samples, ["detector_id"], "numeric_features")


def _read_sentiment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_request_texts(
        read_table(spark, data_dir, "api_requests"), SENTIMENT_SERVICE
    )
