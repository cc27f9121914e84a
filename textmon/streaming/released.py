"""Sentiment service streams that hot-swap models and drift references based on a releases table."""

import functools
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.events import SENTIMENT_SERVICE, drift_report_event
from textmon.functions.text import Cleaning, clean_text
from textmon.models.registry import ModelRegistry, RegistrySchedule
from textmon.models.releases import ReleaseSchedule, ServingPeriod
from textmon.models.sentiment import SentimentModel
from textmon.operators import requests
from textmon.operators.corpora import REVIEWS, get_valid_rows
from textmon.operators.monitors import MonitorSettings, OutputReference
from textmon.operators.text_drift import TextDriftSettings, TextReference
from textmon.operators.windows import CHECK, ITEM, RESET, CountWindow, has_role
from textmon.plans.inputs import load_production_model, train_review_words
from textmon.plans.references import output_reference, text_reference
from textmon.plans.stages import fingerprint_files
from textmon.sources.bundles import (
    Bundle,
    load_bundle,
    remove_superseded_tables,
    save_bundle,
)
from textmon.sources.storage import Location, read_latest_manifest
from textmon.sources.tables import read_corpus, table_path
from textmon.sources.workspace import checkpoint, resolve_output_folder
from textmon.streaming.calls import (
    SENTIMENT_PREDICTIONS_SCHEMA,
    run_service_stream,
    serve_batch,
)
from textmon.streaming.runner import (
    StreamOptions,
    append_lines,
    append_rows,
    read_appended,
    read_stream,
    run_stream,
)
from textmon.streaming.state import WindowStateStore
from textmon.streaming.steps import BatchHandler, split_into_time_steps

REINITIALIZE_ENDPOINT = "/monitoring/reinitialize"
CHECKS_SCHEMA = (
    "request_id bigint, ts timestamp, replica_id bigint, run_id string, sample_size bigint, "
    "text_status string, text_p_value double, drift_score double, n_predictions bigint, "
    "output_status string, output_p_value double"
)

ReviewsLoader = Callable[[], tuple[DataFrame, DataFrame]]
TextCleaner = Callable[[DataFrame, Cleaning], DataFrame]
ReferencesLoader = Callable[[], tuple[TextReference, OutputReference]]


def model_hot_swap_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Score each sentiment request with the latest valid model released as of its timestamp.

    The initial model comes from the ``model_terms`` table and has a null ``run_id``. Releases are
    reloaded before every batch. A corrupt package leaves the previous model active; ``swaps.json``
    records the swap attempts and failure reasons.

    With a ``registry``, the stream runs as a single deployment instead: the latest production run
    of its experiment is activated before the next batch, once its package loads and validates.
    """
    folder = resolve_output_folder(spark, out_dir, "released-serving")
    if registry:
        schedule = RegistrySchedule(spark, data_dir, registry, f"{folder}/serving")
    else:
        schedule = ReleaseSchedule(
            spark, data_dir, load_production_model(spark, data_dir)
        )

    def process_step(
        calls: DataFrame, step_id: int, tenure: ServingPeriod, model: SentimentModel
    ) -> None:
        def predict(texts: DataFrame) -> DataFrame:
            return _with_run_id(model.predict(texts), tenure)

        serve_batch(calls, step_id, folder, SENTIMENT_SERVICE, predict)

    process_batch = _split_by_active_model(
        spark, schedule, folder, options, process_step
    )
    run_service_stream(
        spark, data_dir, SENTIMENT_SERVICE, process_batch, folder, options
    )
    return read_appended(
        spark, f"{folder}/predictions", f"{SENTIMENT_PREDICTIONS_SCHEMA}, run_id string"
    )


def monitoring_reinitialize_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    texts: TextDriftSettings = TextDriftSettings(),
    outputs: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Evaluate the drift checks in a time-ordered feed against the active model's references.

    When the active package changes, ``references`` is rebuilt with the new model and every
    replica's buffers are reset. The text reference uses all training reviews, and the output
    reference uses all test reviews. A reinitialize call clears only its own replica's buffers.
    """
    folder = resolve_output_folder(spark, out_dir, "released-monitoring")
    reference_dir = f"{folder}/references"
    window = requests.replica_window(max(texts.window_size, outputs.window_size))
    schema = f"{requests.RECORD_SCHEMA}, text string, probability double"
    load_reviews = make_reviews_loader(spark, data_dir)
    # Packages have different vocabularies but can reuse the cleaned test reviews.
    cached_cleaner = functools.lru_cache(maxsize=1)(_clean_and_checkpoint)
    load_references = make_references_loader(spark, data_dir, reference_dir)

    def process_step(
        records: DataFrame, step_id: int, tenure: ServingPeriod, model: SentimentModel
    ) -> None:
        def process_checks(checks: DataFrame, items: DataFrame) -> None:
            results = _run_drift_checks(
                checks, items, window, load_references, texts, outputs
            )
            reports = append_rows(
                _with_run_id(results, tenure), f"{folder}/reports", step_id
            )
            extra_fields = {
                name: F.col(name)
                for name in ("run_id", "output_status", "output_p_value")
            }
            event = drift_report_event(
                texts.significance, checked_at=F.col("ts"), **extra_fields
            )
            column_renames = {"text_status": "status", "text_p_value": "p_value"}
            append_lines(
                reports.withColumnsRenamed(column_renames),
                event,
                f"{folder}/events",
                step_id,
            )

        _ensure_references(
            spark, load_reviews, cached_cleaner, reference_dir, tenure, model
        )
        state_dir = f"{folder}/buffers/since={tenure.package_since or 'start'}"
        scored_records = _round_probabilities(model.score(records))
        WindowStateStore(spark, state_dir, schema, window).answer_checks(
            scored_records, step_id, process_checks
        )

    raw_requests = read_stream(spark, data_dir, "api_requests", options, ordered=True)
    roles = {**requests.ENDPOINT_ROLES, REINITIALIZE_ENDPOINT: RESET}
    stream = requests.to_text_records(raw_requests, SENTIMENT_SERVICE, roles)
    schedule = ReleaseSchedule(spark, data_dir, load_production_model(spark, data_dir))
    process_batch = _split_by_active_model(
        spark, schedule, folder, options, process_step
    )
    run_stream(
        stream.filter(has_role(ITEM, RESET, CHECK)), process_batch, folder, options
    )
    return read_appended(spark, f"{folder}/reports", CHECKS_SCHEMA)


def _split_by_active_model(
    spark: SparkSession,
    schedule: ReleaseSchedule | RegistrySchedule,
    folder: str,
    options: StreamOptions,
    handle: Callable[[DataFrame, int, ServingPeriod, SentimentModel], None],
) -> BatchHandler:
    """Wrap ``handle`` to split batches at model swaps and run each step with its active model."""

    def refresh_swap_times() -> Sequence[int]:
        Location(spark, f"{folder}/swaps.json").write_json(schedule.refresh())
        return schedule.changes

    def process_step(calls: DataFrame, step_id: int) -> None:
        serving_period = schedule.serving(calls)
        handle(calls, step_id, serving_period, schedule.model(serving_period))

    return split_into_time_steps(process_step, options, refresh_swap_times)


def make_reviews_loader(spark: SparkSession, data_dir: str) -> ReviewsLoader:
    """Return a loader for the cleaned train and raw test reviews, cached until their files change."""

    @functools.lru_cache(maxsize=1)
    def load_reviews(version: str) -> tuple[DataFrame, DataFrame]:
        test_reviews = get_valid_rows(
            read_corpus(spark, data_dir, "reviews"), REVIEWS
        ).filter("split = 'test'")
        splits = (
            train_review_words(spark, data_dir),
            test_reviews.select("review_id", "text"),
        )
        return tuple(map(checkpoint, splits))

    return lambda: load_reviews(
        fingerprint_files(spark, table_path(data_dir, "reviews"))
    )


def make_references_loader(
    spark: SparkSession, data_dir: str, folder: str
) -> ReferencesLoader:
    """Return a loader for the text and output references in ``folder``, cached until replaced."""

    @functools.lru_cache(maxsize=1)
    def load_references(version: str) -> tuple[TextReference, OutputReference]:
        return text_reference(spark, data_dir, folder), output_reference(
            spark, data_dir, folder
        )

    return lambda: load_references(str(read_latest_manifest(spark, folder)))


def _clean_and_checkpoint(texts: DataFrame, cleaning: Cleaning) -> DataFrame:
    return checkpoint(
        texts.withColumn("text", clean_text("text", cleaning.for_words()))
    )


def _ensure_references(
    spark: SparkSession,
    reviews: ReviewsLoader,
    cleaned: TextCleaner,
    folder: str,
    tenure: ServingPeriod,
    model: SentimentModel,
) -> None:
    saved_bundle = load_bundle(spark, folder)
    if saved_bundle and saved_bundle.settings["package_id"] == tenure.package_id:
        return
    train_reviews, test_reviews = reviews()
    text_bundle = TextReference.from_texts(model.vectorizer, train_reviews).bundle()
    scored_reviews = model.score_cleaned(cleaned(test_reviews, model.cleaning), "text")
    tables = {
        **text_bundle.tables,
        "probabilities": _round_probabilities(scored_reviews).select("probability"),
    }
    settings = {**text_bundle.settings, "package_id": tenure.package_id}
    save_bundle(spark, Bundle(tables, settings), folder, replace=True)
    remove_superseded_tables(spark, folder)


def _run_drift_checks(
    checks: DataFrame,
    items: DataFrame,
    window: CountWindow,
    load_references: ReferencesLoader,
    texts: TextDriftSettings,
    outputs: MonitorSettings,
) -> DataFrame:
    """Test the most recent texts and probabilities in each check's window for drift."""
    text_ref, output_ref = load_references()

    def limit_window(size: int) -> tuple[DataFrame, CountWindow]:
        capped_checks = checks.withColumn(
            "window_size", F.least("window_size", F.lit(size))
        )
        return capped_checks, replace(window, size=size)

    text_results = text_ref.answer_checks(
        *limit_window(texts.window_size), items, texts
    ).select(
        *("request_id", "ts", "replica_id", "sample_size", "drift_score"),
        F.col("status").alias("text_status"),
        F.col("p_value").alias("text_p_value"),
    )

    service_col = F.lit(SENTIMENT_SERVICE)
    output_checks, output_window = limit_window(outputs.window_size)
    output_checks = output_checks.withColumns(
        {"window_id": F.col("request_id"), "service": service_col}
    )
    predictions = items.drop("text").withColumn("service", service_col)
    output_results = output_ref.test_windows(
        output_checks, output_window, predictions, outputs
    ).select(
        "request_id",
        F.col("sample_size").alias("n_predictions"),
        F.col("status").alias("output_status"),
        F.col("p_value").alias("output_p_value"),
    )
    return text_results.join(output_results, "request_id")


def _round_probabilities(df: DataFrame) -> DataFrame:
    """Round probabilities to nine decimals so that floating-point noise does not break ties."""
    return df.withColumn("probability", F.round("probability", 9))


def _with_run_id(df: DataFrame, tenure: ServingPeriod) -> DataFrame:
    return df.withColumn("run_id", F.lit(tenure.run_id).cast("string"))
