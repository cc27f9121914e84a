"""Review sentiment pipeline: prepare, features, train and evaluate, run individually or end to end.

The stages share one output folder::

    raw/train, raw/test   landed CSV          vocabulary, features   TF-IDF terms and vectors
    quarantine            rejected rows       model                  model package
    cleaned               cleaned corpus      predictions, metrics.json, loss_history, runs

A stage run individually resumes from the upstream outputs in that folder and inherits their input
files, vocabulary and settings. Only a setting overridden from its default causes an upstream stage
to rerun. If the prepare stage has never run, the ``reviews`` table is cleaned on the fly.
"""

import functools
from collections.abc import Callable
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmon.errors import DataCheckError
from textmon.functions.labels import DECISION_THRESHOLD, evaluation_label
from textmon.functions.text import Cleaning
from textmon.models.sentiment import (
    FittedRegression,
    RegressionSettings,
    SentimentModel,
    fit_regression,
)
from textmon.operators.corpora import (
    REVIEWS,
    SPLITS,
    combine_splits,
    prepare_corpus,
    get_rejected_rows,
    get_valid_rows,
)
from textmon.operators.frames import union_by_name
from textmon.operators.metrics import confusion, with_metrics
from textmon.operators.tfidf import (
    TfidfSettings,
    Vectorizer,
    fit_vectorizer,
    explode_sparse_vector,
)
from textmon.plans.inputs import read_cleaned_corpus, model_terms, load_production_model
from textmon.plans.reports import ReleaseCriteria, report_metrics
from textmon.plans.stages import (
    Stage,
    StageSwitches,
    import_vocabulary,
    build_features_stage,
    fingerprint_files,
    compute_fingerprint,
    sync_prepare_stage,
    inherit_settings,
    mark_stage_incomplete,
    save_vocabulary_digest,
    save_stage_inputs,
    load_stage_inputs,
    validate_vocabulary_digest,
    run_stage,
    run_stages,
)
from textmon.sources.bundles import remove_superseded_tables
from textmon.sources.files import (
    read_csv_by_header,
    write_csv,
    write_parquet,
    write_splits,
)
from textmon.sources.run_records import Run
from textmon.sources.tables import (
    validate_stored_schema,
    read_corpus,
    read_table,
    table_path,
)
from textmon.sources.workspace import checkpoint, resolve_output_folder

RAW_SCHEMA = "review_id bigint, text string, label int"
CLEANED_SCHEMA = "review_id bigint, split string, label int, clean_text string"
PREDICTIONS_SCHEMA = "review_id bigint, label int, probability double, predicted int"

LOWERCASE_ONLY = Cleaning(
    strip_tags=False, decode_references=False, collapse_whitespace=False
)


@dataclass(frozen=True)
class SentimentSettings:
    cleaning: Cleaning = Cleaning()
    tfidf: TfidfSettings = TfidfSettings()
    regression: RegressionSettings = RegressionSettings()
    threshold: float = DECISION_THRESHOLD
    criteria: ReleaseCriteria = ReleaseCriteria()
    experiment_id: int = 0


def reviews_prepare(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: Cleaning = Cleaning(),
    raw_dir: str | None = None,
) -> DataFrame:
    """Validate and clean the raw train and test files, writing rejected rows to ``quarantine``.

    Reads the CSV files in ``raw_dir/train`` and ``raw_dir/test``. If ``raw_dir`` is not set, they
    are first exported from the ``reviews`` table.
    """
    folder = resolve_output_folder(spark, out_dir, "reviews-prepare")
    stage = _build_prepare_stage(spark, data_dir, folder, cleaning, raw_dir)
    source_fingerprint = fingerprint_files(
        spark, raw_dir or table_path(data_dir, "reviews")
    )
    run_stage(spark, folder, source_fingerprint, stage, always=True)
    return _read_cleaned(spark, folder)


def reviews_tfidf_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SentimentSettings = SentimentSettings(),
) -> DataFrame:
    """Fit the n-gram vocabulary and IDF weights on the training reviews and save them."""
    folder = resolve_output_folder(spark, out_dir, "reviews-vocabulary")
    _record_feature_inputs(spark, folder, settings)
    prepare_fingerprint, settings = _sync_prepare_stage(
        spark, data_dir, folder, settings
    )
    if prepare_fingerprint:
        train_df = _read_cleaned(spark, folder).filter("split = 'train'")
    else:
        train_df = read_cleaned_corpus(
            spark, data_dir, REVIEWS, "train", settings.cleaning.for_words()
        )
    vectorizer = fit_vectorizer(train_df, "clean_text", settings.tfidf)
    mark_stage_incomplete(spark, folder, "features")
    return write_parquet(vectorizer.terms, f"{folder}/vocabulary")


def reviews_tfidf_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SentimentSettings = SentimentSettings(),
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Write an L2-normalized TF-IDF vector per review and return the saved term weights.

    Uses the vocabulary in ``vocabulary_dir`` if provided; otherwise fits a new one.
    """
    folder = resolve_output_folder(spark, out_dir, "reviews-features")
    _record_feature_inputs(spark, folder, settings, vocabulary_dir)
    _ensure_features(spark, data_dir, folder, settings)
    weights_df = _read_features(spark, folder).select(
        "review_id", "split", explode_sparse_vector("features")
    )
    term_weights_df = _read_vectorizer(spark, folder, settings).with_term(weights_df)
    return term_weights_df.select("review_id", "split", "term", "term_index", "weight")


def sentiment_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SentimentSettings = SentimentSettings(),
) -> DataFrame:
    """Fit and save the logistic regression, record the run, and return the saved coefficients.

    Reads the features in ``out_dir``, computing them first if they are missing or stale.
    """
    folder = resolve_output_folder(spark, out_dir, "sentiment-train")
    # Without an explicit out_dir, no downstream job will read the test features, so skip them.
    split = None if out_dir else "train"
    upstream_fingerprint, settings = _ensure_features(
        spark, data_dir, folder, settings, split
    )
    run_stage(
        spark,
        folder,
        upstream_fingerprint,
        _build_train_stage(spark, folder, settings),
        always=True,
    )
    return SentimentModel.load(spark, f"{folder}/model").coefficients()


def sentiment_training_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SentimentSettings = SentimentSettings(),
) -> DataFrame:
    """Return the training loss curve: the objective per training row after each iteration."""
    folder = resolve_output_folder(spark, out_dir, "sentiment-curve")
    train_df = _materialize_cleaned_reviews(spark, data_dir, settings, "train")
    vectors_df = fit_vectorizer(train_df, "clean_text", settings.tfidf).vectors(
        train_df, "clean_text"
    )
    examples_df = checkpoint(vectors_df.select("label", "features"))
    return _write_loss_history(
        spark, fit_regression(examples_df, settings.regression), folder
    )


def sentiment_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the test reviews with the packaged model and write the metrics report."""
    folder = resolve_output_folder(spark, out_dir, "sentiment-evaluate")
    run = Run("eval")
    model = load_production_model(spark, data_dir, model_dir)
    test_df = get_valid_rows(read_corpus(spark, data_dir, "reviews"), REVIEWS).filter(
        "split = 'test'"
    )
    inputs = {
        "test_data": table_path(data_dir, "reviews"),
        "model": model_dir or table_path(data_dir, "model_terms"),
    }
    return report_metrics(
        _with_predicted_label(model.score(test_df), model.threshold),
        folder,
        run,
        inputs,
    )


def sentiment_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SentimentSettings = SentimentSettings(),
    switches: StageSwitches = StageSwitches(),
    raw_dir: str | None = None,
) -> DataFrame:
    """Run all four sentiment stages, skipping up-to-date ones, and return the test predictions.

    Returns an empty DataFrame if the evaluate stage is disabled and has no up-to-date output.
    """
    folder = resolve_output_folder(spark, out_dir, "sentiment")
    if switches.features:
        _record_feature_inputs(spark, folder, settings)
    stages = [
        _build_prepare_stage(spark, data_dir, folder, settings.cleaning, raw_dir),
        _build_features_stage(
            spark, folder, settings, lambda: _read_cleaned(spark, folder)
        ),
        _build_train_stage(spark, folder, settings),
        Stage(
            "evaluate", settings.criteria, lambda: _evaluate(spark, folder, settings)
        ),
    ]
    source_fingerprint = fingerprint_files(
        spark, raw_dir or table_path(data_dir, "reviews")
    )
    if "evaluate" not in run_stages(
        spark, folder, source_fingerprint, stages, switches
    ):
        return spark.createDataFrame([], PREDICTIONS_SCHEMA)
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{folder}/predictions")


def sentiment_model_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: Cleaning = Cleaning(),
    threshold: float = DECISION_THRESHOLD,
    force: bool = False,
) -> DataFrame:
    """Package ``model_terms`` with its cleaning settings and threshold; return the reloaded terms."""
    folder = resolve_output_folder(spark, out_dir, "sentiment-model")
    SentimentModel.from_terms(model_terms(spark, data_dir), cleaning, threshold).save(
        folder, force
    )
    remove_superseded_tables(spark, folder)
    model = SentimentModel.load(spark, folder)
    return model.vectorizer.terms.withColumns(
        {
            "intercept": F.lit(model.intercept),
            "threshold": F.lit(float(model.threshold)),
        }
    )


def sentiment_batch_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write probability, class and class name for every review, regardless of split or label."""
    folder = resolve_output_folder(spark, out_dir, "sentiment-scores")
    reviews_df = read_corpus(spark, data_dir, "reviews").select("review_id", "text")
    scored_df = load_production_model(spark, data_dir, model_dir).predict(
        reviews_df, label="predicted"
    )
    predictions_df = write_parquet(scored_df.drop("text"), f"{folder}/predictions")
    n_inputs = read_table(spark, data_dir, "reviews").count()
    n_outputs = predictions_df.count()
    if n_outputs != n_inputs:
        raise DataCheckError(
            f"{n_outputs} predictions were written for {n_inputs} reviews"
        )
    return predictions_df


def sentiment_baseline_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SentimentSettings = SentimentSettings(cleaning=LOWERCASE_ONLY),
) -> DataFrame:
    """Train and evaluate with lowercasing only, as a baseline for the full text cleaning."""
    folder = resolve_output_folder(spark, out_dir, "sentiment-baseline")
    run = Run("baseline", settings.experiment_id)
    reviews_df = read_cleaned_corpus(
        spark, data_dir, REVIEWS, cleaning=settings.cleaning
    )
    vectorizer = fit_vectorizer(
        reviews_df.filter("split = 'train'"), "clean_text", settings.tfidf
    )
    vectors_df = checkpoint(
        vectorizer.vectors(reviews_df, "clean_text").drop("clean_text")
    )
    regression = fit_regression(
        vectors_df.filter("split = 'train'"), settings.regression
    )

    model = regression.as_model(vectorizer, settings.cleaning, settings.threshold)
    predictions_df = _with_predicted_label(
        model.score_vectors(vectors_df.filter("split = 'test'")), model.threshold
    )
    sizes = {"n_train": regression.n_rows, "n_terms": vectorizer.size}
    inputs = {
        "data": table_path(data_dir, "reviews"),
        **sizes,
        "parameters": asdict(settings),
    }
    metrics_df = report_metrics(predictions_df, folder, run, inputs, settings.criteria)
    report_df = metrics_df.withColumns(
        {name: F.lit(size).cast("long") for name, size in sizes.items()}
    )
    return report_df.select(
        "n_train", "n_test", "n_terms", *metrics_df.drop("n_test").columns
    )


def _build_prepare_stage(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    cleaning: Cleaning,
    raw_dir: str | None,
) -> Stage:
    def run() -> None:
        inputs = {"table": table_path(data_dir, "reviews"), "raw_dir": raw_dir}
        save_stage_inputs(spark, folder, "prepare", {"cleaning": cleaning}, **inputs)
        landing_dir = f"{folder}/raw"
        raw_df = (
            _read_raw(spark, raw_dir)
            if raw_dir
            else _round_trip_raw_csv(spark, data_dir, landing_dir)
        )
        write_parquet(get_rejected_rows(raw_df, REVIEWS), f"{folder}/quarantine")
        write_splits(
            prepare_corpus(raw_df, REVIEWS, cleaning).drop("text"), f"{folder}/cleaned"
        )

    return Stage("prepare", cleaning, run)


def _sync_prepare_stage(
    spark: SparkSession, data_dir: str, folder: str, settings: SentimentSettings
) -> tuple[str | None, SentimentSettings]:
    stage_factory = functools.partial(_build_prepare_stage, spark, data_dir, folder)
    return sync_prepare_stage(
        spark, folder, table_path(data_dir, "reviews"), settings, stage_factory
    )


def _round_trip_raw_csv(spark: SparkSession, data_dir: str, raw_dir: str) -> DataFrame:
    """Write the train and test rows to CSV, read them back, and union them with any other splits."""
    validate_stored_schema(spark, data_dir, "reviews")
    reviews_df = read_corpus(spark, data_dir, "reviews")
    for split in SPLITS:
        write_csv(
            reviews_df.filter(F.col("split") == split).drop("split"),
            f"{raw_dir}/{split}",
        )
    other_splits_df = read_table(spark, data_dir, "reviews").filter(
        ~F.col("split").isin(*SPLITS)
    )
    return union_by_name([other_splits_df, _read_raw(spark, raw_dir)])


def _read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    splits = {
        name: read_csv_by_header(spark, f"{raw_dir}/{name}", RAW_SCHEMA)
        for name in SPLITS
    }
    return combine_splits(splits, REVIEWS)


def _materialize_cleaned_reviews(
    spark: SparkSession,
    data_dir: str,
    settings: SentimentSettings,
    split: str | None = None,
) -> DataFrame:
    """Checkpoint the cleaned reviews for jobs that scan them twice, to fit and to transform."""
    cleaning = settings.cleaning.for_words()
    return checkpoint(read_cleaned_corpus(spark, data_dir, REVIEWS, split, cleaning))


def _read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    cleaned_df = spark.read.schema(CLEANED_SCHEMA).parquet(f"{folder}/cleaned")
    return cleaned_df.select("review_id", "split", "label", "clean_text")


def _record_feature_inputs(
    spark: SparkSession,
    folder: str,
    settings: SentimentSettings,
    vocabulary_dir: str | None = None,
) -> None:
    digest = (
        import_vocabulary(spark, vocabulary_dir, folder) if vocabulary_dir else None
    )
    feature_settings = {"cleaning": settings.cleaning, "tfidf": settings.tfidf}
    save_stage_inputs(spark, folder, "features", feature_settings, vocabulary=digest)


def _build_features_stage(
    spark: SparkSession,
    folder: str,
    settings: SentimentSettings,
    read: Callable[[], DataFrame],
) -> Stage:
    def write_features(vocabulary_df: DataFrame | None) -> None:
        cleaned_df, tfidf = read(), settings.tfidf
        if vocabulary_df is None:
            vectorizer = fit_vectorizer(
                cleaned_df.filter("split = 'train'"), "clean_text", tfidf
            )
        else:
            vectorizer = Vectorizer(vocabulary_df, tfidf.ngram_range)
        write_parquet(vectorizer.terms, f"{folder}/vocabulary")
        # Keep each label in the same row as its vector so they cannot become misaligned.
        vectors_df = vectorizer.vectors(cleaned_df, "clean_text").drop("clean_text")
        write_splits(vectors_df, f"{folder}/features")
        save_vocabulary_digest(
            _select_vocabulary_columns(vectorizer), f"{folder}/features"
        )

    return build_features_stage(spark, folder, settings.tfidf, write_features)


def _ensure_features(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    settings: SentimentSettings,
    split: str | None = None,
) -> tuple[str, SentimentSettings]:
    """Write the features if missing or stale; return their fingerprint and effective settings."""
    settings = inherit_settings(
        settings, load_stage_inputs(spark, folder, "features"), "tfidf"
    )
    prepare_fingerprint, settings = _sync_prepare_stage(
        spark, data_dir, folder, settings
    )
    read = functools.partial(_read_cleaned, spark, folder)
    if prepare_fingerprint is None:
        source_fingerprint = fingerprint_files(spark, table_path(data_dir, "reviews"))
        prepare_fingerprint = compute_fingerprint(source_fingerprint, settings.cleaning)
        read = functools.partial(
            _materialize_cleaned_reviews, spark, data_dir, settings, split
        )
    stage = _build_features_stage(spark, folder, settings, read)
    return run_stage(spark, folder, prepare_fingerprint, stage), settings


def _select_vocabulary_columns(vectorizer: Vectorizer) -> DataFrame:
    return vectorizer.terms.select("term", "term_index", "idf")


def _read_vectorizer(
    spark: SparkSession, folder: str, settings: SentimentSettings
) -> Vectorizer:
    return Vectorizer(
        spark.read.parquet(f"{folder}/vocabulary"), settings.tfidf.ngram_range
    )


def _read_features(spark: SparkSession, folder: str) -> DataFrame:
    schema = StructType.fromDDL("review_id bigint, split string, label int")
    return spark.read.schema(schema.add("features", VectorUDT())).parquet(
        f"{folder}/features"
    )


def _build_train_stage(
    spark: SparkSession, folder: str, settings: SentimentSettings
) -> Stage:
    parameters = (settings.regression, settings.threshold)
    return Stage("train", parameters, lambda: _train(spark, folder, settings))


def _train(spark: SparkSession, folder: str, settings: SentimentSettings) -> None:
    run = Run("train", settings.experiment_id)
    train_df = _read_features(spark, folder).filter("split = 'train'")
    regression = fit_regression(train_df, settings.regression)
    vectorizer = _read_vectorizer(spark, folder, settings)
    model = regression.as_model(vectorizer, settings.cleaning, settings.threshold)
    model.save(f"{folder}/model", force=True)

    train_metrics = with_metrics(
        confusion(_with_predicted_label(model.score_vectors(train_df), model.threshold))
    ).first()
    parameters = {
        "model": "logistic_regression",
        "solver": "l-bfgs",
        **asdict(settings.regression),
    }
    metrics = {
        "n_train_rows": regression.n_rows,
        "n_features": vectorizer.size,
        "train_accuracy": train_metrics.accuracy,
    }
    run.record(spark, f"{folder}/runs", parameters, metrics)


def _write_loss_history(
    spark: SparkSession, regression: FittedRegression, folder: str
) -> DataFrame:
    losses = regression.losses
    history = {
        "iteration": pa.array(range(len(losses)), pa.int32()),
        "n_train": [regression.n_rows] * len(losses),
        "loss": losses,
    }
    history_df = spark.createDataFrame(pa.table(history)).coalesce(1)
    return write_parquet(history_df, f"{folder}/loss_history")


def _evaluate(spark: SparkSession, folder: str, settings: SentimentSettings) -> None:
    run = Run("eval", settings.experiment_id)
    model = SentimentModel.load(spark, f"{folder}/model")
    validate_vocabulary_digest(
        _select_vocabulary_columns(model.vectorizer), f"{folder}/features"
    )
    test_df = _read_features(spark, folder).filter("split = 'test'")
    scored_df = model.score_vectors(test_df.drop("split"))
    predictions_df = write_parquet(
        _with_predicted_label(scored_df, model.threshold), f"{folder}/predictions"
    )
    inputs = {"test_data": f"{folder}/features", "model": f"{folder}/model"}
    report_metrics(predictions_df, folder, run, inputs, settings.criteria)


def _with_predicted_label(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.withColumn("predicted", evaluation_label("probability", threshold))
