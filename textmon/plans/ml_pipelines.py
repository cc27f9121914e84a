"""Export, scoring and tuning jobs for the sentiment and spam Spark ML pipelines."""

import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.models.ml_stages import to_pipeline_model, build_sentiment_pipeline
from textmon.models.spam_stages import to_spam_pipeline_model, build_spam_pipeline
from textmon.operators.corpora import MESSAGES, REVIEWS, prepare_corpus, get_valid_rows
from textmon.plans.inputs import load_production_model
from textmon.plans.sentiment import SentimentSettings
from textmon.plans.spam import SpamSettings, packaged_spam_model
from textmon.sources.files import write_parquet
from textmon.sources.storage import Location
from textmon.sources.tables import read_corpus
from textmon.sources.workspace import checkpoint, resolve_output_folder

# Each fit runs many short Spark jobs, so concurrent fits improve cluster utilization.
_MAX_CONCURRENT_FITS = 3


def sentiment_pipeline_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pipeline_dir: str | None = None,
) -> DataFrame:
    """Score every raw review with the ``PipelineModel`` saved in ``pipeline_dir``.

    If ``pipeline_dir`` is omitted, first export the packaged model to ``out_dir/pipeline``. An
    existing export is never overwritten.
    """
    folder = resolve_output_folder(spark, out_dir, "sentiment-pipeline")
    if pipeline_dir is None:
        pipeline_dir = _new_pipeline_dir(spark, folder)
        to_pipeline_model(load_production_model(spark, data_dir, model_dir)).save(
            pipeline_dir
        )
    reviews = read_corpus(spark, data_dir, "reviews").select("review_id", "text")
    predictions = PipelineModel.load(str(pipeline_dir)).transform(reviews)
    return write_parquet(predictions.drop("text"), f"{folder}/predictions")


def sentiment_cross_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SentimentSettings = SentimentSettings(),
    penalties: Sequence[float] = (0.3, 1.0, 3.0),
    vocabulary_sizes: Sequence[int] = (),
    n_folds: int = 3,
) -> DataFrame:
    """Tune the penalty and vocabulary size by cross-validated ROC AUC on the training set.

    To prevent data leakage, duplicate texts share a fold and the vocabulary is fitted per fold.
    The best model is refitted on the full training set and saved as ``pipeline``.
    """
    folder = resolve_output_folder(spark, out_dir, "sentiment-tuning")
    stage_settings = (
        settings.cleaning,
        settings.tfidf,
        settings.regression,
        settings.threshold,
    )
    pipeline = build_sentiment_pipeline(*stage_settings)
    _, tfidf, regression, _ = pipeline.getStages()
    train = get_valid_rows(read_corpus(spark, data_dir, "reviews"), REVIEWS).filter(
        "split = 'train'"
    )
    grid = {
        "max_terms": (tfidf.maxTerms, vocabulary_sizes or [settings.tfidf.max_terms]),
        "penalty": (regression.penalty, list(map(float, penalties))),
    }
    return _tune_pipeline(
        pipeline, train.select("text", "label"), grid, n_folds, folder
    )


def spam_pipeline_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pipeline_dir: str | None = None,
) -> DataFrame:
    """Score every raw message with the ``PipelineModel`` saved in ``pipeline_dir``.

    If ``pipeline_dir`` is omitted, first export the model in ``model_dir`` (or a newly trained one)
    to ``out_dir/pipeline``. An existing export is never overwritten.
    """
    folder = resolve_output_folder(spark, out_dir, "spam-pipeline")
    if pipeline_dir is None:
        pipeline_dir = _new_pipeline_dir(spark, folder)
        model = packaged_spam_model(spark, data_dir, folder, model_dir)
        to_spam_pipeline_model(model).save(pipeline_dir)
    messages = read_corpus(spark, data_dir, "messages").select("message_id", "text")
    predictions = PipelineModel.load(str(pipeline_dir)).transform(messages)
    return write_parquet(predictions.drop("text"), f"{folder}/predictions")


def spam_cross_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: SpamSettings = SpamSettings(),
    min_frequencies: Sequence[int] = (1, 3),
    lengths: Sequence[int] = (),
    n_folds: int = 3,
) -> DataFrame:
    """Tune the minimum token frequency and sequence length by cross-validated ROC AUC.

    To prevent data leakage, duplicate messages from a spam campaign share a fold. The best model
    is refitted on the full training set and saved as ``pipeline``.
    """
    folder = resolve_output_folder(spark, out_dir, "spam-tuning")
    stage_settings = (
        settings.cleaning,
        settings.sequences,
        settings.training,
        settings.threshold,
    )
    pipeline = build_spam_pipeline(*stage_settings)
    encoder = pipeline.getStages()[1]
    messages = prepare_corpus(
        read_corpus(spark, data_dir, "messages"), MESSAGES, settings.cleaning
    )
    train = messages.filter("split = 'train'").select("message_id", "text", "label")
    grid = {
        "min_frequency": (encoder.minFrequency, min_frequencies),
        "length": (encoder.length, lengths or [settings.sequences.length]),
    }
    return _tune_pipeline(pipeline, train, grid, n_folds, folder)


def _tune_pipeline(
    pipeline: Pipeline,
    train: DataFrame,
    grid: Mapping[str, tuple[Param, Sequence]],
    n_folds: int,
    folder: str,
) -> DataFrame:
    """Cross-validate the stages between cleaning and postprocessing, and save the best pipeline.

    ``grid`` maps each output column name to a parameter and its candidate values.
    """
    spark, (cleaner, *estimators, postprocessor) = (
        train.sparkSession,
        pipeline.getStages(),
    )
    pipeline_dir = _new_pipeline_dir(spark, folder)
    fold = F.pmod(F.xxhash64("clean_text"), F.lit(n_folds)).cast("int")
    cleaned = checkpoint(cleaner.transform(train).drop("text").withColumn("fold", fold))

    params, param_values = zip(*grid.values())
    trials = list(itertools.product(*param_values))
    cv_model = CrossValidator(
        estimator=Pipeline(stages=estimators),
        estimatorParamMaps=[dict(zip(params, trial)) for trial in trials],
        evaluator=BinaryClassificationEvaluator(rawPredictionCol="probability"),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=_MAX_CONCURRENT_FITS,
    ).fit(cleaned)
    PipelineModel([cleaner, *cv_model.bestModel.stages, postprocessor]).save(
        pipeline_dir
    )

    best_index = cv_model.avgMetrics.index(max(cv_model.avgMetrics))
    scores = {
        **dict(zip(grid, zip(*trials))),
        "mean_auc": cv_model.avgMetrics,
        "auc_std": cv_model.stdMetrics,
        "is_best": [index == best_index for index in range(len(trials))],
    }
    return write_parquet(
        spark.createDataFrame(pa.table(scores)).coalesce(1), f"{folder}/scores"
    )


def _new_pipeline_dir(spark: SparkSession, folder: str) -> str:
    path = f"{folder}/pipeline"
    if Location(spark, path).exists():
        raise FileExistsError(
            f"{path} is in use; load it from there, or choose another folder"
        )
    return path
