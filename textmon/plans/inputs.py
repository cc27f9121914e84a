"""Input table readers and model loaders shared across jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.errors import ModelError
from textmon.functions.clock import TimeRange
from textmon.functions.text import Cleaning
from textmon.models.sentiment import INTERCEPT, SentimentModel
from textmon.operators.corpora import (
    CORPORA,
    REVIEWS,
    Corpus,
    prepare_corpus,
    get_valid_rows,
)
from textmon.operators.frames import union_by_name
from textmon.operators.logs import normalize_container_names
from textmon.operators.tfidf import Vectorizer
from textmon.sources.log_store import LogStore
from textmon.sources.storage import Location
from textmon.sources.tables import read_corpus, read_table, table_path


@dataclass(frozen=True)
class LogScope(TimeRange):
    """The time range and source of the logs a job reads. Defaults to all of ``container_logs``.

    Searches return the entries in the range. Time series return the points in the range, each
    aggregated over its full window. If ``store_dir`` points to a ``LogStore``, only the required
    hours are read.
    """

    store_dir: str | None = None


def read_cleaned_corpus(
    spark: SparkSession,
    data_dir: str,
    corpus: Corpus,
    split: str | None = None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Return ID, ``split``, ``label`` and ``clean_text`` for valid rows in one or both splits."""
    corpus_df = read_corpus(spark, data_dir, corpus.table)
    split_df = corpus_df.filter(F.col("split") == split) if split else corpus_df
    return prepare_corpus(split_df, corpus, cleaning).select(
        corpus.row_id, "split", "label", "clean_text"
    )


def train_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``review_id`` and ``text`` of the training reviews, cleaned for word tokenization."""
    train = read_cleaned_corpus(
        spark, data_dir, REVIEWS, "train", Cleaning().for_words()
    )
    return train.select("review_id", F.col("clean_text").alias("text"))


def read_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``task``, ``example_id``, ``split`` and ``label`` for valid rows in both corpora."""
    return union_by_name(
        get_valid_rows(read_table(spark, data_dir, corpus.table), corpus).select(
            F.lit(corpus.task).alias("task"),
            F.col(corpus.row_id).alias("example_id"),
            "split",
            corpus.class_number().alias("label"),
        )
        for corpus in CORPORA
    )


def read_holdout_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_labelled_examples(spark, data_dir).filter("split = 'test'").drop("split")
    )


def model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    if not Location(spark, table_path(data_dir, "model_terms")).exists():
        raise ModelError(
            f"the model table {table_path(data_dir, 'model_terms')} is missing"
        )
    return read_table(spark, data_dir, "model_terms")


def load_production_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> SentimentModel:
    """Load the sentiment model from ``model_dir`` if given, otherwise from ``model_terms``."""
    if model_dir:
        return SentimentModel.load(spark, model_dir)
    return SentimentModel.from_terms(model_terms(spark, data_dir))


def load_production_vectorizer(spark: SparkSession, data_dir: str) -> Vectorizer:
    terms = model_terms(spark, data_dir).filter(F.col("term") != INTERCEPT)
    return Vectorizer(terms.select("term", "idf"))


def container_logs(
    spark: SparkSession, data_dir: str, scope: LogScope = LogScope()
) -> DataFrame:
    """Read logs with normalized container names. Deduplication runs later, after column pruning."""
    if scope.store_dir is None:
        return normalize_container_names(
            read_table(spark, data_dir, "container_logs").filter(scope.holds("ts"))
        )
    if not Location(spark, scope.store_dir).exists():
        raise FileNotFoundError(f"there is no log store in {scope.store_dir}")
    return LogStore(spark, scope.store_dir).entries(scope)
