"""Definitions, validation and preprocessing for the two labelled corpora."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.errors import DataCheckError
from textmon.functions.expressions import map_lookup
from textmon.functions.labels import SENTIMENT_CLASSES, SPAM_CLASSES
from textmon.functions.text import Cleaning, clean_text
from textmon.operators.frames import union_by_name
from textmon.operators.ordering import add_row_numbers
from textmon.sources.files import write_parquet
from textmon.sources.tables import require_columns

log = logging.getLogger(__name__)

SPLITS = ("train", "test")
MAX_LABELS_IN_ERROR = 20


@dataclass(frozen=True)
class Corpus:
    """A table with an ID, ``split``, ``text`` and ``label``; ``classes`` maps labels to 0 and 1."""

    table: str
    task: str
    row_id: str
    classes: Mapping

    def has_known_label(self) -> Column:
        return F.col("label").isin(*self.classes)

    def class_number(self) -> Column:
        return map_lookup("label", self.classes)


REVIEWS = Corpus("reviews", "sentiment", "review_id", SENTIMENT_CLASSES)
MESSAGES = Corpus("messages", "spam", "message_id", SPAM_CLASSES)
CORPORA = (REVIEWS, MESSAGES)


def combine_splits(splits: Mapping[str, DataFrame], corpus: Corpus) -> DataFrame:
    """Union the splits into one corpus, generating row IDs unless every split has them.

    Generated IDs are derived from row content, so they are independent of file partitioning. A
    single CSV file is read by one task, so a corpus with few files is repartitioned to
    parallelize text processing.
    """
    require_columns(
        {split: df.columns for split, df in splits.items()}, ["text", "label"]
    )
    combined_df = union_by_name(
        df.withColumn("split", F.lit(split)) for split, df in splits.items()
    )
    if not all(corpus.row_id in df.columns for df in splits.values()):
        # Column "n" is only a tiebreaker for duplicate rows.
        df = combined_df.select(
            "split", "text", "label", F.monotonically_increasing_id().alias("n")
        )
        sort_keys = ["split", F.xxhash64("text"), "label", "n"]
        combined_df = add_row_numbers(df, [], sort_keys, corpus.row_id)
    parallelism = combined_df.sparkSession.sparkContext.defaultParallelism
    if sum(len(df.inputFiles()) for df in splits.values()) < parallelism:
        combined_df = combined_df.repartition(parallelism, corpus.row_id)
    return combined_df.select(corpus.row_id, "split", "text", "label")


def get_valid_rows(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """Return train and test rows with non-null text and a known label, without deduplicating."""
    has_text = F.col("text").isNotNull()
    return rows.filter(
        F.col("split").isin(*SPLITS) & has_text & corpus.has_known_label()
    )


def get_rejected_rows(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """Return the rows excluded by ``get_valid_rows``, each with its first matching ``reason``."""
    reason = (
        F.when(F.col("split").isNull() | ~F.col("split").isin(*SPLITS), "unknown_split")
        .when(F.col("text").isNull(), "null_text")
        .when(F.col("label").isNull(), "null_label")
        .when(~corpus.has_known_label(), "unknown_label")
    )
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def prepare_corpus(
    rows: DataFrame, corpus: Corpus, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Return the valid rows with ``clean_text`` added and ``label`` encoded as 0 or 1."""
    return get_valid_rows(rows, corpus).withColumns(
        {"clean_text": clean_text("text", cleaning), "label": corpus.class_number()}
    )


def find_unknown_labels(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """Return each unknown label, including null, with its row count and lowest row ID."""
    unknown_df = rows.filter(F.col("label").isNull() | ~corpus.has_known_label())
    return unknown_df.groupBy("label").agg(
        F.count("*").alias("n_rows"),
        F.min(corpus.row_id).alias(f"first_{corpus.row_id}"),
    )


def validate_corpus(rows: DataFrame, corpus: Corpus, labels_path: str) -> None:
    """Fail if any row would be rejected. Every unknown label is logged, and written as a table."""
    reason_counts = dict(
        sorted(get_rejected_rows(rows, corpus).groupBy("reason").count().collect())
    )
    if not reason_counts:
        return
    unknown_df = write_parquet(find_unknown_labels(rows, corpus), labels_path)
    for row in unknown_df.toLocalIterator():
        log.error(
            "unknown label %r in %d rows of %s", row.label, row.n_rows, corpus.table
        )
    top_labels = unknown_df.orderBy(F.desc("n_rows"), "label").take(MAX_LABELS_IN_ERROR)
    raise DataCheckError(
        f"{corpus.table} has unusable rows: {reason_counts}; all {unknown_df.count()} unknown labels are in "
        f"{labels_path}, and the commonest are {[row.label for row in top_labels]}"
    )


def data_checks(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """Count null texts, null labels, unknown labels and rows with any of these, per split."""
    failure_conditions = {
        "null_texts": F.col("text").isNull(),
        "null_labels": F.col("label").isNull(),
        "bad_labels": ~corpus.has_known_label(),
    }
    failure_conditions["bad_rows"] = (
        failure_conditions["null_texts"]
        | failure_conditions["null_labels"]
        | failure_conditions["bad_labels"]
    )
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    report_df = rows.groupBy("split").agg(F.count("*").alias("n_rows"), *counts)
    return report_df.withColumn("passed", F.col("bad_rows") == 0)
