"""Data quality checks and profiling jobs for the raw corpora, to run before training."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.errors import DataCheckError
from textmon.functions.text import (
    Cleaning,
    clean_text,
    draft_clean_text,
    tokenize_on_whitespace,
)
from textmon.operators import corpora, profiling, sketches
from textmon.operators.corpora import CORPORA, MESSAGES, REVIEWS, SPLITS, Corpus
from textmon.operators.frames import create_values_df, union_by_name
from textmon.operators.sampling import SEED
from textmon.operators.tfidf import UNIGRAMS_AND_BIGRAMS, count_terms_per_batch
from textmon.plans.inputs import read_cleaned_corpus, train_review_words
from textmon.sources.files import write_parquet
from textmon.sources.storage import Location
from textmon.sources.tables import (
    validate_stored_schema,
    read_corpus,
    read_table,
    table_path,
)
from textmon.sources.workspace import checkpoint, resolve_output_folder

SPLIT_KEYS = ("corpus", "split")
QUARTILES = ("q1", "median", "q3")


def corpus_data_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the schemas of both corpora and count null texts and invalid labels per split.

    With ``strict``, any invalid row fails the job after the report is written.
    """
    output_dir = resolve_output_folder(spark, out_dir, "data-checks")
    for corpus in CORPORA:
        validate_stored_schema(spark, data_dir, corpus.table)
    report = write_parquet(
        _map_and_union_corpora(spark, data_dir, corpora.data_checks),
        f"{output_dir}/report",
    )
    if strict and (n_invalid := report.agg(F.sum("bad_rows")).first()[0]):
        raise DataCheckError(
            f"{n_invalid} rows fail the data checks; see {output_dir}/report"
        )
    return report


def corpus_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of each split."""
    return _map_and_union_corpora(
        spark, data_dir, lambda df, _: profiling.count_nulls(df, ["split"])
    )


def unknown_spam_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the message labels that are neither spam nor not_spam, so that they can be fixed."""
    return corpora.find_unknown_labels(
        read_table(spark, data_dir, "messages"), MESSAGES
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, duplicate texts and texts with conflicting labels in each split."""
    return profiling.count_duplicates(_read_corpora(spark, data_dir), SPLIT_KEYS)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of each split as counts and proportions of the raw labels."""
    return profiling.compute_label_distribution(
        _read_corpora(spark, data_dir), SPLIT_KEYS
    )


def split_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Record the sizes and class counts of the review splits in ``split_info.json``."""
    output_dir = resolve_output_folder(spark, out_dir, "split-profile")
    in_split = {split: F.col("split") == split for split in SPLITS}
    count_exprs = [
        F.count_if(in_split[split]).alias(f"{split}_size") for split in SPLITS
    ]
    count_exprs += [
        F.count_if(in_split[split] & (F.col("label") == label)).alias(f"{split}_{name}")
        for split in SPLITS
        for name, label in (("positive", 1), ("negative", 0))
    ]
    reviews = read_table(spark, data_dir, "reviews")
    profile = checkpoint(reviews.agg(*count_exprs, F.lit(seed).alias("random_seed")))
    split_info = {**profile.first().asDict(), "source": table_path(data_dir, "reviews")}
    Location(spark, f"{output_dir}/split_info.json").write_json(split_info)
    return profile


def label_previews(spark: SparkSession, data_dir: str, n_chars: int = 300) -> DataFrame:
    """Return the first training review of each class, truncated to ``n_chars`` characters."""
    train = corpora.get_valid_rows(_read_train_reviews(spark, data_dir), REVIEWS)
    min_id_exprs = [
        F.min(F.when(train.label == label, train.review_id))
        for label in REVIEWS.classes
    ]
    # Collecting the IDs first avoids sorting the texts and lets the second scan skip row groups.
    first_reviews = train.filter(
        F.col("review_id").isin(*train.agg(*min_id_exprs).first())
    )
    return first_reviews.select(
        "label", "review_id", F.substring("text", 1, n_chars).alias("preview")
    )


def length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text length statistics for each split, with exact quartiles."""
    lengths = profiling.add_text_length(_read_corpora(spark, data_dir))
    stats = profiling.describe_lengths(
        profiling.count_by_length(lengths, SPLIT_KEYS), SPLIT_KEYS
    )
    return stats.select(
        *SPLIT_KEYS,
        "n_texts",
        "mean_length",
        "std_length",
        "min_length",
        *QUARTILES,
        "max_length",
    )


def length_box_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and box plot statistics of training review lengths per label."""
    lengths = profiling.add_text_length(
        _read_train_reviews(spark, data_dir).filter("label is not null")
    )
    stats = profiling.describe_lengths(
        profiling.count_by_length(lengths, ["label"]), ["label"]
    )
    box_plot_cols = (
        "min_length",
        "whisker_low",
        *QUARTILES,
        "whisker_high",
        "max_length",
    )
    return stats.select("label", "n_texts", "mean_length", *box_plot_cols)


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of training review lengths."""
    lengths = profiling.add_text_length(_read_train_reviews(spark, data_dir))
    return profiling.compute_histogram(
        checkpoint(profiling.count_by_length(lengths)), bins
    )


def length_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find length outliers among the training reviews using the interquartile range (IQR) rule."""
    output_dir = resolve_output_folder(spark, out_dir, "length-outliers")
    train = profiling.add_text_length(_read_train_reviews(spark, data_dir))
    lengths = checkpoint(train.select("review_id", "n_chars"))
    stats_row = profiling.describe_lengths(profiling.count_by_length(lengths)).first()
    summary = stats_row.asDict() if stats_row else {"n_texts": 0, "n_outliers": 0}
    Location(spark, f"{output_dir}/outlier_summary.json").write_json(summary)

    summary_cols = ("lower_bound", "upper_bound", "outlier_percent")
    with_bounds = lengths.withColumns(
        {name: F.lit(summary.get(name)).cast("double") for name in summary_cols}
    )
    return with_bounds.filter("n_chars < lower_bound or n_chars > upper_bound")


def clean_text_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every message with each step disabled in turn, and with the lighter draft cleaning."""
    disabled_steps = {
        "keep_case": "lowercase",
        "keep_tags": "strip_tags",
        "keep_references": "decode_references",
        "keep_spacing": "collapse_whitespace",
    }
    variants = [
        clean_text("text", replace(Cleaning(), **{step: False})).alias(name)
        for name, step in disabled_steps.items()
    ]
    messages = read_corpus(spark, data_dir, "messages")
    return messages.select(
        "message_id", *variants, draft_clean_text("text").alias("draft")
    )


def length_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate text length quantiles for each split using mergeable sketches."""
    lengths = profiling.add_text_length(_read_corpora(spark, data_dir))
    quantiles = sketches.approximate_quantiles(
        lengths, SPLIT_KEYS, "n_chars", percents, rank_error
    )
    return quantiles.select(
        *SPLIT_KEYS, "percent", F.col("n_values").alias("n_texts"), "n_chars"
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unpruned vocabulary sizes of the training splits, to size the feature jobs."""
    review_terms = count_terms_per_batch(
        train_review_words(spark, data_dir), "text", UNIGRAMS_AND_BIGRAMS
    )
    review_kind = F.when(F.col("term").contains(" "), "review_pairs").otherwise(
        "review_tokens"
    )
    message_terms = read_cleaned_corpus(spark, data_dir, MESSAGES, "train").select(
        F.lit("message_tokens").alias("kind"),
        F.explode(tokenize_on_whitespace("clean_text")).alias("term"),
        F.lit(1).alias("corpus_freq"),
    )
    kinds = create_values_df(
        spark, "kind", ["review_tokens", "review_pairs", "message_tokens"]
    )
    terms = union_by_name(
        [review_terms.withColumn("kind", review_kind), message_terms, kinds]
    )
    return terms.groupBy("kind").agg(
        F.coalesce(F.sum("corpus_freq"), F.lit(0)).alias("n_occurrences"),
        sketches.approximate_distinct("term").alias("n_distinct"),
    )


def frequent_tokens_approx(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.002,
    max_error: float = 0.001,
) -> DataFrame:
    """Find frequent tokens (heavy hitters) in the training messages without counting every token."""
    train = read_cleaned_corpus(spark, data_dir, MESSAGES, "train")
    tokens = train.select(tokenize_on_whitespace("clean_text").alias("tokens"))
    return sketches.find_frequent_tokens(tokens, min_share, max_error)


def _read_train_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").filter("split = 'train'")


def _map_and_union_corpora(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[DataFrame, Corpus], DataFrame],
) -> DataFrame:
    return union_by_name(
        describe(read_table(spark, data_dir, corpus.table), corpus).select(
            F.lit(corpus.table).alias("corpus"), "*"
        )
        for corpus in CORPORA
    )


def _read_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("split", "text", F.col("label").cast("string"))
    return _map_and_union_corpora(spark, data_dir, lambda df, _: df.select(*columns))
