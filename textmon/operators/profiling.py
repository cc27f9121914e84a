"""Corpus profiling: duplicates, class balance and text lengths.

Length statistics are exact and do not require sorting the corpus. They are computed from the output
of ``count_by_length``, which has one row per distinct length and stays small for any corpus size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.operators.frames import create_values_df

IQR_MULTIPLIER = 1.5


def count_nulls(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count (``n_rows``) and null count (``n_null``) per group and column."""
    columns = [name for name in df.columns if name not in keys]
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    wide_df = df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *null_counts)
    return wide_df.unpivot([*keys, "n_rows"], columns, "column_name", "n_null")


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicate (text, label) pairs, duplicate texts, and texts with conflicting labels.

    Texts are compared by SHA-256 digest, so only 32 bytes per text are shuffled.
    """
    digests_df = df.select(*keys, F.unhex(F.sha2("text", 256)).alias("digest"), "label")
    pair_counts_df = digests_df.groupBy(*keys, "digest", "label").count()
    text_counts_df = pair_counts_df.groupBy(*keys, "digest").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_pairs"),
        F.count("label").alias("n_labels"),
    )
    has_label_conflict = F.col("digest").isNotNull() & (F.col("n_labels") > 1)
    return text_counts_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_pairs")).alias("duplicate_rows"),
        (F.sum("n_rows") - F.count("*")).alias("duplicate_texts"),
        F.count_if(has_label_conflict).alias("conflicting_texts"),
    )


def compute_label_distribution(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null label's count and its share of the group's labelled rows."""
    labelled_df = df.filter(F.col("label").isNotNull())
    counts_df = labelled_df.groupBy(*keys, "label").agg(F.count("*").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*keys))
    return counts_df.withColumn("share", F.col("n_rows") / total)


def add_text_length(df: DataFrame) -> DataFrame:
    """Drop rows with null text and add ``n_chars``, the text length in code points."""
    return df.filter("text is not null").withColumn(
        "n_chars", F.length("text").cast("long")
    )


def count_by_length(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count the texts (``n_texts``) of each length (``n_chars``)."""
    return df.groupBy(*keys, "n_chars").agg(F.count("*").alias("n_texts"))


def describe_lengths(counts_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample stddev, range, quartiles, outlier bounds and box-plot whiskers."""
    length = F.col("n_chars")
    n_texts = F.col("n_texts")
    group_stats_df = counts_df.groupBy(*keys).agg(
        F.sum(n_texts).alias("total"),
        (F.sum(length * n_texts) / F.sum(n_texts)).alias("mean_length"),
        F.percentile(length, [0.25, 0.5, 0.75], n_texts).alias("quartiles"),
        F.collect_list(F.struct(length, n_texts)).alias("lengths"),
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    with_bounds_df = group_stats_df.select(
        *keys,
        "total",
        "mean_length",
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        (q1 - IQR_MULTIPLIER * (q3 - q1)).alias("lower_bound"),
        (q3 + IQR_MULTIPLIER * (q3 - q1)).alias("upper_bound"),
        F.inline("lengths"),
    )
    in_bounds = length.between(F.col("lower_bound"), F.col("upper_bound"))
    sum_of_squares = F.sum(n_texts * (length - F.col("mean_length")) ** 2)
    n_outliers = F.sum(F.when(in_bounds, 0).otherwise(n_texts))
    stat_cols = [
        "total",
        "mean_length",
        "q1",
        "median",
        "q3",
        "lower_bound",
        "upper_bound",
    ]
    summary_df = with_bounds_df.groupBy(*keys, *stat_cols).agg(
        F.sqrt(F.try_divide(sum_of_squares, F.col("total") - 1)).alias("std_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.least(F.min(F.when(in_bounds, length)), "q1").alias("whisker_low"),
        F.greatest(F.max(F.when(in_bounds, length)), "q3").alias("whisker_high"),
        n_outliers.alias("n_outliers"),
        (100.0 * n_outliers / F.col("total")).alias("outlier_percent"),
    )
    return summary_df.withColumnRenamed("total", "n_texts")


def compute_histogram(counts_df: DataFrame, bins: int) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum length, including empty bins.

    The last bin includes its upper edge. A single distinct length is centred in a range of width 1.
    ``counts_df`` is scanned twice.
    """
    low, high = counts_df.agg(F.min("n_chars"), F.max("n_chars")).first()
    all_bins_df = create_values_df(counts_df.sparkSession, "bin", range(bins))
    if low is None:
        low, high, all_bins_df = 0, 0, all_bins_df.limit(0)
    if low == high:
        low, high, bin_index = low - 0.5, high + 0.5, F.lit(bins // 2)
    else:
        bin_index = F.expr(
            f"least({bins} * (n_chars - {low}) div {high - low}, {bins - 1})"
        )

    def get_bin_edge(index: Column) -> Column:
        return low + index * float(high - low) / bins

    binned_df = counts_df.select(bin_index.cast("int").alias("bin"), "n_texts")
    grouped_by_bin = binned_df.unionByName(
        all_bins_df.withColumn("n_texts", F.lit(0))
    ).groupBy("bin")
    return grouped_by_bin.agg(
        get_bin_edge(F.col("bin")).alias("bin_start"),
        get_bin_edge(F.col("bin") + 1).alias("bin_end"),
        F.sum("n_texts").alias("n_texts"),
    )
