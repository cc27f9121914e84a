"""Two-sample drift tests between reference and current data, and aggregation of their results.

The tests take *observations* in long format: one row per value, with ``side`` and the feature key
columns. Rows are aggregated into value counts before any sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions.statistics import (
    chi2_p_value,
    is_finite,
    ks_p_value,
    safe_divide,
)
from textmon.operators.frames import union_by_name
from textmon.operators.ordering import add_running_totals

SIDES = ("reference", "current")
SIGNIFICANCE = 0.05
MIN_SAMPLE_SIZE = 50

DRIFT_DETECTED = "drift_detected"
NO_DRIFT = "no_drift"
INSUFFICIENT_DATA = "insufficient_data"
NO_REFERENCE = "no_reference"
ERROR = "error"

SUMMARY_METRICS = ("p_value", "p_min", "p_median", "p_std", "drift_score")


def normalize_detector_type(detector_type: str) -> str:
    """Keep ``chi2`` (categorical features) and ``tabular`` (all features); default to ``ks``."""
    return detector_type if detector_type in ("chi2", "tabular") else "ks"


def explode_numeric_features(
    samples: DataFrame, group_cols: Sequence[str], features_col: str
) -> DataFrame:
    """Explode ``features_col`` into one row per finite value, with its ``feature_index``."""
    finite_df = explode_categorical_features(samples, group_cols, features_col).filter(
        is_finite("value")
    )
    # Adding zero normalizes -0.0 to 0.0.
    return finite_df.withColumn("value", F.col("value") + 0.0)


def explode_categorical_features(
    samples: DataFrame, group_cols: Sequence[str], features_col: str
) -> DataFrame:
    """Explode ``features_col`` into one row per non-null value, with its ``feature_index``."""
    elements = F.posexplode(features_col).alias("feature_index", "value")
    exploded_df = samples.filter(F.col("side").isin(*SIDES)).select(
        *group_cols, "side", elements
    )
    return exploded_df.filter(F.col("value").isNotNull())


def run_ks_tests(observations: DataFrame, feature_keys: Sequence[str]) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` and its ``p_value`` per feature.

    Features without both reference and current observations are dropped.
    """
    side_counts = {side: F.col(f"n_{side}") for side in SIDES}
    cumulative_df = add_running_totals(
        _count_values_by_side(observations, feature_keys),
        feature_keys,
        ["value"],
        side_counts,
    )
    reference_cdf, current_cdf = (F.try_divide(side, f"{side}_total") for side in SIDES)
    results = cumulative_df.groupBy(*feature_keys).agg(
        *[F.max(f"{side}_total").alias(f"n_{side}") for side in SIDES],
        F.max(F.abs(reference_cdf - current_cdf)).alias("distance"),
    )
    p_value = ks_p_value("distance", "n_reference", "n_current")
    return results.filter(_has_both_sides()).withColumn("p_value", p_value)


def approximate_ks_distances(
    observations: DataFrame, feature_keys: Sequence[str], max_error: float
) -> DataFrame:
    """Approximate the KS ``distance`` to within ``max_error`` using one quantile sketch per side.

    Each side is reduced to k evenly spaced quantiles. Discretization and the sketch each add at
    most 1/(2k) of error to its CDF. Across both sides the error is at most 2/k, which is half of
    ``max_error``.
    """
    k = round(4 / max_error)
    quantile_levels = F.expr(
        f"array({', '.join(f'{(i + 0.5) / k}D' for i in range(k))})"
    )
    agg_exprs = []
    for side in SIDES:
        value = F.when(F.col("side") == side, F.col("value"))
        agg_exprs += [
            F.count(value).alias(f"n_{side}"),
            F.percentile_approx(value, quantile_levels, 2 * k).alias(side),
        ]
    sketches = (
        observations.groupBy(*feature_keys).agg(*agg_exprs).filter(_has_both_sides())
    )

    size_cols = [f"n_{side}" for side in SIDES]
    quantiles = sketches.select(
        *feature_keys, *size_cols, F.posexplode(F.concat(*SIDES)).alias("i", "value")
    )
    step = F.when(F.col("i") < k, 1).otherwise(-1)
    rank_diff = F.sum(step).over(Window.partitionBy(*feature_keys).orderBy("value"))
    cdf_gaps = quantiles.withColumn("gap", F.abs(rank_diff) / k)
    return cdf_gaps.groupBy(*feature_keys, *size_cols).agg(
        F.max("gap").alias("distance")
    )


def run_chi2_tests(observations: DataFrame, feature_keys: Sequence[str]) -> DataFrame:
    """Compute the chi-square ``statistic``, ``dof`` and ``p_value`` per feature.

    Features without both reference and current observations are dropped. Categories with the same
    pair of counts contribute equally to the statistic, so pre-aggregating them leaves few rows per
    feature even when every value is distinct.
    """
    category_counts = _count_values_by_side(observations, feature_keys).toDF(
        *feature_keys, "value", "a", "b"
    )
    count_pairs = category_counts.groupBy(*feature_keys, "a", "b").agg(
        F.count("*").alias("n_alike")
    )
    feature_window = Window.partitionBy(*feature_keys)
    totals = {
        "n_reference": F.sum(F.col("a") * F.col("n_alike")).over(feature_window),
        "n_current": F.sum(F.col("b") * F.col("n_alike")).over(feature_window),
    }

    # Sum (observed - expected)^2 / expected over both cells of a category that has a of the n
    # reference values and b of the m current values.
    a, b, n, m = (F.col(name).cast("double") for name in ("a", "b", *totals))
    contribution = F.try_divide((a * m - b * n) ** 2, (a + b) * n * m)
    by_feature = (
        count_pairs.withColumns(totals)
        .filter(_has_both_sides())
        .groupBy(*feature_keys, *totals)
    )
    results = by_feature.agg(
        F.sum(F.col("n_alike") * contribution).alias("statistic"),
        (F.sum("n_alike") - 1).alias("dof"),
    )
    return results.withColumn("p_value", chi2_p_value("statistic", "dof"))


def summarise_tests(
    results: DataFrame,
    group_cols: Sequence[str],
    significance: Column | float,
    n_tests: int | None = None,
) -> DataFrame:
    """Aggregate each group's test results (``p_value``, ``score``) into drift report metrics.

    A test indicates drift if its p-value is below ``significance / n_tests`` (Bonferroni
    correction). ``n_tests`` defaults to the group's row count. Each group has one row per feature,
    regardless of data volume.
    """
    test_count = (
        F.lit(n_tests)
        if n_tests
        else F.count("*").over(Window.partitionBy(*group_cols))
    )
    counted_df = results.withColumn("n_tests", test_count)
    p_value = F.col("p_value")
    return counted_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_features"),
        F.count_if(p_value < significance / F.col("n_tests")).alias("n_drifted"),
        F.avg(p_value).alias("p_value"),
        F.min(p_value).alias("p_min"),
        F.median(p_value).alias("p_median"),
        F.stddev_pop(p_value).alias("p_std"),
        F.avg("score").alias("drift_score"),
    )


def build_feature_drift_reports(samples: DataFrame, detectors: DataFrame) -> DataFrame:
    """Build a drift report per stored detector from the ``samples`` with its ``detector_id``.

    Each detector has its own ``detector_type`` and ``significance``. All detector columns are
    preserved in the result.
    """
    detector_keys = ["detector_id"]
    feature_keys = ["detector_id", "feature_index"]
    detector_types = {
        name for (name,) in detectors.select("detector_type").distinct().collect()
    }
    result_dfs = []
    if detector_types != {"chi2"}:
        ks_results = run_ks_tests(
            explode_numeric_features(samples, detector_keys, "numeric_features"),
            feature_keys,
        )
        result_dfs.append(
            ks_results.withColumns({"test": F.lit("ks"), "score": F.col("distance")})
        )
    if detector_types != {"ks"}:
        chi2_results = run_chi2_tests(
            explode_categorical_features(samples, detector_keys, "category_features"),
            feature_keys,
        )
        result_dfs.append(
            chi2_results.withColumns(
                {"test": F.lit("chi2"), "score": F.col("statistic")}
            )
        )
    applicable_results = (
        union_by_name(result_dfs)
        .join(detectors, detector_keys)
        .filter("detector_type IN (test, 'tabular')")
    )
    summaries = summarise_tests(
        applicable_results, detector_keys, F.col("significance")
    )
    status = F.when(
        F.col("n_features") > 0, drift_status(F.col("n_drifted") > 0)
    ).otherwise(ERROR)
    reports = detectors.join(summaries, detector_keys, "left")
    return reports.fillna(0, ["n_features", "n_drifted"]).withColumn("status", status)


def drift_status(has_drift: Column) -> Column:
    return F.when(has_drift, DRIFT_DETECTED).otherwise(NO_DRIFT)


def compute_reference_cdf(
    query_values: DataFrame, reference_counts: DataFrame
) -> DataFrame:
    """Compute the fraction of the reference ``below`` and ``at_most`` each distinct query value.

    ``reference_counts`` holds values with their count ``n``. The largest CDF gap always occurs at
    one of the sample's own values, so these fractions are sufficient for a Kolmogorov-Smirnov test.
    Any number of samples can therefore share one sort of the reference without replicating it.
    """
    query_points = query_values.select(
        "value", F.lit(0).alias("n"), F.lit(True).alias("asked")
    )
    by_value = union_by_name([reference_counts, query_points]).groupBy("value")
    value_counts = by_value.agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    cumulative_df = add_running_totals(
        value_counts, [], ["value"], {"rank": F.col("n")}
    )
    return cumulative_df.filter("asked").select(
        "value",
        safe_divide(F.col("rank") - F.col("n"), "rank_total").alias("below"),
        safe_divide("rank", "rank_total").alias("at_most"),
    )


def cdf_gap_to_reference(
    n_below: Column, n_at_most: Column, sample_size: Column
) -> Column:
    """Return the larger gap between the sample and reference CDFs, just below or at a value.

    Requires the ``below`` and ``at_most`` columns from ``compute_reference_cdf``.
    """
    return F.greatest(
        F.try_divide(n_at_most, sample_size) - F.col("at_most"),
        F.col("below") - F.try_divide(n_below, sample_size),
    )


def _count_values_by_side(
    observations: DataFrame, feature_keys: Sequence[str]
) -> DataFrame:
    counts = [F.count_if(F.col("side") == side).alias(f"n_{side}") for side in SIDES]
    return observations.groupBy(*feature_keys, "value").agg(*counts)


def _has_both_sides() -> Column:
    return (F.col("n_reference") > 0) & (F.col("n_current") > 0)
