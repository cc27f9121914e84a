"""Column expressions for ratios, probabilities and drift test p-values."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.expressions import as_column

MIN_P_VALUE = 1e-300


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def is_finite(value: Column | str) -> Column:
    # Spark orders NaN above infinity, so a single comparison excludes both.
    return F.abs(value) <= sys.float_info.max


def is_probability(value: Column | str) -> Column:
    """Return true for values in [0, 1] and false otherwise, including for null and NaN."""
    return F.coalesce(as_column(value).between(0.0, 1.0), F.lit(False))


def sigmoid(score: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-score))


def confidence(probability: Column | str) -> Column:
    """Convert a probability to a confidence score: 0 at 0.5, rising to 1 at either extreme."""
    return 2.0 * F.abs(as_column(probability) - 0.5)


def ks_p_value(distance: Column | str, n: Column | str, m: Column | str) -> Column:
    """Compute the asymptotic two-sided Kolmogorov-Smirnov p-value for sample sizes n and m.

    The usual alternating series converges slowly for small arguments, so the equivalent theta
    series is used below 1. Both reach double precision in four terms.
    """
    n = as_column(n).cast("double")
    m = as_column(m).cast("double")
    scaled = as_column(distance) * F.sqrt(F.try_divide(n * m, n + m))
    squared = scaled * scaled
    tail = sum(2 * (-1) ** (k - 1) * F.exp(-2 * k * k * squared) for k in (4, 3, 2, 1))
    theta = sum(
        F.exp(F.try_divide(F.lit(-((k * math.pi) ** 2) / 8), squared))
        for k in (7, 5, 3, 1)
    )
    cdf = F.try_divide(math.sqrt(2 * math.pi) * theta, scaled)
    underflow_threshold = math.sqrt(-math.log(MIN_P_VALUE / 2) / 2)
    return (
        F.when(scaled > underflow_threshold, 0.0)
        .when(scaled >= 1, tail)
        .when(scaled > 0, 1 - cdf)
        .when(scaled == 0, 1.0)
    )


def chi2_p_value(statistic: Column | str, dof: Column | str) -> Column:
    """Compute the chi-square upper-tail probability, or 1 for zero degrees of freedom."""
    dof = as_column(dof)
    # Commons Math ships with Spark, so the incomplete gamma function needs no Python worker.
    tail = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dof / 2.0,
        as_column(statistic) / 2.0,
    ).cast("double")
    return F.when(dof == 0, 1.0).when(tail < MIN_P_VALUE, 0.0).otherwise(tail)
