"""Verify dense clusters of near-duplicate vectors without pairwise comparisons.

Angles obey the triangle inequality, so bucket members within half the threshold angle of a common
direction are all near-duplicates of each other. Checking this takes one cosine per vector. Such a
group is a *core*: its edge count follows from its size, and only pairs with vectors outside the
core need to be verified individually.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.llm.scratch import Scratch
from textmon.operators.lookups import skew_safe_join

# Well above the rounding error of a double-precision cosine.
_TOLERANCE = 1e-9


def find_cores(
    memberships_df: DataFrame, vectors_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return each core member's ``id``, ``root`` (smallest id) and ``n_linked`` within its core.

    Each vector is compared only with the centroid of its largest bucket. This keeps a cluster
    together even when some hash tables split it across buckets.
    """
    largest_bucket = F.max(F.struct("n_members", "bucket"))["bucket"].alias("bucket")
    assigned_df = vectors_df.join(
        memberships_df.groupBy("id").agg(largest_bucket), "id"
    )
    normalized_df = scratch.table(
        assigned_df.select(
            "id", "bucket", "n_copies", _l2_normalize("vector").alias("unit")
        )
    )
    with_centroid_df = skew_safe_join(
        normalized_df,
        scratch.table(_compute_bucket_centroids(normalized_df)),
        ["bucket"],
        spread_by=["id"],
    )
    is_in_core = (
        _dot_product("unit", "centre") >= math.sqrt((1 + threshold) / 2) + _TOLERANCE
    )
    core_members_df = scratch.table(
        with_centroid_df.filter(is_in_core).select("id", "bucket", "n_copies")
    )
    cores_df = core_members_df.groupBy("bucket").agg(
        F.min("id").alias("root"), F.sum("n_copies").alias("total")
    )
    labeled_df = skew_safe_join(
        core_members_df, scratch.table(cores_df), ["bucket"], spread_by=["id"]
    )
    return scratch.table(
        labeled_df.selectExpr("id", "root", "total - n_copies AS n_linked")
    )


def exclude_core_pairs(
    memberships_df: DataFrame, cores_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Split each bucket into two that cover all its pairs except those within its largest core.

    The first pairs residents outside the core with all members. The second pairs residents inside
    the core with members outside it. A row with ``attends`` false is a resident but not a member.
    """
    labeled_df = scratch.table(
        memberships_df.join(cores_df.select("id", "root"), "id", "left")
    )
    counts_df = labeled_df.filter("root IS NOT NULL").groupBy(
        "bucket", F.col("root").alias("core")
    )
    counts_df = counts_df.agg(
        F.count("*").alias("n_inside"), F.count_if("resides").alias("n_residing")
    )
    largest_core_df = counts_df.groupBy("bucket").agg(
        F.expr("max(struct(n_inside, n_residing, core)) AS top")
    )
    largest_core_df = scratch.table(largest_core_df.select("bucket", "top.*"))
    with_counts_df = skew_safe_join(
        labeled_df, largest_core_df, ["bucket"], spread_by=["id"], how="left"
    )
    with_counts_df = with_counts_df.fillna(0, ["n_inside", "n_residing"])

    is_in_core = F.coalesce(F.col("root") == F.col("core"), F.lit(False))
    non_core_columns = {
        "resides": F.col("resides") & ~is_in_core,
        "n_residents": F.col("n_residents") - F.col("n_residing"),
    }
    core_columns = {
        "bucket": F.xxhash64("bucket"),
        "resides": F.col("resides") & is_in_core,
        "attends": ~is_in_core,
        "n_residents": F.col("n_residing"),
        "n_members": F.col("n_members") - F.col("n_inside"),
    }
    split_df = with_counts_df.withColumns(non_core_columns).unionByName(
        with_counts_df.withColumns(core_columns)
    )
    filtered_df = split_df.filter(
        "(resides OR attends) AND n_residents > 0 AND n_members > 0"
    )
    return filtered_df.select(*memberships_df.columns)


def _compute_bucket_centroids(normalized_df: DataFrame) -> DataFrame:
    components_df = normalized_df.select(
        "bucket", F.posexplode("unit").alias("place", "value")
    )
    component_sums_df = components_df.groupBy("bucket", "place").agg(
        F.sum("value").alias("total")
    )
    ordered_totals = F.sort_array(F.collect_list(F.struct("place", "total")))["total"]
    vector_sums_df = component_sums_df.groupBy("bucket").agg(
        ordered_totals.alias("totals")
    )
    return vector_sums_df.select("bucket", _l2_normalize("totals").alias("centre"))


def _l2_normalize(column: str) -> Column:
    """L2-normalize in double precision without overflow or underflow; a zero vector gives nulls."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return let(
            divisor,
            lambda denominator: F.transform(
                values, lambda value: F.try_divide(value, denominator)
            ),
        )

    values = F.col(column).cast("array<double>")
    scaled = divide_elements(
        values, F.greatest(F.array_max(values), -F.array_min(values))
    )
    return let(
        scaled,
        lambda vector: divide_elements(vector, F.sqrt(_dot_product(vector, vector))),
    )


def _dot_product(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
