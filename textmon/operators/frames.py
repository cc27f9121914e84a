"""Helpers for creating and combining DataFrames."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def create_values_df(spark: SparkSession, col_name: str, values: Sequence) -> DataFrame:
    """Create a small single-column DataFrame, for groups that must appear even when empty."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(col_name)
    )
