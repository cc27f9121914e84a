"""Helpers for composing column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_lookup(key: Column | str, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    key = as_column(key)
    return F.coalesce(
        *[F.when(key == map_key, F.lit(value)) for map_key, value in mapping.items()]
    )


def bucketize(
    value: Column, default_label: str, buckets: Mapping[float, str]
) -> Column:
    """Return the label of the highest threshold that ``value`` meets, or ``default_label``."""
    cases = [
        F.when(value >= threshold, buckets[threshold])
        for threshold in sorted(buckets, reverse=True)
    ]
    return F.coalesce(*cases, F.lit(default_label))
