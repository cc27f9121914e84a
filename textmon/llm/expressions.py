"""Column expression helpers shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def coalesce_empty_array(array: Column | str) -> Column:
    return F.coalesce(array, F.array())


def coalesce_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0)).cast("bigint")
