"""Deterministic sampling and splitting based on a seed and row ids, independent of row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.operators.lookups import skew_safe_join
from textmon.operators.ordering import top_n_rows, add_running_totals
from textmon.sources.workspace import checkpoint

SEED = 42


def _sampling_hash(row_id: str, seed: int, draw: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(draw), row_id)


def sample_rows(
    df: DataFrame, row_id: str, n: int, seed: int = SEED, draw: str = "sample"
) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    ``draw`` salts the hash, so different values give independent samples.
    """
    return top_n_rows(df, [_sampling_hash(row_id, seed, draw), row_id], n, row_id)


def stratified_split(
    df: DataFrame,
    row_id: str,
    stratum_col: str,
    test_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning exactly round(n * test_fraction) of a stratum's n rows to ``test``.

    Only the ids are sorted, to find each stratum's test cutoff. The full rows are then compared with
    that cutoff without being sorted. ``stratum_col`` must not contain nulls.
    """
    hashed_df = df.withColumn("_lot", _sampling_hash(row_id, seed, "split"))
    sort_key = F.struct("_lot", row_id)
    ranked_df = add_running_totals(
        hashed_df.select(stratum_col, "_lot", row_id),
        [stratum_col],
        ["_lot", row_id],
        {"place": F.lit(1)},
    )
    last_test_df = ranked_df.filter(
        F.col("place") == F.round(F.col("place_total") * test_fraction)
    )
    cutoffs_df = checkpoint(last_test_df.select(stratum_col, sort_key.alias("_cut")))
    split = F.when(sort_key <= F.col("_cut"), "test").otherwise("train")
    with_cutoffs_df = skew_safe_join(
        hashed_df, cutoffs_df, [stratum_col], spread_by=[row_id], how="left"
    )
    return with_cutoffs_df.select(*df.columns, split.alias("split"))
