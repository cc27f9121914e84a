"""Many-to-one lookup joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 64
# Salt hot keys until each bucket has at most 1/PARTITIONS_PER_TASK of an average task's rows.
PARTITIONS_PER_TASK = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is small enough to broadcast."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Run an inner or left join without concentrating a hot key of ``df`` in a single task.

    ``lookup_df`` is broadcast if it is small enough. Otherwise both sides are salted and shuffled:
    the number of salts depends on a key's frequency, and each row's salt comes from a hash of its
    ``spread_by`` columns. Only lookup rows for hot keys are replicated, once per salt. Pass an
    earlier ``fits_broadcast`` result as ``small`` to skip the size check.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)

    n_salts = _compute_salt_count(df, F.xxhash64(*join_keys))
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread_by), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _compute_salt_count(df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salts for each row's key, rounded up to a power of two."""
    n_buckets = PARTITIONS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # The rollup's grand total sorts first. At most n_buckets keys can exceed 1/n_buckets of it.
    key_counts = df.select(key_hash.alias("key")).rollup("key").count()
    top_counts = key_counts.orderBy(F.desc("count"), "key").take(n_buckets + 1)
    keys_by_salt_count = {}
    for key, count in top_counts[1:]:
        if (buckets_needed := count * n_buckets / top_counts[0]["count"]) > 1:
            keys_by_salt_count.setdefault(
                1 << math.ceil(math.log2(buckets_needed)), []
            ).append(key)
    salt_counts = [
        F.when(key_hash.isin(hot_keys), n_salts)
        for n_salts, hot_keys in keys_by_salt_count.items()
    ]
    return F.coalesce(*salt_counts, F.lit(1))
