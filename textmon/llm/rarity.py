"""Order words by ascending frequency, for a corpus and vocabulary of any size.

A word is a 56-bit hash, and its frequency *level* is floor(2 * log2(count)). Its *token* stores the
level in the top byte, so sorting tokens puts rare words first. The ordering does not affect the
result of a prefix-filter join, only the number of comparisons.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.llm.expressions import coalesce_zero
from textmon.llm.scratch import Scratch
from textmon.sources.workspace import checkpoint

HASH_BITS = 56
# Once most buckets reach this count, the extra comparisons cost more than exact counting.
SATURATED_BUCKET_COUNT = 1 << 10
MAX_LISTED_WORDS = 250_000
# Words below this count are treated as unique: they get level 0 and are ordered by hash.
MIN_RANKED_COUNT = 4


def word_hash(word: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(word), 64 - HASH_BITS)


def occurs_at_least(token: Column | str, min_count: int) -> Column:
    """Check whether a token's word occurs at least ``min_count`` times. Exact for powers of two."""
    return F.shiftright(token, HASH_BITS) >= _frequency_level(F.lit(min_count))


def rank_words(
    df: DataFrame, bucket_bits: int, scratch: Scratch
) -> "BucketRarity | ExactRarity":
    """Count ``words`` by hash bucket, falling back to exact counts if the buckets are saturated."""
    words = df.select(F.explode_outer("words").alias("word")).dropna()
    bucket_rarity = BucketRarity(words, bucket_bits)
    return ExactRarity(words, scratch) if bucket_rarity.are_full() else bucket_rarity


class BucketRarity:
    """Approximate word frequency levels by hash bucket. The lookup array is sent to every task."""

    def __init__(self, words: DataFrame, bucket_bits: int):
        counts = words.groupBy(
            _hash_bucket(F.col("word"), bucket_bits).alias("id")
        ).count()
        level = F.shiftleft(_frequency_level(F.coalesce("count", F.lit(1))), HASH_BITS)
        buckets = words.sparkSession.range(1 << bucket_bits).join(counts, "id", "left")
        entries = F.sort_array(F.collect_list(F.struct("id", level.alias("level"))))
        self._listed = checkpoint(buckets.agg(entries["level"].alias("levels")))
        self._bucket_bits = bucket_bits

    def are_full(self) -> bool:
        saturated = F.filter(
            "levels", lambda level: occurs_at_least(level, SATURATED_BUCKET_COUNT)
        )
        return self._listed.select(2 * F.size(saturated) > F.size("levels")).first()[0]

    def with_prefix(self, df: DataFrame, prefix_length: Column) -> DataFrame:
        """Add the sorted ``tokens`` of each row's ``words`` and their ``prefix``."""

        def to_token(word: Column) -> Column:
            level = F.get("levels", _hash_bucket(word, self._bucket_bits))
            # Spark sorts an array much faster if its element type is non-nullable.
            return F.coalesce(level, F.lit(0)).bitwiseOR(word)

        return _add_prefix_tokens(df, self._listed, to_token, prefix_length)

    def settled(
        self, sets: DataFrame, prefix_length: Column, scratch: Scratch
    ) -> DataFrame:
        """Materialize ``sets`` unchanged, since their prefixes are already final."""
        return scratch.table(sets)


class ExactRarity:
    """Word frequency levels based on exact counts.

    The most frequent words account for nearly all occurrences and are sent to every task in a
    lookup table. The remaining words get their levels from a join and are too rare to be hot keys.
    """

    def __init__(self, words: DataFrame, scratch: Scratch):
        counts = (
            words.groupBy("word").count().filter(F.col("count") >= MIN_RANKED_COUNT)
        )
        levels = scratch.table(
            counts.select("word", _frequency_level(F.col("count")).alias("level"))
        )
        # Levels are below 128, which bounds the number of rows collected to the driver.
        histogram = sorted(levels.groupBy("level").count().collect())
        lookup_size = sum(n_words for _, n_words in histogram)
        max_join_level = 0
        while lookup_size > MAX_LISTED_WORDS:
            max_join_level, n_words = histogram.pop(0)
            lookup_size -= n_words
        in_lookup = F.col("level") > max_join_level
        self._joined = levels.filter(~in_lookup) if max_join_level else None
        self._bucket_bits = lookup_size.bit_length()
        self._listed = checkpoint(self._hash_table(levels.filter(in_lookup)))

    def with_prefix(self, df: DataFrame, prefix_length: Column) -> DataFrame:
        """Add the sorted ``tokens`` of each row's ``words`` and their ``prefix``.

        Words missing from the lookup table get level 0. If ``settled`` still has to resolve their
        levels, the prefix is extended to include them all. Equal word sets get equal tokens.
        """

        def to_token(word: Column) -> Column:
            return _encode_token(
                word, F.get("levels", _hash_bucket(word, self._bucket_bits))[word]
            )

        if self._joined is not None:
            prefix_length = F.greatest(
                prefix_length, F.size(F.filter("tokens", _is_unlisted))
            )
        return _add_prefix_tokens(df, self._listed, to_token, prefix_length)

    def settled(
        self, sets: DataFrame, prefix_length: Column, scratch: Scratch
    ) -> DataFrame:
        """Materialize ``sets`` with their rarest tokens as ``prefix``. Requires a unique ``id``."""
        sets = scratch.table(sets)
        if self._joined is None:
            return sets
        pending = sets.select(
            "id", F.explode(F.filter("prefix", _is_unlisted)).alias("word")
        )
        tokens = F.sort_array(
            F.collect_list(_encode_token(F.col("word"), F.col("level")))
        )
        resolved = (
            pending.join(self._joined, "word", "left")
            .groupBy("id")
            .agg(tokens.alias("rare"))
        )
        frequent_tokens = F.filter("prefix", lambda token: ~_is_unlisted(token))
        prefix = F.slice(
            F.concat(F.coalesce("rare", F.array()), frequent_tokens), 1, prefix_length
        )
        finalized = (
            sets.join(resolved, "id", "left").withColumn("prefix", prefix).drop("rare")
        )
        finalized = scratch.table(finalized)
        scratch.discard(sets)
        return finalized

    def _hash_table(self, levels: DataFrame) -> DataFrame:
        """Build one row with a small map per hash bucket, as Spark map lookups are linear scans."""
        entries = F.map_from_entries(F.collect_list(F.struct("word", "level"))).alias(
            "entries"
        )
        bucket_maps = levels.groupBy(
            _hash_bucket(F.col("word"), self._bucket_bits).alias("id")
        ).agg(entries)
        buckets = levels.sparkSession.range(1 << self._bucket_bits).join(
            bucket_maps, "id", "left"
        )
        bucket_list = F.collect_list(F.struct("id", "entries"))
        sorted_buckets = F.array_sort(
            bucket_list, lambda a, b: (a["id"] - b["id"]).cast("int")
        )
        return buckets.agg(sorted_buckets["entries"])


def _add_prefix_tokens(
    df: DataFrame,
    level_lookup: DataFrame,
    token: Callable[[Column], Column],
    prefix_length: Column,
) -> DataFrame:
    tokens = F.sort_array(F.transform("words", token))
    with_tokens = df.withColumn("levels", level_lookup.scalar()).withColumn(
        "tokens", tokens
    )
    return with_tokens.drop("levels").withColumn(
        "prefix", F.slice("tokens", 1, prefix_length)
    )


def _hash_bucket(word: Column, bucket_bits: int) -> Column:
    return F.shiftright(word, HASH_BITS - bucket_bits).cast("int")


def _frequency_level(count: Column) -> Column:
    return F.floor(2 * F.log2(count))


def _encode_token(word: Column, level: Column) -> Column:
    return F.shiftleft(coalesce_zero(level), HASH_BITS).bitwiseOR(word)


def _is_unlisted(token: Column) -> Column:
    return token < 1 << HASH_BITS
