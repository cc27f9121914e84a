"""Corpus-wide removal of near-duplicate lines using an exact set-similarity join.

Implements PPJoin (Xiao et al., 2008) with built-in Spark functions. Each line's words are sorted by
ascending frequency. Two similar lines must share a token in their short prefixes, with positions
and set sizes that allow enough overlap, so only prefixes are joined. A 128-bit parity bitmap
(Sandes et al., 2017) prunes nearly all false positives. None of these filters drops a true match,
and the remaining candidates are verified on their full word sets, stored as 56-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.llm.documents import filter_by_membership, join_results, select_keyed_texts
from textmon.llm.expressions import extract_matches, coalesce_zero
from textmon.llm.rarity import occurs_at_least, rank_words, word_hash
from textmon.llm.scratch import Scratch
from textmon.operators.lookups import fits_broadcast, skew_safe_join
from textmon.sources.workspace import checkpoint

# Nesting the Unicode categories in their own class gives the common a-z letters a fast path.
WORD_PATTERN = r"[a-z[\p{L}\p{M}\p{N}]]+"

# Words more frequent than this are hot keys: their lines are never all joined in a single task.
COMMON_WORD_COUNT = 1 << 14
# Candidate lines per token in the first round, and the growth factor for each later round.
FIRST_TRIES, GROWTH = 8, 32
LINES_PER_BLOCK = 4096

_FLOAT_TOLERANCE = 1e-9
_SIGNATURE_COLUMNS = ("size", "bits_low", "bits_high")


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for line deduplication.

    Word frequencies are counted in 2 ** ``rarity_bits`` hash buckets, which are sent to every task.
    If the corpus saturates the buckets, exact counts are used. The result is the same either way.
    """

    threshold: float = 0.8
    rarity_bits: int = 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def deduplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove lines whose word set has Jaccard similarity >= ``threshold`` with any earlier line.

    Lines are split on ``\\n``; words are lower-cased runs of letters and digits. The earlier line
    may be in the same document, and counts even if it is itself removed. Lines without words are
    always kept. Replaces ``text``, and adds ``n_lines`` (before removal) and ``n_removed_lines``.
    Null text stays null and has no lines; text with every line removed becomes empty. Duplicate
    rows are not deduplicated against each other, so every copy keeps the same lines.
    """
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        lines = scratch.cached(_tokenize_lines(select_keyed_texts(docs)))
        word_sets = _deduplicate_word_sets(lines, settings, scratch)
        pruned = scratch.table(_prune_postings(word_sets, settings.threshold))
        candidates = filter_by_membership(
            word_sets, scratch.table(pruned.select("id").distinct()), "id"
        )
        candidates = scratch.table(candidates.select("place", "id"))
        can_broadcast = fits_broadcast(candidates)
        words = skew_safe_join(
            lines, candidates, ["place"], spread_by=["place"], small=can_broadcast
        )
        words = checkpoint(words.select("id", "words").distinct())
        postings = skew_safe_join(
            pruned, candidates, ["id"], spread_by=["token"], small=can_broadcast
        )
        duplicate_ids = _find_near_duplicate_ids(
            postings, words, scratch, settings.threshold
        )
        masks = checkpoint(
            _build_line_masks(
                filter_by_membership(word_sets, duplicate_ids, "id", "left_anti")
            )
        )

    def should_keep(line: Column, line_number: Column) -> Column:
        mask = F.try_element_at("found.masks", F.shiftright(line_number, 6))
        return (F.getbit(mask, line_number % 64) == 1) | ~line.rlike(WORD_PATTERN)

    def rebuild_text(lines: Column) -> Column:
        return let(
            F.filter(lines, should_keep),
            lambda retained_lines: F.struct(
                F.array_join(retained_lines, "\n").alias("text"),
                coalesce_zero(F.size(lines)).alias("n_lines"),
                coalesce_zero(F.size(lines) - F.size(retained_lines)).alias(
                    "n_removed_lines"
                ),
            ),
        )

    result = let(F.split("doc.text", "\n"), rebuild_text)
    return join_results(
        docs, masks, {c: result[c] for c in ("text", "n_lines", "n_removed_lines")}
    )


def _build_line_masks(retained_lines: DataFrame) -> DataFrame:
    """Encode the retained line numbers of each ``key`` as a map of 64-bit ``masks``."""
    blocks = retained_lines.groupBy(
        "place.key", F.shiftright("place.line", 6).alias("block")
    )
    masks = blocks.agg(F.expr("bit_or(shiftleft(1L, place.line % 64)) AS mask"))
    masks_by_block = F.map_from_entries(F.collect_list(F.struct("block", "mask")))
    return masks.groupBy("key").agg(masks_by_block.alias("masks"))


def _tokenize_lines(texts: DataFrame) -> DataFrame:
    """Return each line's distinct ``words`` as hashes, so that text is tokenised only once."""
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    hashes = F.transform(extract_matches(F.lower("content"), WORD_PATTERN), word_hash)
    return lines.select(F.struct("key", "line"), F.array_distinct(hashes)).toDF(
        "place", "words"
    )


def _deduplicate_word_sets(
    lines: DataFrame, settings: LineDedupSettings, scratch: Scratch
) -> DataFrame:
    """Drop exact duplicates, keeping the first line per word set. ``id`` is the set's hash."""

    def parity_bitmap(bit: str) -> Column:
        return F.expr(
            f"aggregate(words, 0L, (bits, w) -> bits ^ shiftleft({bit}, int(w & 63)))"
        )

    def prefix_size(size: Column) -> Column:
        return (
            size - F.ceil(settings.threshold * size - _FLOAT_TOLERANCE).cast("int") + 1
        )

    size = F.size("words")
    word_ranks = rank_words(lines, settings.rarity_bits, scratch)
    signatures = word_ranks.with_prefix(
        lines.filter(size > 0), prefix_size(size)
    ).select(
        "place",
        F.xxhash64("tokens").alias("id"),
        size.alias("size"),
        parity_bitmap("1L").alias("bits_both"),
        parity_bitmap("shiftright(w, 6) & 1").alias("bits_high"),
        "prefix",
    )
    first_values = [
        F.first(c).alias(c) for c in ("size", "bits_both", "bits_high", "prefix")
    ]
    word_sets = signatures.groupBy("id").agg(
        F.min("place").alias("place"), *first_values
    )
    word_sets = word_sets.withColumn("bits_low", F.expr("bits_both ^ bits_high")).drop(
        "bits_both"
    )
    return word_ranks.settled(word_sets, prefix_size(F.col("size")), scratch)


def _build_prefix_postings(word_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one posting row per prefix token.

    ``reach`` is the size of the largest set that can be similar if this is the first token that
    the two share. It combines the length filter and the positional filter into a single bound.
    """
    exploded = word_sets.select("*", F.posexplode("prefix").alias("position", "token"))
    remaining = F.col("size") - F.col("position")
    max_size = F.floor(
        remaining * (1 + threshold) / threshold + _FLOAT_TOLERANCE
    ) - F.col("size")
    # These are never null. Non-nullable types let Spark skip null checks when comparing postings.
    columns = [
        coalesce_zero(name).alias(name) for name in ("id", *_SIGNATURE_COLUMNS, "reach")
    ]
    return exploded.withColumn("reach", max_size).select("token", *columns)


def _passes_candidate_filters(threshold: float) -> Column:
    """Build the join condition that applies the candidate filters to postings ``x`` and ``y``.

    Each differing bitmap bit implies a word missing from one of the sets. The bitmap filter runs
    before the size checks because it rejects nearly every pair.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold) + _FLOAT_TOLERANCE
    return F.expr(f"""x.token = y.token
        AND bit_count(x.bits_low ^ y.bits_low) + bit_count(x.bits_high ^ y.bits_high)
            <= (x.size + y.size) * {max_diff_ratio}d
        AND y.size <= x.reach AND x.size <= y.reach""")


def _prune_postings(word_sets: DataFrame, threshold: float) -> DataFrame:
    """Return postings that may produce a match, using a semi-join to stop at the first candidate.

    The filters are symmetric, so two similar sets both keep the first token that they share.
    Postings of common words bypass the join and are always kept, which avoids hot join keys.
    """
    postings = _build_prefix_postings(word_sets, threshold)
    is_common = occurs_at_least("token", COMMON_WORD_COUNT)
    rare = postings.filter(~is_common)
    join_condition = _passes_candidate_filters(threshold) & F.expr("x.id != y.id")
    matched = rare.alias("x").join(
        rare.alias("y").hint("merge"), join_condition, "left_semi"
    )
    return matched.unionByName(postings.filter(is_common))


def _find_near_duplicate_ids(
    postings: DataFrame, words: DataFrame, scratch: Scratch, threshold: float
) -> DataFrame:
    """Return the IDs of word sets in ``postings`` that are similar to an earlier set.

    One match is enough to mark a line as a duplicate. Each line is first compared with a few lines
    that share a token with it, and only unmatched lines continue to larger rounds, until their
    candidates are exhausted. This avoids an all-pairs comparison in large near-duplicate clusters.
    """
    token_counts = postings.groupBy("token").agg(F.count("*").alias("crowd"))
    token_counts = scratch.table(token_counts.filter("crowd > 1"))
    hash_slot = F.pmod(F.xxhash64("token", "place"), "crowd")
    postings_with_counts = skew_safe_join(
        postings, token_counts, ["token"], spread_by=["id"]
    )
    postings = scratch.table(postings_with_counts.withColumn("turn", hash_slot))
    max_token_count = token_counts.agg(F.max("crowd")).first()[0] or 0

    duplicate_ids = postings.select("id").limit(0)
    start = 0
    end = FIRST_TRIES
    while start < max_token_count:
        targets = postings.filter(F.col("turn").between(start, end - 1))
        targets = targets.withColumn("block", F.floor(F.col("turn") / LINES_PER_BLOCK))
        last_block = F.floor((F.least("crowd", F.lit(end)) - 1) / LINES_PER_BLOCK)
        blocks = F.explode(F.sequence(F.lit(start // LINES_PER_BLOCK), last_block))
        unmatched = filter_by_membership(
            postings.filter(F.col("crowd") > start), duplicate_ids, "id", "left_anti"
        )
        unmatched = unmatched.withColumn("block", blocks)
        join_condition = _passes_candidate_filters(threshold) & F.expr(
            "x.block = y.block AND y.place < x.place"
        )
        pairs = unmatched.alias("x").join(targets.alias("y"), join_condition)
        candidates = pairs.select("x.id", F.col("y.id").alias("earlier")).distinct()
        duplicate_ids = duplicate_ids.union(
            scratch.table(_verify_candidates(candidates, words, threshold))
        )
        start, end = end, end * GROWTH
    return duplicate_ids


def _verify_candidates(
    candidates: DataFrame, words: DataFrame, threshold: float
) -> DataFrame:
    earlier = words.select(
        F.col("id").alias("earlier"), F.col("words").alias("earlier_words")
    )
    pairs = candidates.join(earlier, "earlier").join(words, "id")
    total_size = F.size("words") + F.size("earlier_words")
    overlap = F.size(F.array_intersect("words", "earlier_words"))
    # Without a distinct, the result needs no partitioning, so Spark can split a skewed line's pairs.
    return pairs.filter(
        overlap >= total_size * threshold / (1 + threshold) - _FLOAT_TOLERANCE
    ).select("id")
