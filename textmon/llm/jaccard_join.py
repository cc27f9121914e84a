"""Near-duplicate document detection using a chosen-path similarity join on word shingles.

Based on CPSJoin (Christiani, Pagh and Sivertsen, 2018). Each shingle set gets a signature of 128
MinHash tokens. A run buckets the corpus by the tokens at random positions and recursively splits
large buckets, so that similar sets tend to share a bucket while dissimilar ones do not. Small
buckets are searched by brute force, first on one-bit sketches and then on the full sets. Runs are
added until the target recall is reached for pairs exactly at the threshold.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.llm.batches import Columns, map_groups, map_text_chunks
from textmon.llm.components import connected_components, find_local_roots
from textmon.llm.documents import (
    KEY_FIELD,
    DOC_KEY_COLUMN,
    filter_by_membership,
    join_results,
    select_keyed_texts,
    broadcast_if_small,
)
from textmon.llm.expressions import coalesce_zero
from textmon.llm.scratch import Scratch
from textmon.llm.tiles import compare_in_tiles
from textmon.llm.words import hash_words, compute_minhashes, hash_shingles
from textmon.operators.frames import union_by_name
from textmon.operators.lookups import skew_safe_join
from textmon.sources.workspace import checkpoint

N_MINHASH_TOKENS = 128

# Path depth assumed when planning the initial runs. Deeper paths require more runs.
_TYPICAL_DEPTH = 8
# Splitting barely shrinks a bucket whose mean similarity reaches this fraction of the threshold.
_DENSE_BUCKET_THRESHOLD = 0.75
_SKETCH_COLUMNS = ("sketch_low", "sketch_high")


@dataclass(frozen=True)
class JoinSettings:
    """``recall`` applies to pairs exactly at ``threshold``; more similar pairs have higher recall.

    Buckets of up to ``max_bucket`` sets are searched in one task. Larger buckets are split, or
    compared in tiles if their sets are too similar to split. No bucket is dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_bucket: int = 1024

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be from 0.2 to 1, and recall between 0 and 1"
            )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Link and cluster documents by the exact Jaccard similarity of their shingle sets.

    Adds ``n_links`` (the number of other similar rows, including exact duplicates), ``class_id``
    (the minimum doc_id in the connected component), ``class_size`` (in rows) and ``is_first`` (true
    for the earliest document in the class). A text shorter than a shingle is treated as one shingle.
    A text with no words, including null or empty text, has no links and forms a singleton class.
    Duplicate rows link to each other and all get the same result.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        signatures = scratch.table(
            _compute_signatures(select_keyed_texts(docs), settings)
        )
        shingle_sets = scratch.table(
            signatures.groupBy("id").agg(
                F.min("key").alias("key"),
                F.count("*").alias("copies"),
                *[
                    F.first(name).alias(name)
                    for name in ("size", "tokens", *_SKETCH_COLUMNS)
                ],
            )
        )
        members = scratch.table(
            _find_candidate_buckets(shingle_sets, scratch, settings)
        )
        candidates = scratch.table(
            filter_by_membership(shingle_sets, members, "id").select(
                "id", "key", "size", "copies"
            )
        )
        texts = select_keyed_texts(docs).join(broadcast_if_small(candidates), "key")
        texts = scratch.table(texts.dropDuplicates(["id"]))
        links = compare_in_tiles(
            members, texts, scratch, settings.shingle_words, settings.threshold
        )
        classes = scratch.table(_assign_duplicate_classes(shingle_sets, links, scratch))
        doc_classes = skew_safe_join(
            signatures.select("key", "id"), classes, ["id"], spread_by=["key"]
        )
        doc_classes = checkpoint(doc_classes.distinct())

    first_key = F.coalesce("found.first", DOC_KEY_COLUMN)
    result_columns = {
        "class_id": first_key["doc_id"],
        "class_size": F.coalesce("found.class_size", F.lit(1)),
        "n_links": coalesce_zero("found.n_links"),
        "is_first": first_key == F.col(DOC_KEY_COLUMN),
    }
    return join_results(docs, doc_classes, result_columns)


def collision_probability(
    match_fraction: np.ndarray, threshold: float, depth: int
) -> np.ndarray:
    """Return the per-run probability that two sets collide at ``depth``, given their token match fraction."""
    p_extra_branch, n_branches = math.modf(1 / threshold)
    p_collision = np.ones_like(match_fraction)
    for _ in range(depth):
        p_miss = 1 - match_fraction * p_collision
        p_collision = 1 - p_miss**n_branches * (
            1 - p_extra_branch + p_extra_branch * p_miss
        )
    return p_collision


def _compute_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the shingle fingerprint ``id``, MinHash tokens and sketch for each text with words."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        shingles = hash_shingles(hash_words(batch["text"]), settings.shingle_words)
        has_shingles = shingles.sizes > 0
        tokens = compute_minhashes(shingles, N_MINHASH_TOKENS).astype(np.int32)
        sketch = np.packbits(tokens & 1, axis=1).view(np.int64)
        offsets = np.arange(len(tokens) + 1, dtype=np.int32) * N_MINHASH_TOKENS
        return {
            "key": batch["key"].filter(has_shingles),
            "id": shingles.sums()[has_shingles].view(np.int64),
            "size": shingles.sizes[has_shingles],
            "tokens": pa.ListArray.from_arrays(offsets, tokens.ravel()),
            **dict(zip(_SKETCH_COLUMNS, sketch.T)),
        }

    schema = "id bigint, size bigint, tokens array<int>, sketch_low bigint, sketch_high bigint"
    return map_text_chunks(texts, hash_batch, f"{KEY_FIELD}, {schema}")


def _find_candidate_buckets(
    shingle_sets: DataFrame, scratch: Scratch, settings: JoinSettings
) -> DataFrame:
    """Execute runs, several per shuffle, until the target recall is met at the observed depths."""
    match_fraction = np.arange(N_MINHASH_TOKENS + 1) / N_MINHASH_TOKENS
    # Entry k is the probability that a pair at the threshold shares k tokens and has not yet collided.
    p_undetected = _binomial_pmf(settings.threshold)
    sketch_miss_budget = (1 - settings.recall) / 100
    bucket_miss_budget = 1 - settings.recall - sketch_miss_budget

    small_buckets = []
    dense_buckets = []
    n_runs = 0
    depth = _TYPICAL_DEPTH
    while p_undetected.sum() > bucket_miss_budget:
        p_miss = 1 - collision_probability(match_fraction, settings.threshold, depth)
        n_new_runs = next(
            n
            for n in itertools.count(1)
            if p_undetected @ p_miss**n <= bucket_miss_budget
        )
        levels = list(
            _iter_buckets_by_depth(
                shingle_sets, range(n_runs, n_runs + n_new_runs), scratch, settings
            )
        )
        small_buckets += [leaves for leaves, _ in levels]
        dense_buckets += [members for _, members in levels if members is not None]
        n_runs, depth = n_runs + n_new_runs, len(levels)
        p_undetected = (
            p_undetected
            * (1 - collision_probability(match_fraction, settings.threshold, depth))
            ** n_new_runs
        )

    hamming_cdf = np.cumsum(_binomial_pmf((1 - settings.threshold) / 2))
    max_distance = int(np.searchsorted(hamming_cdf, 1 - sketch_miss_budget))
    members = union_by_name(
        [
            _group_by_sketch_distance(union_by_name(small_buckets), max_distance),
            *dense_buckets,
        ]
    ).distinct()
    return members.withColumn("probe", F.lit(None).cast("boolean"))


def _iter_buckets_by_depth(
    shingle_sets: DataFrame, runs: range, scratch: Scratch, settings: JoinSettings
):
    """Yield the small buckets at each depth, along with the members of any dense buckets."""
    paths = shingle_sets.withColumn("path", F.explode(F.lit(list(runs))))
    while True:
        children = _split_buckets(paths, settings.threshold)
        candidate_buckets = scratch.table(
            children.groupBy("path").count().filter("count > 1")
        )
        level = scratch.table(
            skew_safe_join(children, candidate_buckets, ["path"], spread_by=["id"])
        )
        is_small = F.col("count") <= settings.max_bucket
        small_buckets = level.filter(is_small)
        large_buckets = level.filter(~is_small)
        if large_buckets.isEmpty():
            yield small_buckets, None
            return
        is_dense = (
            _estimate_mean_similarity() >= _DENSE_BUCKET_THRESHOLD * settings.threshold
        )
        bucket_stats = scratch.table(
            large_buckets.groupBy("path").agg(
                F.min("id").alias("bucket"), is_dense.alias("dense")
            )
        )
        classified = skew_safe_join(
            large_buckets, bucket_stats, ["path"], spread_by=["id"]
        )
        yield small_buckets, classified.filter("dense").select("bucket", "id")
        if bucket_stats.filter("not dense").isEmpty():
            return
        sparse_members = scratch.table(
            classified.filter("not dense").select("path", "id")
        )
        paths = shingle_sets.join(broadcast_if_small(sparse_members), "id")


def _split_buckets(paths: DataFrame, threshold: float) -> DataFrame:
    """Sample an average of 1 / threshold token positions per bucket, and split on each of them."""
    uniform_sample = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    branches = F.sequence(F.lit(1), F.floor(uniform_sample + 1 / threshold).cast("int"))
    position = F.pmod(F.xxhash64("path", "branch"), F.lit(N_MINHASH_TOKENS)).cast("int")
    child_path = F.xxhash64("path", "branch", F.get("tokens", position))
    branched = paths.withColumn("branch", F.explode(branches))
    return branched.select(child_path.alias("path"), "id", *_SKETCH_COLUMNS)


def _estimate_mean_similarity() -> Column:
    """Estimate a bucket's mean pairwise similarity from the bias of its sketch bits."""
    squared_biases = [
        f"pow(2 * sum(getbit(sketch_low, {bit})) / count(*) - 1, 2)"
        for bit in range(64)
    ]
    return F.expr(
        f"aggregate(array({', '.join(squared_biases)}), 0d, (sum, x) -> sum + x) / 64"
    )


def _group_by_sketch_distance(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Split each small bucket into connected components by pairwise sketch Hamming distance."""

    def cluster_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        ids = batch["id"].to_numpy()
        sketches = [batch[name].to_numpy().view(np.uint64) for name in _SKETCH_COLUMNS]
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        rows, candidate_pairs = np.arange(len(ids)), []
        for gap in range(1, np.diff(offsets).max()):
            rows = rows[rows + gap < bucket_ends[rows]]
            distance = sum(
                np.bitwise_count(half[rows] ^ half[rows + gap]) for half in sketches
            )
            candidate_pairs.append(rows[distance <= max_distance] + [[0], [gap]])
        roots = find_local_roots(len(ids), *np.hstack(candidate_pairs))
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        is_paired = np.bincount(roots)[roots] > 1
        return {"bucket": min_ids[roots[is_paired]], "id": ids[is_paired]}

    return map_groups(
        leaves.drop("count"), "path", cluster_batch, "bucket bigint, id bigint"
    )


def _assign_duplicate_classes(
    shingle_sets: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the link count, earliest document and class size for sets with exact or near duplicates."""
    parts = [
        shingle_sets.select(
            "id", "key", "copies", (F.col("copies") - 1).alias("n_links")
        ),
        links.drop("root"),
        connected_components(links, scratch),
    ]
    grouped = union_by_name(parts).groupBy("id")
    linked = grouped.agg(
        *[F.min(name).alias(name) for name in ("key", "copies")],
        F.coalesce(F.min("root"), "id").alias("root"),
        F.sum("n_links").alias("n_links"),
    )
    linked = scratch.table(linked.filter("n_links > 0"))
    classes = linked.groupBy("root").agg(F.min("key"), F.sum("copies"))
    classes = scratch.table(classes.toDF("root", "first", "class_size"))
    return skew_safe_join(
        linked.select("id", "root", "n_links"), classes, ["root"], spread_by=["id"]
    )


def _binomial_pmf(p: float) -> np.ndarray:
    outcomes = range(N_MINHASH_TOKENS + 1)
    return np.array(
        [
            math.comb(N_MINHASH_TOKENS, k) * p**k * (1 - p) ** (N_MINHASH_TOKENS - k)
            for k in outcomes
        ]
    )
