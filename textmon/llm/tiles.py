"""Exact Jaccard similarity within candidate buckets, without materialising candidate pairs.

Texts connected through buckets are partitioned into blocks of bounded size. A tile is a pair of
blocks that share a bucket, and one task compares a tile using a matrix product. Each pair of texts
is compared in at most one tile, however many buckets they share, and a tile emits at most one row
per text. This distributes a bucket of any size across the cluster and shuffles each text once per
tile instead of once per candidate pair.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.llm.batches import Columns, map_groups, split_into_chunks
from textmon.llm.components import connected_components, find_local_roots
from textmon.llm.documents import broadcast_if_small
from textmon.llm.scratch import Scratch
from textmon.llm.words import hash_words, hash_shingles
from textmon.operators.frames import union_by_name
from textmon.operators.lookups import skew_safe_join

SHINGLES_PER_BLOCK = 1 << 18
BLOCK_TEXTS = 512
# Components with up to this many blocks are compared in full, which is cheaper than pruning pairs.
MAX_NARROW_COMPONENT_BLOCKS = 8

_MAX_MATRIX_CELLS = 1 << 22


def compare_in_tiles(
    members: DataFrame,
    texts: DataFrame,
    scratch: Scratch,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Find pairs of bucket members whose shingle sets have Jaccard similarity >= ``threshold``.

    ``members`` has ``bucket`` (the smallest id in the bucket), ``id`` and ``probe``. If ``probe``
    is null, all pairs in the bucket are compared; otherwise its probes are compared with every
    member. ``texts`` has ``id``, ``text``, ``size`` (in shingles) and ``copies``.

    Returns (id, root, n_links) rows. The (id, root) edges form the same connected components as the
    similar pairs, and an id's ``n_links`` sum to the total ``copies`` of all texts similar to it.
    """
    blocks = _assign_blocks(members, texts, scratch)
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    assignments = blocks.filter(
        F.col("n_blocks") <= MAX_NARROW_COMPONENT_BLOCKS
    ).select("*", all_blocks)
    wide_components = blocks.filter(F.col("n_blocks") > MAX_NARROW_COMPONENT_BLOCKS)
    if not wide_components.isEmpty():
        assignments = assignments.unionByName(
            wide_components.join(
                _find_neighbour_blocks(members, wide_components, scratch), "id"
            )
        )

    def compare_batch(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        ids, sides, copies = (
            batch[name].to_numpy() for name in ("id", "side", "copies")
        )
        shingle_sets = _iter_shingle_sets(batch["text"], shingle_words)
        roots = np.empty_like(ids)
        n_links = np.empty_like(copies)
        for tile in itertools.starmap(slice, itertools.pairwise(bounds)):
            is_similar = (
                jaccard_matrix([next(shingle_sets) for _ in ids[tile]]) >= threshold
            )
            is_similar &= sides[tile, None] == -sides[tile]
            np.fill_diagonal(is_similar, False)
            roots[tile] = ids[tile][
                find_local_roots(len(is_similar), *np.nonzero(np.triu(is_similar)))
            ]
            n_links[tile] = is_similar @ copies[tile]
        has_links = n_links > 0
        return {
            "id": ids[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }

    block = F.col("block")
    other_block = F.col("other")
    tile = F.xxhash64(
        "component", F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")
    tiled_texts = assignments.select(
        "id", "text", "copies", tile, F.sign(block - other_block).alias("side")
    )
    schema = "id bigint, root bigint, n_links bigint"
    return scratch.table(map_groups(tiled_texts, "tile", compare_batch, schema))


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarity of non-empty sets. The diagonal is not meaningful."""
    sizes = np.array([len(tokens) for tokens in sets])
    _, token_indices, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts[token_indices] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(token_counts > 1) - 1)[token_indices[is_shared]]
    n_columns = np.count_nonzero(token_counts > 1)
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _assign_blocks(members: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each text a ``component`` and a ``block``, and add the component's ``n_blocks``.

    Block assignment does not affect correctness. In a wide component, probes get dedicated blocks.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(F.sum(weight))

    roots = connected_components(members.withColumnRenamed("bucket", "root"), scratch)
    probes = members.filter("probe").select("id", "probe")
    lookup = (
        union_by_name([roots, probes])
        .groupBy("id")
        .agg(F.min("root"), F.bool_or("probe"))
    )
    lookup = scratch.table(lookup.toDF("id", "root", "probe"))
    with_components = texts.join(broadcast_if_small(lookup), "id", "left")
    with_components = with_components.withColumn("component", F.coalesce("root", "id"))

    weight = F.greatest(F.col("size") / SHINGLES_PER_BLOCK, F.lit(1 / BLOCK_TEXTS))
    block_counts = with_components.groupBy("component").agg(
        count_blocks(weight).alias("n_blocks"),
        count_blocks(F.when(F.col("probe"), weight)).alias("n_apart"),
    )
    multi_block = scratch.table(block_counts.filter("n_blocks > 1"))
    with_counts = skew_safe_join(
        with_components, multi_block, ["component"], spread_by=["id"], how="left"
    ).fillna(1, "n_blocks")
    id_hash = F.xxhash64("id")
    use_probe_block = F.col("probe") & (F.col("n_blocks") > MAX_NARROW_COMPONENT_BLOCKS)
    block = F.when(use_probe_block, -1 - F.pmod(id_hash, "n_apart")).otherwise(
        F.pmod(id_hash, "n_blocks")
    )
    return with_counts.select(
        "id", "text", "copies", "component", "n_blocks", block.alias("block")
    )


def _find_neighbour_blocks(
    members: DataFrame, blocks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return, for each ``id``, every ``other`` block containing a text it must be compared with."""
    member_blocks = scratch.table(members.join(blocks.select("id", "block"), "id"))
    is_probe = F.coalesce("probe", F.lit(True))
    bucket_blocks = member_blocks.groupBy("bucket", F.col("block").alias("other"))
    bucket_blocks = scratch.table(
        bucket_blocks.agg(F.bool_or(is_probe).alias("has_probe"))
    )
    # The join has a high fan-out, so repartition instead of letting Spark size tasks by input.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = member_blocks.repartition(n_partitions, "id")
    neighbours = [
        skew_safe_join(
            repartitioned.filter(condition), target_blocks, ["bucket"], spread_by=["id"]
        )
        for condition, target_blocks in (
            (is_probe, bucket_blocks),
            (~is_probe, bucket_blocks.filter("has_probe")),
        )
    ]
    return union_by_name(neighbours).select("id", "other").distinct()


def _iter_shingle_sets(texts: pa.Array, shingle_words: int):
    for chunk in split_into_chunks(texts):
        shingles = hash_shingles(hash_words(texts[chunk]), shingle_words)
        for text_index in range(len(shingles)):
            sorted_hashes = np.sort(shingles[text_index])
            yield sorted_hashes[
                np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
            ]
