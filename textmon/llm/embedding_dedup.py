"""Embedding near-duplicate detection using multiprobe cross-polytope LSH.

1. Collapse exact duplicate vectors into a single row with a count.
2. In each hash table, assign a vector to one primary bucket, where it is a *resident*, and probe a
   few more. A resident and any other member of its bucket form a candidate pair.
3. Compute bucket sizes from ids alone, and join vectors only for buckets with a candidate pair.
4. In large buckets, verify tight clusters (*cores*) as a whole, in time linear in their size.
5. Verify the remaining candidates in *tiles*: a block of a bucket's residents against a block of
   its members. Large buckets are split into many tiles to spread them across tasks. A tile emits
   one row per linked vector rather than per pair, and skips pairs that collided in an earlier table.
6. Merge the spanning trees from the cores and tiles into connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.llm.batches import Columns, map_groups
from textmon.llm.components import connected_components, find_local_roots
from textmon.llm.cores import find_cores, exclude_core_pairs
from textmon.llm.cross_polytope import CrossPolytopeHash, directions, probe_hits_bucket
from textmon.llm.expressions import coalesce_zero
from textmon.llm.scratch import Scratch
from textmon.llm.vectors import (
    to_list_array,
    to_matrix,
    group_by_vector_length,
    split_into_chunks,
    is_finite_vector,
)
from textmon.operators.lookups import skew_safe_join
from textmon.sources.workspace import checkpoint

BLOCK_VECTORS = 512
# For buckets with at most this many blocks, tiled comparison is cheaper than core detection.
SMALL_BLOCK_COUNT = 4

_PAIRS_PER_CHUNK = 1 << 16
_TILE_RESULT_SCHEMA = "id bigint, root bigint, n_linked bigint"


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """``recall`` is the probability of finding a pair exactly at ``threshold``, for any input size.

    More similar pairs have higher recall. More ``probes`` per hash table require fewer tables.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    probes: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.probes > 0):
            raise ValueError(
                f"{self} needs a threshold and a recall between 0 and 1, and a probe"
            )


def deduplicate_embeddings(
    df: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    within: str | None = None,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least the threshold.

    Adds ``n_links`` (the number of other rows directly linked), ``component_id`` (the minimum
    ``vec_id`` in the row's connected component) and ``kept`` (whether that is the row's own
    ``vec_id``). Existing columns with these names are replaced. If ``within`` is set, only rows
    with equal values in that column are compared, and nulls never match.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows are counted individually and link
    to each other. A row with a null ``vec_id`` is kept only if every ``vec_id`` in its component
    is null. Empty input produces empty output.
    """
    group = F.col(within) if within else F.lit(0)
    is_valid_vector = is_finite_vector("embedding") & F.exists(
        "embedding", lambda value: value != 0
    )
    digest_parts = [
        F.xxhash64(F.lit(half), group, "embedding").alias(half)
        for half in ("high", "low")
    ]
    digest = F.when(is_valid_vector & group.isNotNull(), F.struct(*digest_parts)).alias(
        "digest"
    )
    space = F.xxhash64(group, F.size("embedding")).alias("space")

    with Scratch(df.sparkSession, "embedding-dedup") as scratch:
        embeddings = df.select(
            digest, space, "embedding", F.col("vec_id").cast("bigint")
        )
        vectors = scratch.table(
            _merged(embeddings.toDF("digest", "space", "vector", "vec_id"))
        )
        components = checkpoint(
            _assign_components(
                vectors, _find_links(vectors, settings, scratch), scratch
            )
        )

    keyed = df.select(
        digest, F.hash("vec_id").alias("spread"), F.struct("*").alias("row")
    )
    joined = skew_safe_join(
        keyed, components, ["digest"], spread_by=["spread"], how="left"
    )
    vec_id = F.col("row.vec_id").cast("bigint")
    component_id = F.coalesce("component_id", vec_id)
    result_columns = {
        "n_links": coalesce_zero("n_links"),
        "component_id": component_id,
        "kept": vec_id.eqNullSafe(component_id),
    }
    input_columns = {
        name: F.col("row")[name]
        for name in df.columns
        if name.lower() not in result_columns
    }
    return joined.select(
        [
            column.alias(name)
            for name, column in (input_columns | result_columns).items()
        ]
    )


def _merged(df: DataFrame) -> DataFrame:
    """Return one row per distinct vector. The ``id`` is stable only once the result is materialized."""
    grouped = df.filter("digest IS NOT NULL").groupBy("digest", "space", "vector")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    return deduplicated.withColumn("id", F.monotonically_increasing_id())


def _find_links(
    vectors: DataFrame, settings: EmbeddingDedupSettings, scratch: Scratch
) -> DataFrame:
    """Return the links from all cores and tiles: ``id``, a reachable ``root`` and ``n_linked``."""
    max_space_size = (
        vectors.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    )
    hash_family = CrossPolytopeHash.tuned(
        max_space_size,
        settings.threshold,
        settings.recall,
        settings.probes,
        settings.seed,
    )
    signatures = scratch.table(_compute_signatures(vectors, hash_family))
    assignments = scratch.table(
        _assign_buckets(signatures, hash_family.n_tables, scratch)
    )
    hashed_vectors = signatures.join(vectors.drop("digest", "first_id"), "id")

    def verify_batch(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        parts = [
            _verify_tiles(part, hash_family, settings.threshold)
            for part in group_by_vector_length(batch, "vector")
        ]
        return {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }

    def find_tile_links(bucket_assignments: DataFrame, members: DataFrame) -> DataFrame:
        tiled = _assign_tiles(
            _group_buckets_by_vector(bucket_assignments).join(members, "id")
        )
        return scratch.table(
            map_groups(tiled, "tile", verify_batch, _TILE_RESULT_SCHEMA)
        )

    is_large = F.col("n_members") > SMALL_BLOCK_COUNT * BLOCK_VECTORS
    large_buckets = assignments.filter(is_large)
    if large_buckets.isEmpty():
        return find_tile_links(
            assignments, hashed_vectors.withColumn("core", F.col("id"))
        )
    cores = find_cores(large_buckets, vectors, settings.threshold, scratch)
    remaining = assignments.filter(~is_large).unionByName(
        exclude_core_pairs(large_buckets, cores, scratch)
    )
    with_roots = hashed_vectors.join(cores.select("id", "root"), "id", "left")
    return find_tile_links(
        remaining, with_roots.withColumn("core", F.coalesce("root", "id"))
    ).unionByName(cores)


def _compute_signatures(
    vectors: DataFrame, hash_family: CrossPolytopeHash
) -> DataFrame:
    """Compute the ``buckets`` for each ``id`` in hash table order, namespaced by ``space``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            part
            for batch in batches
            for part in group_by_vector_length(batch, "vector")
        ):
            buckets = hash_family.buckets(to_matrix(part["vector"])).reshape(
                len(part), -1
            )
            namespaced_buckets = buckets ^ part["space"].to_numpy()[:, None]
            yield pa.record_batch(
                {"id": part["id"], "buckets": to_list_array(namespaced_buckets)}
            )

    schema = "id bigint, buckets array<bigint>"
    return vectors.select("id", "space", "vector").mapInArrow(hash_batches, schema)


def _assign_buckets(
    signatures: DataFrame, n_tables: int, scratch: Scratch
) -> DataFrame:
    """Return (``id``, ``bucket``) rows with bucket sizes, for buckets that contain a candidate pair."""
    n_probes = F.expr(f"size(buckets) div {n_tables}").alias("n_probes")
    probes = signatures.select(
        "id", n_probes, F.posexplode("buckets").alias("place", "bucket")
    )
    postings = probes.selectExpr(
        "id",
        "bucket",
        "int(place div n_probes) AS table",
        "place % n_probes = 0 AS resides",
    )
    bucket_sizes = postings.groupBy("bucket").agg(
        F.count_if("resides").alias("n_residents"), F.count("*").alias("n_members")
    )
    candidate_buckets = scratch.table(
        bucket_sizes.filter("n_residents > 0 AND n_members > 1")
    )
    return skew_safe_join(
        postings, candidate_buckets, ["bucket"], spread_by=["id"]
    ).withColumn("attends", F.lit(True))


def _group_buckets_by_vector(assignments: DataFrame) -> DataFrame:
    """Collect bucket assignments into one ``seats`` array per ``id``, so each vector is joined once."""
    block_counts = [
        F.ceil(F.col(f"n_{side}s") / BLOCK_VECTORS).alias(f"{side}_blocks")
        for side in ("resident", "member")
    ]
    assignment = F.struct("bucket", "table", "resides", "attends", *block_counts)
    return assignments.groupBy("id").agg(F.collect_list(assignment).alias("seats"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per vector and ``tile``, flagged ``as_resident``, ``as_member`` or both."""
    # Exploding can greatly increase the row count, so stop Spark from coalescing small partitions.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    assignments = members.repartition(n_partitions, "id").select("*", F.inline("seats"))
    n_rows = F.col("resident_blocks")
    n_columns = F.col("member_blocks")
    row, column = (F.pmod(F.xxhash64("id"), count) for count in (n_rows, n_columns))
    column_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    is_resident = F.col("resides")
    is_member = F.col("attends")
    tile_numbers = (
        F.when(~is_resident, column_tiles)
        .when(~is_member, row_tiles)
        .otherwise(F.array_union(column_tiles, row_tiles))
    )
    return assignments.withColumn("number", F.explode(tile_numbers)).select(
        F.xxhash64("bucket", "number").alias("tile"),
        (is_resident & (F.expr("number div member_blocks") == row)).alias(
            "as_resident"
        ),
        (is_member & (F.col("number") % n_columns == column)).alias("as_member"),
        *("table", "id", "core", "space", "n_copies", "vector", "buckets"),
    )


def _verify_tiles(
    tiles: pa.RecordBatch, hash_family: CrossPolytopeHash, threshold: float
) -> Columns:
    """Compute roots and link counts for a batch of complete tiles with equal-length vectors."""
    ids, tables, n_copies = (
        tiles[name].to_numpy() for name in ("id", "table", "n_copies")
    )
    buckets = to_matrix(tiles["buckets"]).reshape(len(tiles), hash_family.n_tables, -1)
    probes_by_table = np.ascontiguousarray(buckets.transpose(1, 2, 0))
    unique_pairs = [np.empty((2, 0), np.int64)]
    for pairs in _find_similar_pairs(tiles, threshold):
        # Similar pairs almost always collide in the first table or two, so later iterations are cheap.
        for table, probes in enumerate(probes_by_table):
            resident, member = pairs
            resident_probes, member_probes = (
                probes.take(rows, axis=1).T for rows in pairs
            )
            forward_hit = probe_hits_bucket(member_probes, resident_probes)
            reverse_hit = probe_hits_bucket(resident_probes, member_probes)
            # Vectors that probe each other's primary bucket collide twice in the same table.
            is_duplicate = reverse_hit & (ids[member] < ids[resident])
            unique_pairs.append(
                pairs[:, forward_hit & (tables[resident] == table) & ~is_duplicate]
            )
            pairs = pairs[:, ~(forward_hit | reverse_hit)]

    left, right = np.hstack(unique_pairs)
    n_linked = np.zeros(len(tiles), np.int64)
    np.add.at(n_linked, np.r_[left, right], n_copies[np.r_[right, left]])
    roots = ids[find_local_roots(len(tiles), left, right)]
    is_linked = n_linked > 0
    return {
        "id": ids[is_linked],
        "root": roots[is_linked],
        "n_linked": n_linked[is_linked],
    }


def _find_similar_pairs(
    tiles: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of (resident, member) row indices for candidates that meet the threshold.

    Pairs within a ``core`` are counted elsewhere; a vector outside all cores is a singleton core.
    Tiles of equal size share one batched matrix multiply, since most have only two or three rows.
    """
    unit_vectors = directions(to_matrix(tiles["vector"]))
    cores = tiles["core"].to_numpy()
    spaces = tiles["space"].to_numpy()
    as_resident, as_member = (
        np.asarray(tiles[name]) for name in ("as_resident", "as_member")
    )
    _, starts, sizes = np.unique(
        tiles["tile"].to_numpy(), return_index=True, return_counts=True
    )
    for size in np.unique(sizes):
        rows = starts[sizes == size, None] + np.arange(size)
        similarities = unit_vectors[rows] @ unit_vectors[rows].swapaxes(1, 2)
        is_candidate = as_resident[rows][:, :, None] & as_member[rows][:, None, :]
        tile, *pair_indices = np.nonzero(is_candidate & (similarities >= threshold))
        resident = rows[tile, pair_indices[0]]
        member = rows[tile, pair_indices[1]]
        is_valid = (cores[resident] != cores[member]) & (
            spaces[resident] == spaces[member]
        )
        pairs = np.column_stack([resident[is_valid], member[is_valid]])
        yield from (chunk.T for chunk in split_into_chunks(pairs, _PAIRS_PER_CHUNK))


def _assign_components(
    vectors: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` by ``digest`` for vectors with a link or a duplicate."""
    degrees = links.groupBy("id").agg(F.sum("n_linked").alias("n_linked"))
    roots = connected_components(links, scratch)
    joined = (
        vectors.drop("vector").join(degrees, "id", "left").join(roots, "id", "left")
    )
    link_counts = joined.select(
        "digest",
        "first_id",
        F.coalesce("root", "id").alias("root"),
        (F.col("n_copies") - 1 + coalesce_zero("n_linked")).alias("n_links"),
    )
    linked = scratch.table(link_counts.filter("n_links > 0"))
    component_ids = scratch.table(
        linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    with_components = skew_safe_join(
        linked, component_ids, ["root"], spread_by=["digest"]
    )
    return with_components.select("digest", "n_links", "component_id")
