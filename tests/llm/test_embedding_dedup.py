import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import find_component_roots
from tests.llm.vector_support import (
    INVALID_VECTORS,
    generate_nearby_vectors,
    assert_job_matches_sql,
    collect_sorted_by_vec_id,
    random_vectors,
    create_vector_df,
    create_vector_table,
)
from tests.support.tables import assert_rows_equal
from textmon.llm import embedding_dedup, queries, queries_sql
from textmon.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    sample_pairs_with_cosine,
    probe_hits_bucket,
)
from textmon.llm.embedding_dedup import EmbeddingDedupSettings, deduplicate_embeddings

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def generate_clustered_vectors():
    """Generate vectors with a mix of similarity patterns.

    Includes singletons, pairs and a cluster with similarities on both sides of the threshold,
    exact duplicates, and a long chain.
    """
    base_vectors = random_vectors(0, 150)
    neighbors = [
        generate_nearby_vectors(vector, n, 1, 0.2)[0]
        for n, vector in enumerate(base_vectors[:60], start=1)
    ]
    cluster = generate_nearby_vectors(base_vectors[100], 100, 120, 0.135)
    chain = [[math.cos(n / 6), math.sin(n / 6), *[0] * 62] for n in range(18)]
    vectors = [
        *base_vectors,
        *neighbors,
        *cluster,
        *[cluster[0]] * 5,
        *[base_vectors[101]] * 3,
        *chain,
    ]
    return np.random.default_rng(0).permutation(np.float32(vectors)).tolist()


def brute_force_dedup(vectors, labels, threshold=0.98):
    unit_vectors = np.divide(vectors, np.linalg.norm(vectors, axis=1, keepdims=True))
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & np.equal.outer(
        labels, labels
    )
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [(row.sum() - 1, roots[n], roots[n] == n) for n, row in enumerate(adjacency)]


def measure_collision_rate(hash_family, cosine, length=64):
    a, b = map(
        hash_family.buckets, sample_pairs_with_cosine(cosine, 3000, length, seed=99)
    )
    return (probe_hits_bucket(a, b) | probe_hits_bucket(b, a)).any(axis=1).mean()


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(64)]
        for row in range(64)
    ]
    columns = np.random.default_rng(0).integers(-9, 9, (64, 5))
    assert (hadamard_transform(columns) == matrix @ columns).all()


def test_multi_probe_uses_distinct_buckets_and_improves_recall():
    single_probe, multi_probe = (
        CrossPolytopeHash(1, 4, n_probes, seed=0) for n_probes in (1, 4)
    )
    vectors = np.array(random_vectors(0, 50))
    assert (
        multi_probe.buckets(vectors)[..., :1] == single_probe.buckets(vectors * 7)
    ).all()
    assert all(len(set(probes)) == 4 for (probes,) in multi_probe.buckets(vectors))
    assert measure_collision_rate(multi_probe, 0.98) > 2 * measure_collision_rate(
        single_probe, 0.98
    )


@pytest.mark.parametrize(
    ("n_vectors", "length"), [(10**3, 64), (10**6, 3), (10**11, 200)]
)
def test_recall_at_threshold_is_independent_of_dataset_size(n_vectors, length):
    hash_family = CrossPolytopeHash.tuned(
        n_vectors, 0.98, recall=0.99, n_probes=4, seed=0
    )
    assert measure_collision_rate(hash_family, 0.98, length) >= 0.985
    assert measure_collision_rate(hash_family, 0.0, length) <= 0.001


def test_links_and_components_match_brute_force(spark):
    vectors = generate_clustered_vectors()
    labels = [i % 7 // 6 for i in range(len(vectors))]
    result_df = deduplicate_embeddings(
        create_vector_df(spark, vectors, labels=labels), within="label"
    )
    assert collect_sorted_by_vec_id(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        vectors, labels
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Shrink the block size and record the row count of every tile."""
    sizes = []
    original_map_groups = embedding_dedup.map_groups

    def map_groups_spy(df, group_col, *args):
        sizes.extend(row["count"] for row in df.groupBy(group_col).count().collect())
        return original_map_groups(df, group_col, *args)

    monkeypatch.setattr(embedding_dedup, "map_groups", map_groups_spy)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 8)
    return sizes


def test_dense_cluster_is_linked_without_tiling(spark, tile_sizes):
    base_vectors = random_vectors(0, 50)
    vectors = [*base_vectors, *generate_nearby_vectors(base_vectors[0], 1, 400, 0.02)]
    result_df = deduplicate_embeddings(create_vector_df(spark, vectors))
    assert collect_sorted_by_vec_id(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        vectors, [0] * len(vectors)
    )
    # An all-pairs comparison of the cluster would produce this many rows in each hash table.
    assert sum(tile_sizes) < 400 * 400 / 8


def test_dense_cores_keep_links_to_border_points_and_other_cores(spark, tile_sizes):
    (first_center,), (second_center,) = sample_pairs_with_cosine(0.982, 1, 64, seed=0)
    core_vectors = [
        *generate_nearby_vectors(first_center, 1, 70, 0.04),
        *generate_nearby_vectors(second_center, 2, 50, 0.04),
    ]
    vectors = [
        *core_vectors,
        *generate_nearby_vectors(first_center, 3, 30, 0.19),
        *core_vectors[:5],
        *np.multiply(core_vectors[-3:], 1e150),
    ]
    vectors_df = create_vector_df(
        spark, [list(vector) for vector in vectors], kind=pa.float64()
    )
    result_df = deduplicate_embeddings(vectors_df)
    assert collect_sorted_by_vec_id(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        vectors, [0] * len(vectors)
    )


def test_pairs_below_threshold_are_not_linked(spark):
    above, below = (
        sample_pairs_with_cosine(0.9 + offset, 40, 10, seed)
        for seed, offset in enumerate((1e-12, -1e-12))
    )
    vectors = np.vstack([*above, *below]).tolist()
    labels = [*range(40)] * 2 + [*range(40, 80)] * 2
    vectors_df = create_vector_df(spark, vectors, labels=labels, kind=pa.float64())
    result_df = deduplicate_embeddings(
        vectors_df, EmbeddingDedupSettings(threshold=0.9), "label"
    )
    assert collect_sorted_by_vec_id(result_df, "n_links") == [(1,)] * 80 + [(0,)] * 80


def test_handles_edge_case_rows(spark):
    cases = [
        *[
            (n, vector, 0, (0, n, True))
            for n, vector in enumerate([*INVALID_VECTORS, [], [0, 0]] * 2)
        ],
        *[(n, [1, 1], None, (0, n, True)) for n in (20, 21)],
        (22, [1e300, 1e300], 0, (1, 22, True)),
        (23, [1e-300, 1e-300], 0, (1, 22, False)),
        (24, [1, 1, 0], 0, (0, 24, True)),
        (25, [-1, -1], 0, (0, 25, True)),
        *[(26, [0.0, 1], 0, (2, 26, True))] * 2,
        (None, [-0.0, 1], 0, (2, 26, False)),
        (26, [1, 0], 0, (0, 26, True)),
        (None, [1, -1], 0, (0, None, True)),
    ]
    ids, vectors, labels, expected_results = zip(*cases)
    vectors_df = create_vector_df(
        spark, vectors, labels=labels, ids=ids, kind=pa.float64()
    )
    result_df = deduplicate_embeddings(vectors_df, within="label").select(
        "vec_id", *RESULT_COLUMNS
    )
    assert_rows_equal(
        result_df,
        [(vec_id, *expected) for vec_id, expected in zip(ids, expected_results)],
    )


def test_extra_columns_pass_through_and_result_columns_are_overwritten(spark):
    extra_cols = [
        "digest",
        "row",
        "spread",
        "space",
        "id",
        "vector",
        "a.b",
        "KEPT",
        "n_links",
    ]
    vectors_df = create_vector_df(spark, [[1, 2], [2, 4]]).select(
        "*", *[F.lit(n).alias(n) for n in extra_cols]
    )
    result_df = deduplicate_embeddings(vectors_df, within="space")
    assert result_df.columns == [*vectors_df.columns[:-2], *RESULT_COLUMNS]
    assert_rows_equal(
        result_df.drop("embedding"),
        [(n, 0, *extra_cols[:-2], 1, 0, n == 0) for n in (0, 1)],
    )


def test_handles_empty_input(spark):
    assert deduplicate_embeddings(create_vector_df(spark, []), within="label").isEmpty()


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    vectors = [*generate_clustered_vectors(), *INVALID_VECTORS, [0] * 64, [1, 2]]
    labels = [None if i % 11 == 0 else i % 2 for i in range(len(vectors))]
    pq.write_table(
        create_vector_table(vectors, labels), tmp_path / "embeddings.parquet"
    )
    for data_dir in (sample_dir, tmp_path):
        assert_job_matches_sql(
            queries.embedding_dedup, spark, data_dir, queries_sql.EMBEDDING_DEDUP
        )
