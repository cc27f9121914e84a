import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.vector_support import (
    INVALID_VECTORS,
    assert_job_matches_sql,
    collect_sorted_by_vec_id,
    brute_force_k_means,
    brute_force_nearest_centroid,
    random_vectors,
    create_vector_df,
)
from tests.support.tables import assert_rows_equal
from textmon.llm import queries, queries_sql
from textmon.llm.clustering import (
    SortedCentroidIndex,
    ClusterSettings,
    fit_clustering,
    nearest_centroids,
)
from textmon.llm.lloyd import QuantizationGrid


@st.composite
def points_and_centroids(draw):
    """Draw coordinates from a small range, so ties are common, and from the grid's extremes."""
    n_dimensions = draw(st.integers(1, 5))
    max_coordinate = QuantizationGrid(1, 1, n_dimensions).reach
    coordinate = st.integers(-3, 3) | st.sampled_from([-max_coordinate, max_coordinate])
    matrix = st.lists(
        st.lists(coordinate, min_size=n_dimensions, max_size=n_dimensions),
        min_size=1,
        max_size=12,
    )
    return draw(matrix), draw(matrix)


@given(points_and_centroids())
@settings(max_examples=300, deadline=None, database=None)
def test_nearest_centroids_match_brute_force(case):
    points, centroids = case
    actual = nearest_centroids(np.array(points), np.array(centroids))
    assert list(zip(*actual)) == [
        brute_force_nearest_centroid(point, centroids) for point in points
    ]


def test_search_continues_on_ties_and_stops_past_best_distance():
    result = SortedCentroidIndex(np.array([[2], [-2], [3], [-9]])).walk(np.array([[0]]))
    assert [column.tolist() for column in result] == [[0], [4], [2]]


def test_search_prunes_most_centroids():
    points, centroids = np.random.default_rng(0).integers(0, 10_000, (2, 1000, 2))
    result = SortedCentroidIndex(centroids).walk(points)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        result.numbers == distances.argmin(axis=1)
    ).all() and result.n_measured.mean() < 60


def test_clustering_matches_hand_computed_example(spark):
    # Assign IDs 0 to 3 so that their hash order matches the order of the vectors below.
    ids = sorted(range(4), key=lambda n: hashlib.sha256(f"1:{n}".encode()).hexdigest())
    vectors_df = create_vector_df(spark, [[-0.5], [-0.5], [8], [-3]], ids=ids)
    clustering = fit_clustering(
        vectors_df, ClusterSettings(3, rounds=1, n_dimensions=1, scale=1)
    )
    assert clustering.centroids.tolist() == [[-5 // 3], [-1], [8]]
    assigned_df = clustering.assign(vectors_df)
    expected = zip(ids, [1, 1, 2, 0], [0, 0, 0, 1])
    assert_rows_equal(assigned_df.select("vec_id", "cluster", "distance"), expected)
    summary_df = clustering.summary(assigned_df.filter("cluster < 2"))
    assert_rows_equal(summary_df, [(0, [-2], 1, 1), (1, [-1], 2, 0), (2, [8], 0, 0)])


def test_clusters_match_brute_force_k_means(spark):
    vectors = random_vectors(0, 200)
    points = [[math.floor(64 * x) for x in vector] for vector in vectors]
    hash_order = sorted(
        range(200), key=lambda n: hashlib.sha256(f"5:{n}".encode()).hexdigest()
    )
    centroids = brute_force_k_means(
        points, [points[n] for n in hash_order[:16]], rounds=3
    )
    vectors_df = create_vector_df(spark, vectors)
    clustering = fit_clustering(vectors_df, ClusterSettings(seed=5))
    assert clustering.centroids.tolist() == centroids
    expected = [brute_force_nearest_centroid(point, centroids) for point in points]
    assert (
        collect_sorted_by_vec_id(clustering.assign(vectors_df), "cluster", "distance")
        == expected
    )


def test_invalid_vectors_are_unassigned_and_do_not_affect_centroids(spark):
    valid = random_vectors(1, 40)
    invalid = [*INVALID_VECTORS, [], [1] * 63, [1] * 65, [1e30] * 64]
    vectors_df = create_vector_df(spark, valid + invalid).withColumns(
        {"cluster": F.lit("a"), "place": F.lit(2)}
    )
    clustering = fit_clustering(vectors_df)
    assert (
        clustering.centroids == fit_clustering(create_vector_df(spark, valid)).centroids
    ).all()
    assignments = collect_sorted_by_vec_id(
        clustering.assign(vectors_df), "cluster", "distance", "place"
    )
    assert assignments[len(valid) :] == [(None, None, 2)] * len(invalid)


def test_centroid_initialization_with_null_and_duplicate_ids(spark):
    vectors_df = create_vector_df(spark, [[1], [9], [4]], ids=[None, 7, 7])
    clustering = fit_clustering(
        vectors_df, ClusterSettings(rounds=0, n_dimensions=1, scale=1)
    )
    assert clustering.centroids.tolist() == [[4], [9], [1]]


def test_rejects_too_many_centroids_to_broadcast(spark):
    with pytest.raises(ValueError, match="components in all"):
        fit_clustering(create_vector_df(spark, []), ClusterSettings(n_clusters=10**6))


def test_job_matches_reference_sql(spark, sample_dir):
    sql = queries_sql.CENTROID_CLUSTERING
    assert_job_matches_sql(queries.centroid_clustering, spark, sample_dir, sql)
