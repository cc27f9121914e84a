"""Synthetic embeddings and reference implementations of the vector operators."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.tables import assert_rows_equal, collect_rows

INVALID_VECTORS = [
    None,
    *(
        [invalid_value, *[0.5] * 63]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ),
]


def random_vectors(seed, count, dim=64, scale=0.125):
    return (
        (np.random.default_rng(seed).normal(size=(count, dim)) * scale)
        .astype("f4")
        .tolist()
    )


def generate_nearby_vectors(vector, seed, count, noise):
    """Generate noisy copies of a vector with pairwise cosine similarity near 1 / (1 + noise^2)."""
    scale = noise * np.linalg.norm(vector) / math.sqrt(len(vector))
    return (
        np.add(vector, random_vectors(seed, count, len(vector), scale))
        .astype("f4")
        .tolist()
    )


def create_vector_table(vectors, labels=None, ids=None, kind=pa.float32()):
    return pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(kind)),
            "label": pa.array(
                [0] * len(vectors) if labels is None else labels, pa.int32()
            ),
        }
    )


def create_vector_df(spark, vectors, **table_kwargs):
    return spark.createDataFrame(
        create_vector_table(vectors, **table_kwargs)
    ).repartition(3)


def collect_sorted_by_vec_id(df, *columns):
    return [row[1:] for row in sorted(collect_rows(df.select("vec_id", *columns)))]


def assert_job_matches_sql(job, spark, data_dir, sql):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(Path(data_dir) / "embeddings.parquet")
        )
        result_df = job(spark, str(data_dir))
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        assert_rows_equal(result_df, relation.fetchall())


def brute_force_nearest_centroid(point, centroids):
    """Return the index and squared distance of the first nearest centroid, using exact Python integers."""
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def brute_force_k_means(points, centroids, rounds):
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[brute_force_nearest_centroid(point, centroids)[0]].append(point)
        means = [
            [sum(column) // len(cluster) for column in zip(*cluster)]
            for cluster in clusters
        ]
        centroids = [mean or centroid for mean, centroid in zip(means, centroids)]
    return centroids
