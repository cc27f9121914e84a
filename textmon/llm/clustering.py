"""K-means clustering of embeddings, using the threshold algorithm (Fagin et al., 2003) for search.

Each dimension has a list of centroids sorted by their value in that dimension. The search scans
each list outward from the point's value and computes exact distances to the centroids it visits.
In every dimension, an unvisited centroid is at least as far away as that list's frontier, so the
search stops once the sum of squared gaps to the frontiers exceeds the best distance. It continues
on equality, because a centroid with a lower index could still tie.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.llm.lloyd import (
    QuantizationGrid,
    fit_centroids,
    load_centroids,
    assign_nearest_centroids,
    save_centroids,
)
from textmon.llm.vectors import to_list_array, split_into_chunks

_VALUES_PER_CHUNK = 1 << 18
# Pads both ends of each sorted list with a value farther from any point than any centroid is.
_OUT_OF_RANGE_SENTINEL = 1 << 40
_UNKNOWN_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ClusterSettings:
    """K-means settings. Each of the ``n_dimensions`` components is quantized to floor(scale * x)."""

    n_clusters: int = 16
    rounds: int = 3
    n_dimensions: int = 64
    scale: int = 64
    seed: int = 1


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model with integer ``centroids`` of shape (n_clusters, n_dimensions)."""

    grid: QuantizationGrid
    centroids: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Clustering":
        grid, (centroids,) = load_centroids(spark, model_dir, "centroids")
        return cls(grid, centroids)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_centroids(spark, model_dir, "centroids", self.grid, self.centroids[None])

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` for each ``embedding`` and the squared ``distance`` to it.

        Ties go to the lowest cluster id. Both columns are null if the vector is null, has a null or
        non-finite component, has the wrong length or exceeds ``QuantizationGrid.reach``. Input
        columns with these names are overwritten. No shuffle is needed, so this also works on
        streaming DataFrames.
        """
        nearest = assign_nearest_centroids(
            df, self.grid, self.centroids[None], nearest_centroids
        )
        return df.withColumns(
            {"cluster": nearest["numbers"][0], "distance": nearest["distances"][0]}
        )

    def summary(self, assigned_df: DataFrame) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid``, ``n_vectors`` and ``inertia``.

        Inertia is the sum of squared distances: 0 for an empty cluster, null on 64-bit overflow.
        """
        cluster_ids = np.arange(len(self.centroids), dtype=np.int32)
        centroid_table = pa.table(
            {"cluster": cluster_ids, "centroid": to_list_array(self.centroids)}
        )
        totals_df = assigned_df.groupBy("cluster").agg(
            F.count("*").alias("n_vectors"), F.try_sum("distance").alias("inertia")
        )
        clusters_df = assigned_df.sparkSession.createDataFrame(centroid_table).join(
            totals_df, "cluster", "left"
        )
        inertia = F.when(F.col("n_vectors").isNull(), 0).otherwise(F.col("inertia"))
        return clusters_df.withColumn("inertia", inertia).fillna({"n_vectors": 0})


def fit_clustering(
    df: DataFrame, settings: ClusterSettings = ClusterSettings()
) -> Clustering:
    """Fit centroids on all rows with a valid ``embedding``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; null
    ids sort last, and ties are broken by vector. Duplicate rows are counted separately. With fewer
    vectors than clusters, the model has fewer clusters; with no vectors, it assigns nothing.
    """
    grid = QuantizationGrid(settings.scale, 1, settings.n_dimensions)
    sample_key = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    (centroids,) = fit_centroids(
        df,
        grid,
        [sample_key.asc_nulls_last()],
        settings.n_clusters,
        settings.rounds,
        nearest_centroids,
    )
    return Clustering(grid, centroids)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and squared distance."""
    index = SortedCentroidIndex(centroids)
    values_per_point = len(centroids) + centroids.shape[1] * min(centroids.shape)
    results = [
        index.walk(chunk)
        for chunk in split_into_chunks(points, _VALUES_PER_CHUNK // values_per_point)
    ]
    centroid_ids, distances, _ = map(np.concatenate, zip(*results))
    return centroid_ids, distances


class CentroidSearchResult(NamedTuple):
    """Per-point nearest centroid index, squared distance and number of centroids evaluated."""

    numbers: np.ndarray
    distances: np.ndarray
    n_measured: np.ndarray


class SortedCentroidIndex:
    """Per-dimension sorted centroid lists, stored in a single array."""

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids
        order = np.argsort(centroids.T, axis=1, kind="stable")
        pad_width = ((0, 0), (1, 1))
        self._numbers = np.pad(order, pad_width).ravel()
        self._lists = np.pad(
            np.sort(centroids.T),
            pad_width,
            constant_values=(-_OUT_OF_RANGE_SENTINEL, _OUT_OF_RANGE_SENTINEL),
        )

    def walk(self, points: np.ndarray) -> CentroidSearchResult:
        """Find the nearest centroid for all points in one vectorized search.

        Each iteration advances one step in every list, and each point terminates independently.
        """
        values = self._lists.ravel()
        offsets = np.arange(0, values.size, self._lists.shape[1])
        upper = offsets + np.column_stack(
            [*map(np.searchsorted, self._lists, points.T)]
        )
        lower = upper - 1
        distances = np.full((len(points), len(self._centroids)), _UNKNOWN_DISTANCE)
        active = np.arange(len(points))
        while len(active):
            upper_gap = values[upper] - points[active]
            lower_gap = points[active] - values[lower]
            active_distances = distances[active]
            could_improve = (np.minimum(upper_gap, lower_gap) ** 2).sum(
                axis=1
            ) <= active_distances.min(axis=1)
            still_active = could_improve & (active_distances == _UNKNOWN_DISTANCE).any(
                axis=1
            )
            active = active[still_active]
            upper = upper[still_active]
            lower = lower[still_active]
            use_upper = (upper_gap < lower_gap)[still_active]
            self._measure(points, active, np.where(use_upper, upper, lower), distances)
            upper = upper + use_upper
            lower = lower - ~use_upper
        n_measured = (distances != _UNKNOWN_DISTANCE).sum(axis=1)
        return CentroidSearchResult(
            distances.argmin(axis=1), distances.min(axis=1), n_measured
        )

    def _measure(
        self,
        points: np.ndarray,
        active: np.ndarray,
        positions: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Fill in ``distances`` to the centroids at these list positions, computing each once."""
        visited = np.zeros((len(active), len(self._centroids)), bool)
        np.put_along_axis(visited, self._numbers[positions], True, axis=1)
        rows, centroid_ids = np.nonzero(
            visited & (distances[active] == _UNKNOWN_DISTANCE)
        )
        differences = points[active[rows]] - self._centroids[centroid_ids]
        distances[active[rows], centroid_ids] = np.einsum(
            "ij,ij->i", differences, differences
        )
