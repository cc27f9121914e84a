"""Lloyd's k-means algorithm in integer arithmetic, shared by clustering and product quantization.

Vectors are quantized to *points* on an integer grid and split into equal subvectors, with separate
centroids per subspace. Distances and sums are exact, so results do not depend on row order or
partitioning. Each iteration is one scan: tasks compute partial sums, and only those are shuffled.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.errors import ModelError
from textmon.llm.scratch import Scratch
from textmon.llm.vectors import to_list_array, is_finite_vector
from textmon.operators.ordering import top_n_rows
from textmon.sources.bundles import Bundle, load_bundle, save_bundle

# Centroids are broadcast to every executor; this limit caps them at 64 MB.
MAX_CENTROID_COMPONENTS = 1 << 23

# Takes point and centroid matrices; returns each point's nearest centroid and squared distance.
NearestCentroidSearch = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes vectors of dimension ``n_parts * width`` by mapping x to floor(scale * x)."""

    scale: int
    n_parts: int
    width: int

    @property
    def reach(self) -> int:
        """Largest component magnitude for which squared subvector distances fit in 64 bits."""
        return math.isqrt((2**63 - 1) // (4 * self.width))

    def holds(self, column: str) -> Column:
        min_value, max_value = (
            fn(column).cast("double") for fn in (F.array_min, F.array_max)
        )
        in_range = (min_value * self.scale >= -self.reach) & (
            max_value * self.scale <= self.reach
        )
        return (
            is_finite_vector(column)
            & (F.size(column) == self.n_parts * self.width)
            & in_range
        )

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Quantize to an integer array of shape (n_parts, n_vectors, width), skipping nulls."""
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        return (
            scaled.astype(np.int64).reshape(-1, self.n_parts, self.width).swapaxes(0, 1)
        )


def fit_centroids(
    df: DataFrame,
    grid: QuantizationGrid,
    seed_order: Sequence[Column],
    n_centroids: int,
    max_iterations: int,
    search: NearestCentroidSearch,
) -> np.ndarray:
    """Fit centroids of shape (n_parts, n_centroids, width) on each ``embedding`` the grid accepts.

    Centroids are initialised from the first vectors in ``seed_order``, which may reference
    ``vec_id``; ties go to the smaller vector. Fewer vectors than ``n_centroids`` yield fewer
    centroids. Each iteration moves every centroid to the floored mean of its assigned points;
    centroids of empty clusters are unchanged.
    """
    if not 0 < n_centroids * grid.n_parts * grid.width <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"the centres must have 1 to {MAX_CENTROID_COMPONENTS} components in all"
        )
    with Scratch(df.sparkSession, "centres") as scratch:
        valid_df = scratch.cached(
            df.select("vec_id", "embedding").filter(grid.holds("embedding"))
        )
        seeds = top_n_rows(valid_df, [*seed_order, "embedding"], n_centroids).toArrow()
        centroids = grid.points(seeds.column(1).combine_chunks())
        for _ in range(max_iterations if centroids.size else 0):
            previous, centroids = centroids, _update_centroids(
                valid_df.select("embedding"), grid, centroids, search
            )
            if np.array_equal(previous, centroids):
                break
        return centroids


def assign_nearest_centroids(
    df: DataFrame,
    grid: QuantizationGrid,
    centroids: np.ndarray,
    search: NearestCentroidSearch,
) -> Column:
    """Return the nearest centroid IDs (``numbers``) and ``distances`` per ``embedding`` subvector.

    The result is null if the vector is invalid for the grid, or if there are no centroids.
    """
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("struct<numbers: array<int>, distances: array<bigint>>")
    def assign(vectors: pa.Array) -> pa.Array:
        is_valid = np.asarray(vectors.is_valid())
        labels = np.zeros((len(vectors), grid.n_parts), np.int32)
        distances = np.zeros(labels.shape, np.int64)
        for i, points in enumerate(grid.points(vectors) if is_valid.any() else ()):
            labels[is_valid, i], distances[is_valid, i] = search(
                points, centroids_bc.value[i]
            )
        fields = [to_list_array(labels), to_list_array(distances)]
        return pa.StructArray.from_arrays(
            fields, ["numbers", "distances"], mask=vectors.is_null()
        )

    return assign(
        F.when(grid.holds("embedding") & F.lit(centroids.size > 0), F.col("embedding"))
    )


def save_centroids(
    spark: SparkSession,
    path: str,
    kind: str,
    grid: QuantizationGrid,
    centroids: np.ndarray,
) -> None:
    """Save the grid and one row per centroid. Raises rather than overwrite a directory in use."""
    subspace_ids, centroid_ids = np.indices(centroids.shape[:2]).reshape(2, -1)
    components = to_list_array(centroids.reshape(-1, grid.width))
    rows = pa.table(
        {"part": subspace_ids, "number": centroid_ids, "centre": components}
    )
    tables = {"centres": spark.createDataFrame(rows).coalesce(1)}
    save_bundle(spark, Bundle(tables, {"kind": kind, "grid": asdict(grid)}), str(path))


def load_centroids(
    spark: SparkSession, path: str, kind: str
) -> tuple[QuantizationGrid, np.ndarray]:
    bundle = load_bundle(spark, str(path))
    if bundle is None or bundle.settings.get("kind") != kind:
        raise ModelError(f"there are no {kind} in {path}")
    grid = QuantizationGrid(**bundle.settings["grid"])
    rows = bundle.tables["centres"].orderBy("part", "number").toArrow()
    components = rows["centre"].combine_chunks().flatten().to_numpy()
    return grid, components.reshape(grid.n_parts, -1, grid.width)


def _update_centroids(
    vectors: DataFrame,
    grid: QuantizationGrid,
    centroids: np.ndarray,
    search: NearestCentroidSearch,
) -> np.ndarray:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
    # An extra slot after each centroid's last component holds its point count.
    shape = (*centroids.shape[:2], grid.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for acc, points, codebook in zip(
                totals, grid.points(batch.column(0)), centroids_bc.value
            ):
                labels, _ = search(points, codebook)
                np.add.at(acc, labels, np.column_stack([points, np.ones_like(labels)]))
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"place": indices, "total": totals.ravel()[indices]})

    grouped = vectors.mapInArrow(sum_partition, "place bigint, total bigint").groupBy(
        "place"
    )
    summed = grouped.agg(
        F.sum(F.col("total").cast("decimal(28,0)")).alias("total")
    ).toArrow()
    centroids_bc.destroy()
    totals = np.zeros(shape, object)
    totals.flat[summed["place"].to_numpy()] = list(
        map(int, summed["total"].to_pylist())
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
