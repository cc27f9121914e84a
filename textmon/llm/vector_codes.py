"""Product quantisation of embeddings to one byte per subvector (Jégou et al., 2011).

Nearest-centroid search uses matrix products, which BLAS supports only in floating point. To keep
them exact, integers are split into limbs small enough that no dot product reaches 2^53, and the
limb products are recombined in 64-bit integers.
"""

from dataclasses import dataclass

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
from textmon.llm.vectors import to_list_array, split_into_chunks, is_finite_vector

EXACT_FLOAT_BITS = 53
MAX_CODEBOOK_SIZE = 256

_DISTANCES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class ProductQuantizationSettings:
    """Settings for ``n_parts`` codebooks of size ``n_entries``; x quantises to floor(``scale`` * x)."""

    n_parts: int = 8
    n_entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            not 0 < self.n_entries <= MAX_CODEBOOK_SIZE
            or min(self.n_parts, self.scale) < 1
        ):
            raise ValueError(
                f"{self} needs a part, a scale, and 1 to {MAX_CODEBOOK_SIZE} entries"
            )


@dataclass(frozen=True)
class Codebooks:
    """Fitted codebooks. ``entries`` is an integer array indexed by subvector, entry and dimension."""

    grid: QuantizationGrid
    entries: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Codebooks":
        return cls(*load_centroids(spark, folder, "codebooks"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the codebooks. Never overwrites, since that would invalidate existing codes."""
        save_centroids(spark, folder, "codebooks", self.grid, self.entries)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``code`` (one byte per subvector) and squared ``error`` of each ``embedding``.

        Ties go to the lowest entry index. Both columns are null if the vector is null, has a null
        or non-finite component, does not match the codebook dimension or exceeds the grid's
        ``reach``. ``error`` is also null on 64-bit overflow. Existing columns with these names are
        replaced. Rows are encoded independently, without a shuffle, so streaming is supported.
        """
        nearest = assign_nearest_centroids(df, self.grid, self.entries, nearest_entries)
        hex_bytes = F.transform(
            nearest["numbers"], lambda index: F.lpad(F.hex(index), 2, "0")
        )
        error = F.aggregate(nearest["distances"], F.lit(0).cast("bigint"), F.try_add)
        return df.withColumns(
            {"code": F.unhex(F.array_join(hex_bytes, "")), "error": error}
        )

    def decode(self, df: DataFrame, output_col: str = "embedding") -> DataFrame:
        """Reconstruct the vector for each ``code`` into ``output_col``. Null codes decode to null."""
        broadcast_entries = df.sparkSession.sparkContext.broadcast(self.entries)
        grid = self.grid

        @F.arrow_udf("array<double>")
        def reconstruct_vectors(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
            centroids = broadcast_entries.value[
                np.arange(grid.n_parts), indices.reshape(-1, grid.n_parts)
            ]
            vectors = to_list_array(
                centroids.reshape(-1, grid.n_parts * grid.width) / grid.scale
            )
            is_valid = np.asarray(codes.is_valid())
            return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return df.withColumn(output_col, reconstruct_vectors("code"))


def fit_codebooks(
    df: DataFrame, settings: ProductQuantizationSettings = ProductQuantizationSettings()
) -> Codebooks:
    """Fit one codebook per subvector on the ``embedding`` of every encodable row.

    Uses the most common vector length divisible by ``n_parts``, preferring the shorter on a tie.
    Centroids are initialised from the vectors with the smallest ``vec_id``, with nulls last and
    ties broken by vector value. Duplicate rows each count. With fewer vectors than entries, the
    codebooks are smaller; with no vectors, they encode nothing.
    """
    grid = QuantizationGrid(
        settings.scale, settings.n_parts, _infer_subvector_width(df, settings.n_parts)
    )
    init_order = [F.col("vec_id").asc_nulls_last()]
    entries = fit_centroids(
        df, grid, init_order, settings.n_entries, settings.rounds, nearest_entries
    )
    return Codebooks(grid, entries)


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest entry index (lowest on a tie) and its squared distance."""
    indices = []
    distances = []
    entry_norms = (entries**2).sum(axis=1)
    for chunk in split_into_chunks(points, _DISTANCES_PER_CHUNK // len(entries)):
        partial_distances = entry_norms - 2 * exact_matmul(chunk, entries)
        indices.append(partial_distances.argmin(axis=1))
        distances.append((chunk**2).sum(axis=1) + partial_distances.min(axis=1))
    return np.concatenate(indices), np.concatenate(distances)


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` with floating-point BLAS; exact where the result fits in 64 bits."""
    limb_bits = (EXACT_FLOAT_BITS - left.shape[1].bit_length()) // 2
    products = np.zeros((len(left), len(right)), np.int64)
    right_limbs = _split_into_limbs(right, limb_bits)
    for i, left_limb in enumerate(_split_into_limbs(left, limb_bits)):
        for j, right_limb in enumerate(right_limbs):
            products += (left_limb @ right_limb.T).astype(np.int64) << limb_bits * (
                i + j
            )
    return products


def _split_into_limbs(values: np.ndarray, limb_bits: int) -> list[np.ndarray]:
    """Split integers into base-2^limb_bits digits, least significant first, preserving sign."""
    magnitudes = np.abs(values)
    signs = np.sign(values).astype(np.float64)
    n_bits = int(magnitudes.max(initial=0)).bit_length()
    return [
        signs * (magnitudes >> shift & (1 << limb_bits) - 1)
        for shift in range(0, n_bits, limb_bits)
    ]


def _infer_subvector_width(df: DataFrame, n_parts: int) -> int:
    length = F.size("embedding")
    valid_df = df.filter(
        is_finite_vector("embedding") & (length > 0) & (length % n_parts == 0)
    )
    counts = valid_df.groupBy(length.alias("length")).count()
    most_common = counts.orderBy(F.desc("count"), "length").first()
    return most_common.length // n_parts if most_common else 1
