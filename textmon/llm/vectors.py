"""Validation and NumPy conversion helpers for embedding columns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from textmon.functions.statistics import is_finite


def is_finite_vector(vector: Column | str) -> Column:
    """Return false if the vector is null or has a null, NaN or infinite component."""
    return F.coalesce(F.forall(vector, lambda value: is_finite(value)), F.lit(False))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def group_by_vector_length(
    batch: pa.RecordBatch, vector_col: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct vector length, preserving row order."""
    lengths = pc.list_value_length(batch[vector_col])
    for length in lengths.unique():
        yield batch.filter(pc.equal(lengths, length))


def split_into_chunks(matrix: np.ndarray, max_rows: int) -> list[np.ndarray]:
    """Split into chunks of at most ``max(max_rows, 1)`` rows. An empty matrix gives one chunk."""
    chunk_size = max(max_rows, 1)
    return np.split(matrix, range(chunk_size, len(matrix), chunk_size))
