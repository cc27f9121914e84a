"""Running NumPy code inside tasks on pieces of Arrow batches that are small enough for it."""

import itertools
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Work on a piece takes some tens of times its size, and is fastest while that stays in the cache.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, pa.Array | np.ndarray]


def map_text_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to runs of rows that hold about ``piece_bytes`` of ``text``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in split_into_chunks(batch["text"], piece_bytes):
                yield pa.record_batch(function(batch[piece]))

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    group: str,
    function: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to several whole groups at a time, and the bounds between them.

    This suits millions of small groups, for which a call each would cost more than the work. The
    caller must bound the size of a group.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            batch = pa.concat_batches([*unfinished, batch])
            groups = batch[group].to_numpy()
            bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            if len(bounds) > 1:
                yield pa.record_batch(function(batch[: bounds[-1]], bounds))
            unfinished = [batch[bounds[-1] :]]
        for batch in unfinished:
            yield pa.record_batch(function(batch, np.array([0, len(batch)])))

    return rows.repartition(group).sortWithinPartitions(group).mapInArrow(apply, schema)


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    piece_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that gives ``function`` about ``piece_bytes`` of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[piece]) for piece in split_into_chunks(texts, piece_bytes)]
        )

    return F.arrow_udf(apply, result_type)


def split_into_chunks(texts: pa.Array, piece_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Cut ``texts`` into runs that exceed ``piece_bytes`` by their first text at most."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // piece_bytes)) + 1).tolist()
    return [
        slice(start, end) for start, end in itertools.pairwise([0, *cuts, len(texts)])
    ]


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The bytes of every text; a null text has none."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()
