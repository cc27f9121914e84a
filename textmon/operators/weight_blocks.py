"""Sorted, compressed, size-bounded blocks of the non-zero weights of each term in a corpus.

A corpus has hundreds of weights per text, so they are shuffled once as arrays rather than exploded
into rows. A block holds ``n`` same-sign weights of one term, from ``start`` up to the start of the
term's next block. The ``packed`` column encodes them as distinct values and their counts.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.operators.frames import union_by_name
from textmon.operators.tfidf import Vectorizer

# Compare weights at nine decimal places so that floating-point error does not break ties.
WEIGHT_SCALE = 1e9
VALUES_PER_BLOCK = 1 << 18
SAMPLES_PER_BLOCK = 64
VALUES_PER_SORT = 1 << 20

# Exclusive upper bound on the absolute value of a quantized weight.
_FAR_DISTANCE = 1 << 30
_BLOCKS_PER_BATCH = 64
_CODEC = "zstd"


def quantize_weight() -> Column:
    return F.rint(F.col("weight") * WEIGHT_SCALE).cast("int").alias("value")


def build_sorted_blocks(
    vectorizer: Vectorizer, texts: DataFrame, n_texts: int
) -> DataFrame:
    """Build (``term_index``, ``start``, ``n``, ``packed``) blocks from an ID column and ``text``."""
    bounds = texts.sparkSession.sparkContext.broadcast(
        _sample_block_bounds(vectorizer, texts, n_texts)
    )

    def sort_into_blocks(
        chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for term_index, weights in chunks:
            values = (
                pa.array(np.rint(weights * WEIGHT_SCALE)).cast(pa.int32()).to_numpy()
            )
            buffer.append(_encode_sort_key(term_index, values)[values != 0])
            if sum(map(len, buffer)) >= VALUES_PER_SORT:
                yield _build_partial_blocks(np.concatenate(buffer), bounds.value)
                buffer = []
        if sum(map(len, buffer)):
            yield _build_partial_blocks(np.concatenate(buffer), bounds.value)

    schema = "block bigint, values array<int>, counts array<int>"
    partial_blocks = vectorizer.map_weights(texts, "text", sort_into_blocks, schema)
    partitioned = partial_blocks.repartition("block").sortWithinPartitions("block")
    return partitioned.mapInArrow(
        _merge_partial_blocks, "block bigint, n bigint, packed binary"
    ).select(
        F.shiftright("block", 32).cast("int").alias("term_index"),
        (F.col("block") % (1 << 32) - _FAR_DISTANCE).cast("int").alias("start"),
        "n",
        "packed",
    )


def compute_probe_ranks(
    blocks: DataFrame, probes: DataFrame, spread_by: str, n_salts: int
) -> DataFrame:
    """For each probe, count its term's weights below (``n_below``) and equal to (``n_equal``) it.

    ``probes`` has ``term_index``, ``value``, its block's ``start`` (if any) and the integer column
    named by ``spread_by``. ``blocks`` also needs ``n_before``, the term's weight count in earlier
    blocks. Each block is replicated ``n_salts`` times and its probes are salted across the replicas.
    """
    partition_cols = ["term_index", "start", "part"]
    salts = F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("part")
    replicas = blocks.select("term_index", "start", salts, "n_before", "packed")
    salted = probes.withColumn("part", F.pmod(F.hash(spread_by), F.lit(n_salts)))
    # A block row has a null value, so it sorts immediately before its probes.
    rows = (
        union_by_name([replicas, salted])
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "value")
    )
    probe_cols = [spread_by, "term_index", "value"]

    def rank_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed, n_before, unpacked = None, 0, None
        for batch in batches:
            is_block = batch["packed"].is_valid().to_numpy(zero_copy_only=False)
            has_block = batch["start"].is_valid().to_numpy(zero_copy_only=False)
            probe_values = batch["value"].fill_null(0).to_numpy()
            n_below, n_at_most = np.zeros((2, len(batch)), np.int64)
            for block_row, end in itertools.pairwise(
                [-1, *np.flatnonzero(is_block), len(batch)]
            ):
                if block_row >= 0:
                    packed = batch["packed"][block_row].as_py()
                    n_before = batch["n_before"][block_row].as_py()
                    unpacked = None
                if packed and end > block_row + 1:
                    if unpacked is None:
                        values, counts = _unpack(packed)
                        unpacked = values, np.concatenate([[n_before], counts]).cumsum()
                    (values, cumulative_counts), probe_rows = unpacked, slice(
                        block_row + 1, end
                    )
                    n_below[probe_rows] = cumulative_counts[
                        values.searchsorted(probe_values[probe_rows], "left")
                    ]
                    n_at_most[probe_rows] = cumulative_counts[
                        values.searchsorted(probe_values[probe_rows], "right")
                    ]
            rank_counts = [n_below * has_block, (n_at_most - n_below) * has_block]
            columns = [*batch.select(probe_cols).columns, *rank_counts]
            yield pa.record_batch(columns, [*probe_cols, "n_below", "n_equal"]).filter(
                ~is_block
            )

    schema = (
        f"{spread_by} bigint, term_index int, value int, n_below bigint, n_equal bigint"
    )
    return rows.withColumn(spread_by, F.col(spread_by).cast("long")).mapInArrow(
        rank_probes, schema
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode ``packed`` into one row per distinct ``value``, with its count ``n``."""

    def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(["packed"])
            for row_index, packed in enumerate(batch["packed"]):
                arrays = [
                    pa.ListArray.from_arrays([0, len(x)], x)
                    for x in _unpack(packed.as_py())
                ]
                yield pa.record_batch(
                    [*passthrough.slice(row_index, 1).columns, *arrays], output_cols
                )

    passthrough_cols = blocks.drop("packed").columns
    null_array = F.lit(None).cast("array<bigint>")
    output_cols = [*passthrough_cols, "value", "n"]
    schema = blocks.select(
        *passthrough_cols, null_array.alias("value"), null_array.alias("n")
    ).schema
    entries = F.inline_outer(F.arrays_zip("value", "n"))
    return blocks.mapInArrow(unpack_blocks, schema).select(*passthrough_cols, entries)


def _sample_block_bounds(
    vectorizer: Vectorizer, texts: DataFrame, n_texts: int
) -> np.ndarray:
    """Sample the texts to choose the sort keys that split frequent terms' weights into blocks.

    The boundaries affect only block sizes, never results.
    """
    if n_texts <= VALUES_PER_BLOCK:
        return np.zeros(1, np.int64)
    sample_modulus = VALUES_PER_BLOCK // SAMPLES_PER_BLOCK
    sample = texts.filter(F.xxhash64(*texts.drop("text").columns) % sample_modulus == 0)
    values = vectorizer.weights(sample, "text").select("term_index", quantize_weight())
    row_number = F.row_number().over(Window.partitionBy("term_index").orderBy("value"))
    splits = (
        values.withColumn("is_cut", row_number % SAMPLES_PER_BLOCK == 0)
        .filter("is_cut")
        .toArrow()
    )
    return np.union1d(
        _encode_sort_key(splits["term_index"].to_numpy(), splits["value"].to_numpy()),
        [0],
    )


def _encode_sort_key(term_index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode each pair as an int64 key that sorts by term, then by value."""
    return (term_index.astype(np.int64) << 32) + values + _FAR_DISTANCE


def _build_partial_blocks(keys: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Group ``keys`` into one row of distinct values and counts per non-empty block."""
    keys, counts = np.unique(keys, return_counts=True)
    block_ids = np.maximum(
        bounds[bounds.searchsorted(keys, "right") - 1], keys & -_FAR_DISTANCE
    )
    offsets = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1)).astype(np.int32)
    arrays = {
        "values": keys.astype(np.int32) - _FAR_DISTANCE,
        "counts": counts.astype(np.int32),
    }
    columns = {
        name: pa.ListArray.from_arrays(offsets, array) for name, array in arrays.items()
    }
    return pa.record_batch({"block": block_ids[offsets[:-1]], **columns})


def _merge_partial_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge partial blocks into one row per block. A block's input rows must be contiguous."""

    def iter_runs() -> Iterator[tuple]:
        for batch in batches:
            block_ids = batch["block"].to_numpy()
            offsets = batch["values"].offsets.to_numpy()
            values, counts = (
                batch[name].flatten().to_numpy() for name in ("values", "counts")
            )
            run_bounds = np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
            for start, end in itertools.pairwise(run_bounds):
                run_slice = slice(
                    offsets[start] - offsets[0], offsets[end] - offsets[0]
                )
                yield int(block_ids[start]), values[run_slice], counts[run_slice]

    def iter_merged_blocks() -> Iterator[dict]:
        for block_id, runs in itertools.groupby(iter_runs(), lambda run: run[0]):
            _, values, counts = zip(*runs)
            unique_values, inverse_indices = np.unique(
                np.concatenate(values), return_inverse=True
            )
            totals = np.bincount(inverse_indices, np.concatenate(counts)).astype(
                np.int64
            )
            yield {
                "block": block_id,
                "n": int(totals.sum()),
                "packed": _pack(unique_values, totals),
            }

    for rows in itertools.batched(iter_merged_blocks(), _BLOCKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def _pack(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress value deltas and counts. Both are small, so byte shuffling improves compression."""
    encoded = np.concatenate(
        [values[:1], values[1:] - values[:-1], counts], dtype="<i8"
    )
    shuffled_bytes = encoded.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(shuffled_bytes).to_bytes(4) + pa.compress(
        shuffled_bytes, _CODEC, asbytes=True
    )


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    shuffled_bytes = pa.decompress(packed[4:], int.from_bytes(packed[:4]), _CODEC)
    encoded = (
        np.frombuffer(shuffled_bytes, np.uint8).reshape(8, -1).T.copy().view("<i8")
    )
    deltas, counts = encoded.reshape(2, -1)
    return deltas.cumsum(), counts
