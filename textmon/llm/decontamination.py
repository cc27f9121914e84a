"""Detect benchmark contamination in documents with a prefix-filtered join of shingle sets.

A *probe* is a search pattern: either a window of an item, which must match verbatim, or a whole
item, most of whose shingles must occur within a span of the item's length. Any span with enough
overlap contains one of the probe's rarest shingles, so only those are joined with the corpus. The
corpus is read once and its texts are not shuffled; the benchmark may be of any size.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmon.llm.batches import Columns, map_text_chunks, make_text_udf
from textmon.llm.documents import KEY_FIELD, join_results, select_keyed_texts
from textmon.llm.expressions import coalesce_empty_array, coalesce_zero
from textmon.llm.scratch import Scratch
from textmon.llm.words import (
    enumerate_lists,
    hash_words,
    build_struct_lists,
    hash_windows,
)
from textmon.sources.workspace import checkpoint

# Caps the Bloom filter of benchmark shingles at 32 MB. Saturation only adds false positives.
MAX_SIEVE_CELLS = 1 << 22

_BLOOM_HASH_SHIFTS = (32, 40, 48)


@dataclass(frozen=True)
class DecontaminationSettings:
    window_words: int = 10
    shingle_words: int = 5
    min_containment: float = 0.8

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "a shingle must fit in a window, and min_containment be a share"
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Search every document for the items in ``benchmark_df`` (``item_id``, ``text``).

    An item shorter than a window is treated as one window. Adds ``n_words``; ``hit_spans``, the
    word ranges (zero-based, end exclusive) covered by matching windows; ``n_hit``, the number of
    words in those ranges; ``item_ids``, the items those windows belong to; ``contaminated``, true
    if any window matches; and ``containment``, the largest fraction of an item's shingles found in
    a span of the item's length, or 0 if that is below ``min_containment``.

    Null and empty texts have no words and never match. Items that share an id are listed once. An
    item with a null id can match but is omitted from ``item_ids``.
    """
    with Scratch(docs_df.sparkSession, "decontamination") as scratch:
        item_probes_df = scratch.table(_build_probes(benchmark_df, settings))
        probes_df = scratch.table(
            item_probes_df.drop("item_id").dropDuplicates(["probe"])
        )
        scanned_df = scratch.table(
            _scan_for_shingle_hits(
                select_keyed_texts(docs_df), probes_df
            ).dropDuplicates(["key"])
        )
        candidates_df = _find_candidates(scanned_df, probes_df).join(
            scanned_df.select("key", "hits"), "key"
        )
        verified_df = scratch.table(
            candidates_df.select(
                "key", _make_verify_udf()("hits", "probes").alias("found")
            )
        )

        matched_items_df = (
            verified_df.select("key", F.explode("found.windows").alias("probe"))
            .join(item_probes_df.select("probe", "item_id"), "probe")
            .groupBy("key")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        results_df = checkpoint(
            scanned_df.select("key", "n_words")
            .join(
                verified_df.select("key", "found.spans", "found.containment"),
                "key",
                "left",
            )
            .join(matched_items_df, "key", "left")
        )

    spans = coalesce_empty_array("found.spans")
    columns = {
        "n_words": F.col("found.n_words"),
        "hit_spans": spans,
        "n_hit": coalesce_zero(
            F.aggregate(
                spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
            )
        ),
        "item_ids": coalesce_empty_array("found.item_ids"),
        "contaminated": F.size(spans) > 0,
        "containment": F.coalesce("found.containment", F.lit(0.0)),
    }
    return join_results(docs_df, results_df, columns)


def _build_probes(
    benchmark_df: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Build each item's probes, with their ordered ``shingles`` and minimum overlap ``needed``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        widths = np.minimum(words.sizes, settings.shingle_words)
        hashes_by_width = {
            width: hash_windows(words, max(width, 1)) for width in set(widths)
        }
        shingle_lists = [
            hashes_by_width[width][i].view(np.int64) for i, width in enumerate(widths)
        ]
        fields = [
            pa.array(widths, pa.int32()),
            pa.array(shingle_lists, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["width", "whole"])

    shingle_struct = make_text_udf(compute_shingles, "width int, whole array<bigint>")(
        "text"
    )
    items_df = benchmark_df.select("item_id", F.inline(F.array(shingle_struct))).filter(
        "width > 0"
    )
    shingles_per_window = settings.window_words - settings.shingle_words + 1
    window_size = F.least(F.size("whole"), F.lit(shingles_per_window))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("whole") - window_size),
        lambda start: F.transform(
            F.sequence(start, start + window_size - 1), lambda i: F.get("whole", i)
        ),
    )
    exploded_probes = F.posexplode(F.array_prepend(windows, F.col("whole"))).alias(
        "number", "shingles"
    )
    is_verbatim = F.col("number") > 0
    min_containment = F.when(is_verbatim, 1.0).otherwise(settings.min_containment)
    return items_df.select("item_id", "width", exploded_probes).select(
        *("item_id", "width", "shingles"),
        F.xxhash64("shingles", is_verbatim).alias("probe"),
        is_verbatim.alias("verbatim"),
        F.ceil(min_containment * F.size(F.array_distinct("shingles")) - 1e-9).alias(
            "needed"
        ),
    )


def _build_bloom_filter(probes_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of benchmark shingles; each sets bits in one 64-bit block."""
    shingles_df = probes_df.filter("NOT verbatim").select(
        F.explode("shingles").alias("shingle")
    )
    n_blocks = min(1 << shingles_df.count().bit_length(), MAX_SIEVE_CELLS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    block_index = F.col("shingle").bitwiseAND(n_blocks - 1)
    blocks = (
        shingles_df.groupBy(block_index.alias("cell"))
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_blocks, np.int64)
    bloom_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _scan_for_shingle_hits(texts_df: DataFrame, probes_df: DataFrame) -> DataFrame:
    """Return each document's ``n_words`` and ``hits``, the shingles that pass the Bloom filter.

    Each hit records the number of consecutive hits immediately ``before`` and ``after`` it.
    """
    widths = [row.width for row in probes_df.select("width").distinct().collect()] or [
        1
    ]
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(probes_df)
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        bloom_filter = bloom_broadcast.value
        words = hash_words(batch["text"])
        hit_arrays = []
        for width in widths:
            shingle_lists = hash_windows(words, width)
            hashes = shingle_lists.values.view(np.int64)
            blocks = bloom_filter[hashes & (len(bloom_filter) - 1)]
            indices = np.arange(len(hashes))
            for shift in _BLOOM_HASH_SHIFTS:
                indices = indices[
                    (blocks[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
                ]
            doc_indices = shingle_lists.owners(indices)
            run_starts = np.flatnonzero(np.diff(indices + doc_indices, prepend=-2) != 1)
            run_lengths = np.diff(run_starts, append=len(indices))
            run_ids, before = enumerate_lists(run_lengths)
            position = indices - shingle_lists.bounds[doc_indices]
            after = run_lengths[run_ids] - before - 1
            hit_arrays.append((doc_indices, hashes[indices], position, before, after))
        doc_indices, shingle, position, before, after = np.hstack(hit_arrays)
        hits = build_struct_lists(
            doc_indices,
            len(batch),
            shingle=shingle,
            position=position,
            before=before,
            after=after,
        )
        return {"key": batch["key"], "n_words": words.sizes, "hits": hits}

    hit_schema = "struct<shingle bigint, position bigint, before bigint, after bigint>"
    return map_text_chunks(
        texts_df, scan_batch, f"{KEY_FIELD}, n_words bigint, hits array<{hit_schema}>"
    )


def _find_candidates(scanned_df: DataFrame, probes_df: DataFrame) -> DataFrame:
    """Return the ``probes`` that pass the prefix, length and positional filters for each ``key``.

    Each probe includes its candidate start positions in ``starts``.
    """
    hits_df = scanned_df.select("key", F.size("hits").alias("n_hits"), "hits")
    hits_df = hits_df.select("key", "n_hits", F.inline("hits"))
    shingles_df = (
        probes_df.select(
            "probe", "verbatim", "needed", F.size("shingles").alias("span"), "shingles"
        )
        .select("*", F.posexplode("shingles").alias("offset", "shingle"))
        .groupBy("probe", "verbatim", "needed", "span", "shingle")
        .agg(F.min("offset").alias("offset"))
        .join(hits_df.groupBy("shingle").count(), "shingle", "left")
    )
    frequency_window = Window.partitionBy("probe").orderBy(
        F.desc_nulls_last("count"), "shingle"
    )
    ranked_df = shingles_df.withColumn("rank", F.row_number().over(frequency_window))
    prefixes_df = ranked_df.filter("rank >= needed")

    length_filter = F.expr("n_hits >= needed")
    position_filter = F.expr(
        "NOT verbatim OR (before >= offset AND after >= span - offset - 1)"
    )
    starts = F.collect_set(F.col("position") - F.col("offset")).alias("starts")
    filtered_df = hits_df.join(prefixes_df, "shingle").filter(
        length_filter & position_filter
    )
    candidates_df = (
        filtered_df.groupBy("key", "probe").agg(starts).join(probes_df, "probe")
    )
    candidate = F.struct("probe", "shingles", "width", "verbatim", "needed", "starts")
    return candidates_df.groupBy("key").agg(F.collect_list(candidate).alias("probes"))


def _make_verify_udf():
    schema = "windows array<bigint>, spans array<struct<start int, end int>>, containment double"

    @F.udf(schema, useArrow=True)
    def verify(hits: list, candidates: list):
        positions = defaultdict(set)
        for shingle, position, *_ in hits:
            positions[shingle].add(position)
        matched_probes = set()
        covered = set()
        containment = 0.0
        for probe, shingles, width, is_verbatim, min_overlap, starts in candidates:
            if is_verbatim:
                for start in starts:
                    if all(
                        pos in positions[probe_shingle]
                        for pos, probe_shingle in enumerate(shingles, start)
                    ):
                        matched_probes.add(probe)
                        covered.update(range(start, start + len(shingles) + width - 1))
            elif (overlap := _max_window_overlap(positions, shingles)) >= min_overlap:
                containment = max(containment, overlap / len(set(shingles)))
        span_starts = sorted(pos for pos in covered if pos - 1 not in covered)
        span_ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
        return sorted(matched_probes), list(zip(span_starts, span_ends)), containment

    return verify


def _max_window_overlap(positions: dict[int, set[int]], shingles: list[int]) -> int:
    """Return the maximum count of distinct ``shingles`` in a sliding window of ``len(shingles)``."""
    occurrences = sorted(
        (pos, shingle) for shingle in set(shingles) for pos in positions[shingle]
    )
    window_counts, left, max_overlap = Counter(), 0, 0
    for pos, shingle in occurrences:
        window_counts[shingle] += 1
        while occurrences[left][0] <= pos - len(shingles):
            evicted = occurrences[left][1]
            window_counts[evicted] -= 1
            if not window_counts[evicted]:
                del window_counts[evicted]
            left += 1
        max_overlap = max(max_overlap, len(window_counts))
    return max_overlap
