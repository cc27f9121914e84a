"""Substring deduplication of long passages using MinHash LSH over paragraphs.

Duplicates are detected in two ways. Newline-delimited paragraphs are banded, verified by exact
Jaccard similarity and clustered, which finds near-duplicates. This can miss a passage pasted into
the middle of a paragraph or across several, so every sliding window of ``min_words`` words is also
checked, using a single MinHash as its band and an exact match as verification.
"""

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmon.functions.expressions import let
from textmon.llm.batches import Columns, map_text_chunks
from textmon.llm.components import connected_components
from textmon.llm.documents import (
    KEY_FIELD,
    filter_by_membership,
    join_results,
    select_keyed_texts,
    broadcast_if_small,
)
from textmon.llm.expressions import coalesce_empty_array, coalesce_zero
from textmon.llm.scratch import Scratch
from textmon.llm.tiles import compare_in_tiles
from textmon.llm.words import (
    WORD_PATTERN,
    RaggedArray,
    enumerate_lists,
    hash_words,
    compute_minhashes,
    hash_shingles,
    build_struct_lists,
    hash_windows,
)
from textmon.operators.lookups import skew_safe_join
from textmon.sources.workspace import checkpoint

# In a large bucket, the first pass compares only a sample of probes with all other paragraphs.
CROWDED_BUCKET, PROBES_PER_BUCKET = 4096, 256


@dataclass(frozen=True)
class SubstringSettings:
    """``recall`` is the probability that two paragraphs exactly at ``threshold`` share a band."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def banding(self) -> tuple[int, int]:
        """Return the strictest (bands, rows per band) that meets ``recall`` within ``max_hashes``."""
        for n_rows in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // n_rows + 1):
                if 1 - (1 - self.threshold**n_rows) ** n_bands >= self.recall:
                    return n_bands, n_rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def deduplicate_substrings(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words, keeping the first occurrence.

    A paragraph of that length is removed, along with its line break, unless it is the first in its
    cluster of similar paragraphs. A window of that many words is removed if the same words occur in
    an earlier document, or earlier in the same document without overlapping it.

    Replaces ``text`` and adds ``removed_spans`` (``start`` and ``end`` in code points of the
    original text, end exclusive), ``n_removed_chars`` and ``has_repeats``. Null, empty and short
    texts are unchanged. Identical rows do not count as earlier occurrences of each other, so they
    all get the same output text.
    """
    texts = select_keyed_texts(docs)
    paragraphs = _find_duplicate_paragraphs(texts, settings)
    runs = _find_duplicate_runs(texts, settings.min_words)

    # Avoid sending texts without duplicates to the Python UDF.
    has_repeats = F.col("found.key").isNotNull()
    result = _make_span_remover(settings.min_words)(
        F.when(has_repeats, F.col("doc.text")),
        F.col("found.lines"),
        F.col("found.runs"),
    )
    spans = coalesce_empty_array(result["spans"])
    n_chars = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    columns = {
        "text": F.coalesce(result["text"], "doc.text"),
        "removed_spans": spans,
        "n_removed_chars": coalesce_zero(n_chars),
        "has_repeats": has_repeats,
    }
    return join_results(docs, checkpoint(paragraphs.join(runs, "key", "full")), columns)


def _find_duplicate_paragraphs(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Return, per ``key``, the ``lines`` that are not the first paragraph in their cluster."""
    with Scratch(texts.sparkSession, "paragraph-dedup") as scratch:
        paragraphs = scratch.table(_compute_paragraph_bands(texts, settings))
        distinct = scratch.table(
            paragraphs.groupBy("id", "size").agg(
                F.min("place").alias("place"), F.first("bands").alias("bands")
            )
        )
        postings = distinct.select("id", F.explode("bands").alias("band"))
        buckets = postings.groupBy("band").agg(
            F.min("id").alias("bucket"), F.count("*").alias("n")
        )
        buckets = scratch.table(buckets.filter("n > 1"))
        members = skew_safe_join(postings, buckets, ["band"], spread_by=["id"]).select(
            "bucket", "id"
        )
        members = scratch.table(members.distinct())
        contents = scratch.table(
            _get_paragraph_contents(
                filter_by_membership(distinct, members, "id"), texts, scratch
            )
        )

        roots = _cluster_paragraphs(members, contents, scratch, settings)
        clustered = skew_safe_join(
            paragraphs, roots, ["id"], spread_by=["place"], how="left"
        )
        clustered = clustered.select("place", F.coalesce("root", "id").alias("root"))
        duplicates = _add_first_occurrence(
            clustered, "root", F.col("place"), scratch
        ).filter("place > earliest")
        lines = F.collect_set("place.line").alias("lines")
        return checkpoint(duplicates.groupBy("place.key").agg(lines))


def _add_first_occurrence(
    df: DataFrame, group_key: str, position: Column, scratch: Scratch
) -> DataFrame:
    """Add each group's minimum ``position`` as ``earliest``, dropping single-row groups."""
    groups = df.groupBy(group_key).agg(
        F.min(position).alias("earliest"), F.count("*").alias("n")
    )
    duplicate_groups = scratch.table(groups.filter("n > 1").drop("n"))
    return df.join(broadcast_if_small(duplicate_groups), group_key)


def _compute_paragraph_bands(
    texts: DataFrame, settings: SubstringSettings
) -> DataFrame:
    n_bands, n_rows = settings.banding()

    def compute_bands(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(hash_words(batch["text"]).sizes >= settings.min_words)
        shingles = hash_shingles(hash_words(batch["text"]), settings.shingle_words)
        bands = (
            compute_minhashes(shingles, n_bands * n_rows)
            .reshape(-1, n_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_bands
        return {
            "place": batch["place"],
            "id": shingles.sums().view(np.int64),
            "size": shingles.sizes,
            "bands": pa.ListArray.from_arrays(offsets, bands),
        }

    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    long_lines = lines.filter(F.octet_length("text") >= 2 * settings.min_words - 1)
    paragraphs = long_lines.select(F.struct("key", "line").alias("place"), "text")
    schema = f"place struct<{KEY_FIELD}, line int>, id bigint, size bigint, bands array<bigint>"
    return map_text_chunks(paragraphs, compute_bands, schema)


def _get_paragraph_contents(
    paragraphs: DataFrame, texts: DataFrame, scratch: Scratch
) -> DataFrame:
    paragraph_refs = F.collect_list(F.struct("id", "size", "place.line")).alias(
        "wanted"
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("text", lines[ref["line"]])
        )

    refs_by_doc = scratch.table(paragraphs.groupBy("place.key").agg(paragraph_refs))
    source_docs = texts.join(broadcast_if_small(refs_by_doc), "key")
    contents = source_docs.select(F.inline(let(F.split("text", "\n"), attach_text)))
    return contents.dropDuplicates(["id"]).withColumn("copies", F.lit(1).cast("bigint"))


def _cluster_paragraphs(
    members: DataFrame,
    contents: DataFrame,
    scratch: Scratch,
    settings: SubstringSettings,
) -> DataFrame:
    """Find connected components of similar paragraphs without comparing all pairs in each bucket.

    The result matches an all-pairs comparison. A few probes merge most of a large bucket into one
    component. Pairs within that component cannot change the result, so the second pass compares
    only the members outside it with the whole bucket.
    """

    def find_edges(candidates: DataFrame) -> DataFrame:
        return compare_in_tiles(
            candidates, contents, scratch, settings.shingle_words, settings.threshold
        ).drop("n_links")

    large_buckets = scratch.table(
        members.groupBy("bucket").count().filter(F.col("count") > CROWDED_BUCKET)
    )
    is_probe = (F.col("id") / 2.0**64 + 0.5) * F.col("count") < PROBES_PER_BUCKET
    sampled = skew_safe_join(
        members, large_buckets, ["bucket"], spread_by=["id"], how="left"
    )
    sampled = scratch.table(sampled.select("bucket", "id", is_probe.alias("probe")))
    roots = connected_components(find_edges(sampled), scratch)
    if large_buckets.isEmpty():
        return roots

    large_bucket_members = sampled.filter("probe IS NOT NULL").join(roots, "id", "left")
    large_bucket_members = large_bucket_members.select(
        "bucket", "id", F.coalesce("root", "id").alias("root")
    )
    components = (
        large_bucket_members.groupBy("bucket", "root").count().groupBy("bucket")
    )
    largest_component = F.max_by("root", F.struct("count", "root")).alias("main")
    split_buckets = scratch.table(
        components.agg(largest_component, F.count("*").alias("n_parts")).filter(
            "n_parts > 1"
        )
    )
    if split_buckets.isEmpty():
        return roots
    second_pass = large_bucket_members.join(split_buckets, "bucket").selectExpr(
        "bucket", "id", "root != main AS probe"
    )
    return connected_components(
        roots.unionByName(find_edges(scratch.table(second_pass))), scratch
    )


def _find_duplicate_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Return, per ``key``, the ``runs`` (``first``, ``count``) of previously seen sliding windows."""
    with Scratch(texts.sparkSession, "passage-dedup") as scratch:
        sketches = scratch.table(_compute_sliding_bands(texts, window_size))
        matching_docs = _add_first_occurrence(
            sketches.drop("runs"), "fingerprint", F.col("key"), scratch
        )
        duplicate_docs = scratch.table(matching_docs.filter("key > earliest"))

        runs = filter_by_membership(
            sketches, duplicate_docs, "key", "left_anti"
        ).select("key", F.inline("runs"))
        # A run longer than the window size contains a repeat within itself.
        has_collision = (F.count("*") > 1) | (F.max("count") > window_size)
        bands = scratch.table(
            runs.groupBy("band").agg(has_collision.alias("hit")).filter("hit")
        )
        candidates = filter_by_membership(runs, bands, "band").groupBy("key")
        candidates = candidates.agg(
            F.collect_set(F.struct("first", "count")).alias("runs")
        )
        candidates = broadcast_if_small(scratch.table(candidates))
        scratch.discard(sketches)

        window_hashes = scratch.table(
            _hash_runs(texts.join(candidates, "key"), window_size)
        )
        window_end = F.struct("key", (F.col("first") + window_size).alias("first"))
        duplicate_windows = _add_first_occurrence(
            window_hashes, "hash", window_end, scratch
        ).filter("struct(key, first) >= earliest")
        starts = duplicate_windows.groupBy("key").agg(
            F.sort_array(F.collect_set("first")).alias("firsts")
        )
        full_doc_run = F.array(F.struct(F.lit(0).alias("first"), "count"))
        duplicate_runs = starts.select(
            "key", _group_consecutive_runs(F.col("firsts")).alias("runs")
        )
        return checkpoint(
            scratch.table(duplicate_runs).union(
                duplicate_docs.select("key", full_doc_run).distinct()
            )
        )


def _group_consecutive_runs(positions: Column) -> Column:
    """Group sorted positions into (``first``, ``count``) runs of consecutive values."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda x, i: ~F.get(positions, i + step).eqNullSafe(x + step)
        )

    def build_run(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first"), (last - first + 1).alias("count"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), build_run)


def _compute_sliding_bands(texts: DataFrame, window_size: int) -> DataFrame:
    """Compute the MinHash of each sliding window, using shingles of half the window size.

    Adjacent windows usually share a MinHash, so each run of equal values is stored once (winnowing;
    Schleimer et al., 2003). Identical windows have the same value, so no duplicate is missed.
    """
    shingle_words = (window_size + 1) // 2

    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        words = hash_words(batch["text"])
        shingles = hash_windows(words, shingle_words)
        rolling_min, n_covered = shingles.values, 1
        while (step := min(n_covered, window_size - shingle_words + 1 - n_covered)) > 0:
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            n_covered = n_covered + step
        window_counts = np.maximum(words.sizes - window_size + 1, 0)
        text_indices, window_starts = enumerate_lists(window_counts)
        bands = rolling_min[shingles.bounds[text_indices] + window_starts].view(
            np.int64
        )
        run_starts = np.flatnonzero((window_starts == 0) | (bands != np.roll(bands, 1)))
        runs = build_struct_lists(
            text_indices[run_starts],
            len(batch),
            band=bands[run_starts],
            first=window_starts[run_starts].astype(np.int32),
            count=np.diff(run_starts, append=len(bands)).astype(np.int32),
        )
        position_weighted = shingles.values * (
            2 * enumerate_lists(shingles.sizes)[1] + 1
        ).astype(np.uint64)
        return {
            "key": batch["key"],
            "fingerprint": RaggedArray(position_weighted, shingles.bounds)
            .sums()
            .view(np.int64),
            "count": window_counts.astype(np.int32),
            "runs": runs,
        }

    schema = "fingerprint bigint, count int, runs array<struct<band bigint, first int, count int>>"
    return map_text_chunks(texts, compute_sketches, f"{KEY_FIELD}, {schema}").filter(
        "count > 0"
    )


def _hash_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Expand ``runs`` into one row per sliding window, with a hash of all the window's words."""

    def expand_runs(batch: pa.RecordBatch) -> Columns:
        window_hashes = hash_windows(hash_words(batch["text"]), window_size)
        runs = batch["runs"].flatten()
        runs_per_text = batch["runs"].value_lengths().to_numpy()
        run_indices, offsets = enumerate_lists(runs.field("count").to_numpy())
        text_indices = enumerate_lists(runs_per_text)[0][run_indices]
        window_starts = runs.field("first").to_numpy()[run_indices] + offsets
        return {
            "key": batch["key"].take(text_indices),
            "first": window_starts.astype(np.int32),
            "hash": window_hashes.values[
                window_hashes.bounds[text_indices] + window_starts
            ].view(np.int64),
        }

    return map_text_chunks(texts, expand_runs, f"{KEY_FIELD}, first int, hash bigint")


def _make_span_remover(window_size: int):
    @F.udf("text string, spans array<struct<start int, end int>>", useArrow=True)
    def remove_spans(text: str | None, lines: list[int] | None, runs: list | None):
        if text is None:
            return None
        line_offsets = [
            0,
            *(match.end() for match in re.finditer("\n", text)),
            len(text),
        ]
        word_spans = (
            [match.span() for match in re.finditer(WORD_PATTERN, text)] if runs else []
        )
        duplicate_spans = [
            (line_offsets[line], line_offsets[line + 1]) for line in lines or ()
        ]
        duplicate_spans += [
            (word_spans[first][0], word_spans[first + n + window_size - 2][1])
            for first, n in runs or ()
        ]
        merged_spans = []
        for start, end in sorted(duplicate_spans):
            if merged_spans and start <= merged_spans[-1][1]:
                merged_spans[-1] = (merged_spans[-1][0], max(end, merged_spans[-1][1]))
            else:
                merged_spans.append((start, end))
        bounds = [0, *itertools.chain.from_iterable(merged_spans), len(text)]
        return (
            "".join(text[start:end] for start, end in itertools.batched(bounds, 2)),
            merged_spans,
        )

    return remove_spans
