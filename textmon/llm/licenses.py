"""Licence detection using a positional inverted index of rare words.

Licence template words are weighted by their inverse document frequency (IDF) in the corpus. Only
the rarest words of each template are indexed, with their positions: just enough that every match
must contain at least one. When a document contains such a word, its posting gives a candidate start
offset for the template. The remaining template words are then compared with the document at their
relative positions, and the key phrases are verified. Document text is never shuffled.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmon.llm.batches import Columns, map_text_chunks, make_text_udf
from textmon.llm.license_templates import TEMPLATES, LicenseTemplate
from textmon.llm.words import RaggedArray, find_sorted, hash_words

# The index is sent to every task, so its size is capped. The limit fits hundreds of full licences.
MAX_TEMPLATE_WORDS = 2_000_000

_MAX_CELLS_PER_CHUNK = 1 << 18
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class LicenseSettings:
    """Licence templates and matching tolerances.

    A match must cover ``min_coverage`` of the template's weight, with each word at most ``slack``
    positions from its expected offset. Templates without key phrases must match exactly.
    """

    templates: tuple[LicenseTemplate, ...] = TEMPLATES
    min_coverage: float = 0.7
    slack: int = 3


@dataclass(frozen=True)
class _IndexedTemplate:
    """Index entry for one template. ``anchors`` are the positions of its indexed words."""

    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    phrases: list[np.ndarray]
    min_coverage: float
    slack: int


def scan_licenses(
    docs: DataFrame, settings: LicenseSettings = LicenseSettings()
) -> DataFrame:
    """Add ``n_words``, ``license_matches`` and ``licenses`` (the sorted, distinct match labels).

    Each match has a ``start`` (zero-based word offset), a ``template`` index, a ``label`` and a
    ``score``, the fraction of the template's weight that matched. All matches are returned, even
    overlapping ones, sorted by start and then template. Null or empty text has no words and no
    matches. Duplicate rows each count towards the IDF.
    """
    index = _build_index(docs, settings)
    anchor_hashes = np.unique(
        np.concatenate([entry.words[entry.anchors] for entry in index])
    )
    templates_by_word = defaultdict(set)
    for template_id, entry in enumerate(index):
        for word in entry.words[entry.anchors].tolist():
            templates_by_word[word].add(template_id)
    labels = [template.label for template in settings.templates]

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        hits = np.flatnonzero(find_sorted(anchor_hashes, words.values)[0])
        hits = hits[np.argsort(words.values[hits], kind="stable")]
        hit_words, group_starts = np.unique(words.values[hits], return_index=True)
        postings = dict(zip(hit_words.tolist(), np.split(hits, group_starts[1:])))
        matches_by_doc = [[] for _ in range(len(texts))]
        for template_id in set().union(*map(templates_by_word.get, postings)):
            for doc, start, score in _find_template_matches(
                index[template_id], words, postings
            ):
                matches_by_doc[doc].append(
                    (start, template_id, labels[template_id], score)
                )
        matches = pa.array(
            [sorted(row) for row in matches_by_doc], pa.list_(_MATCH_TYPE)
        )
        return pa.StructArray.from_arrays(
            [words.sizes, matches], ["n_words", "matches"]
        )

    match_ddl = "struct<start bigint, template int, label string, score double>"
    scanned = make_text_udf(scan_batch, f"n_words bigint, matches array<{match_ddl}>")(
        "text"
    )
    return docs.withColumns(
        {
            "n_words": scanned["n_words"],
            "license_matches": scanned["matches"],
            "licenses": F.sort_array(F.array_distinct(scanned["matches"]["label"])),
        }
    )


def _build_index(docs: DataFrame, settings: LicenseSettings) -> list[_IndexedTemplate]:
    template_words = _hash_texts([template.text for template in settings.templates])
    if not 0 < sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    vocabulary = np.unique(np.concatenate(template_words))
    idf = _inverse_document_frequencies(docs, vocabulary)

    index = []
    for template, words in zip(settings.templates, template_words):
        weights = idf[np.searchsorted(vocabulary, words)]
        weights = weights / weights.sum()
        min_coverage = settings.min_coverage if template.key_phrases else 1.0
        slack = settings.slack if template.key_phrases else 0
        rarest_first = np.argsort(-weights, kind="stable")
        max_missing = np.searchsorted(
            np.cumsum(weights[rarest_first]), 1 - min_coverage + 1e-9
        )
        phrases = _hash_texts(template.key_phrases) or [words]
        anchors = rarest_first[: max_missing + 1]
        index.append(
            _IndexedTemplate(words, weights, anchors, phrases, min_coverage, slack)
        )
    return index


def _hash_texts(texts: Sequence[str]) -> list[np.ndarray]:
    words = hash_words(pa.array(texts, pa.string()))
    if not words.sizes.all():
        raise ValueError("every template and key phrase needs a word")
    return [words[i] for i in range(len(words))]


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> Columns:
        words = hash_words(batch["text"])
        in_vocab, word_ids = find_sorted(vocabulary, words.values)
        doc_words = np.unique(
            words.owners(np.flatnonzero(in_vocab)) * len(vocabulary) + word_ids
        )
        unique_ids, doc_freqs = np.unique(
            doc_words % len(vocabulary), return_counts=True
        )
        # A sentinel word ID, one past the end of the vocabulary, holds the document count.
        return {
            "word": np.r_[unique_ids, len(vocabulary)],
            "n": np.r_[doc_freqs, len(batch)],
        }

    partial_counts = map_text_chunks(
        docs.select(F.col("text").alias("text")),
        count_doc_freqs,
        "word bigint, n bigint",
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def _find_template_matches(
    entry: _IndexedTemplate, words: RaggedArray, postings: Mapping[int, np.ndarray]
) -> list[tuple[int, int, float]]:
    """Return (document index, start, score) for each match, given the anchor word positions."""
    empty = np.empty(0, np.int64)
    positions = [
        postings.get(word, empty) for word in entry.words[entry.anchors].tolist()
    ]
    offsets = np.repeat(entry.anchors, [len(hits) for hits in positions])
    positions = np.concatenate(positions)
    alignments = np.unique(
        np.stack([words.owners(positions), positions - offsets]), axis=1
    )

    # Anchors on either side of an edit imply different starts for the same match. Deduplicate by
    # the position of the first key phrase, keeping the alignment with the highest coverage.
    best_matches = {}
    window_offsets = np.arange(-entry.slack, len(entry.words) + entry.slack)
    chunk_size = max(_MAX_CELLS_PER_CHUNK // len(window_offsets), 1)
    for chunk_start in range(0, alignments.shape[1], chunk_size):
        rows, starts = alignments[:, chunk_start : chunk_start + chunk_size]
        indices = starts[:, None] + window_offsets
        in_bounds = (indices >= words.bounds[rows, None]) & (
            indices < words.bounds[rows + 1, None]
        )
        windows = words.values.take(indices, mode="clip") * in_bounds
        word_matches = (
            sliding_window_view(windows, len(entry.words), axis=1) == entry.words
        )
        scores = np.round(word_matches.any(axis=1) @ entry.weights, 9)
        phrase_matches = [
            (sliding_window_view(windows, len(phrase), axis=1) == phrase).all(axis=2)
            for phrase in entry.phrases
        ]
        has_all_phrases = np.all([mask.any(axis=1) for mask in phrase_matches], axis=0)
        for i in np.flatnonzero(has_all_phrases & (scores >= entry.min_coverage)):
            key = starts[i] + phrase_matches[0][i].argmax()
            if key not in best_matches or scores[i] > best_matches[key][2]:
                best_matches[key] = (
                    rows[i],
                    max(starts[i] - words.bounds[rows[i]], 0),
                    scores[i],
                )
    return list(best_matches.values())
