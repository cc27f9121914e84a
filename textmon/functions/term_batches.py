"""Counting the terms in one Arrow batch of texts, inside a task.

``text.ngrams(text.word_tokens(...))`` finds the same terms with built-in functions, but allocates
several objects per term. These whole-array operations are about five times faster, and this is
where the text jobs spend most of their time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textmon.functions.text import MIN_WORD_LENGTH, WORD_CHARACTERS

# Counting takes some thirty times the memory of the texts, so they are taken this much at a time.
SLICE_BYTES = 1 << 20


class TermMatrix(NamedTuple):
    """A sparse matrix of texts by terms: one entry per text and term in it, in that order."""

    n_texts: int
    text_index: np.ndarray
    term_index: np.ndarray
    occurrences: np.ndarray

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Occurrences times idf, scaled to length 1 per text unless they are all 0."""
        products = self.occurrences * idf[self.term_index]
        lengths = np.sqrt(self.sums(products**2))
        return products / np.where(lengths == 0, 1, lengths)[self.text_index]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value per entry."""
        return np.bincount(self.text_index, values, self.n_texts).astype(np.float64)

    def lists(self, values: np.ndarray | pa.Array) -> pa.Array:
        """Per text, the list of one value per entry."""
        offsets = np.searchsorted(self.text_index, np.arange(self.n_texts + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """All texts in order, in slices of at most ``SLICE_BYTES`` plus one text. None is cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    numbers = (sizes.cumsum() - sizes) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(numbers)) + 1)]
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def count_known_terms(
    texts: pa.Array, terms: pa.Array, ngram_range: tuple[int, int]
) -> TermMatrix:
    """Count how often each of ``terms`` occurs in each text."""
    text_index, found = _extract_term_occurrences(texts, ngram_range)
    return _build_term_matrix(len(texts), text_index, pc.index_in(found, terms))


def count_all_terms(texts: pa.Array, ngram_range: tuple[int, int]) -> pa.RecordBatch:
    """Every ``term`` of the batch, with its ``doc_freq`` and ``corpus_freq`` there."""
    text_index, found = _extract_term_occurrences(texts, ngram_range)
    encoded = found.dictionary_encode()
    matrix = _build_term_matrix(len(texts), text_index, encoded.indices)
    return pa.record_batch(
        {
            "term": encoded.dictionary,
            "doc_freq": np.bincount(matrix.term_index),
            "corpus_freq": np.bincount(encoded.indices.to_numpy()),
        }
    )


def _extract_term_occurrences(
    texts: pa.Array, ngram_range: tuple[int, int]
) -> tuple[np.ndarray, pa.Array]:
    spaced = pc.replace_substring_regex(
        texts.fill_null(""), f"[^{WORD_CHARACTERS} ]+", " "
    )
    pieces = pc.split_pattern(spaced.cast(pa.string()), " ")
    is_word = pc.greater_equal(pc.utf8_length(pieces.flatten()), MIN_WORD_LENGTH)
    words = pieces.flatten().filter(is_word)
    word_texts = pc.list_parent_indices(pieces).filter(is_word).to_numpy()

    text_indexes, terms = [], []
    for length in range(ngram_range[0], ngram_range[1] + 1):
        n_runs = max(len(words) - length + 1, 0)
        shifted = [words[offset : offset + n_runs] for offset in range(length)]
        runs = pc.binary_join_element_wise(*shifted, " ") if length > 1 else words
        in_one_text = word_texts[:n_runs] == word_texts[length - 1 :]
        text_indexes.append(word_texts[:n_runs][in_one_text])
        terms.append(runs.filter(in_one_text))
    return np.concatenate(text_indexes), pa.concat_arrays(terms)


def _build_term_matrix(
    n_texts: int, text_index: np.ndarray, term_index: pa.Array
) -> TermMatrix:
    """Count equal pairs of text and term, leaving out null terms."""
    pairs = pc.add(pa.array(text_index << 32), term_index).drop_null().to_numpy()
    distinct, occurrences = np.unique(pairs, return_counts=True)
    return TermMatrix(n_texts, distinct >> 32, distinct.astype(np.int32), occurrences)
