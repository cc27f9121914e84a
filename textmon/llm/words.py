"""Vectorised word hashing, shingling and MinHash for batches of texts.

A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
Words and shingles are represented by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from textmon.llm.batches import encode_utf8

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Lower-cases A-Z and maps every non-word byte to zero.
_CASE_FOLD_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list per text. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def sums(self) -> np.ndarray:
        """Sum each list. Sums of hashes wrap on overflow and serve as list fingerprints."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return sums


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def enumerate_lists(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each element's list index and position within that list."""
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        list_indices,
        np.arange(len(list_indices)) - sizes_to_offsets(sizes)[list_indices],
    )


def build_struct_lists(
    list_indices: np.ndarray, n_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records into ``n_lists`` Arrow lists by list index, preserving order within each."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = sizes_to_offsets(np.bincount(list_indices, minlength=n_lists)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, records.take(np.argsort(list_indices, kind="stable"))
    )


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in non-empty ``sorted_keys``; return a match mask and matched positions."""
    positions = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    is_match = sorted_keys[positions] == values
    return is_match, positions[is_match]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    encoded = encode_utf8(texts)
    case_folded = b" ".join([b"", *encoded, b" " * 8]).translate(_CASE_FOLD_TABLE)
    in_word = np.frombuffer(case_folded, np.uint8) != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte chunks; most fit in the first chunk.
    uint64_view = np.ndarray(len(case_folded) - 7, "<u8", case_folded, strides=(1,))
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    long_word_indices, chunk_indices = enumerate_lists((lengths[long_words] - 1) // 8)
    word_indices = long_words[long_word_indices]
    offsets = 8 * (chunk_indices + 1)
    tail_chunks = (
        uint64_view[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        splitmix64(splitmix64(tail_chunks) + offsets.astype(np.uint64)),
    )
    return RaggedArray(
        hashes,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in encoded])),
    )


def hash_windows(words: RaggedArray, window_size: int) -> RaggedArray:
    """Hash each sliding window of ``window_size`` words, in order. Shorter texts have no windows."""
    hashes = np.zeros(max(len(words.values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= _GOLDEN_GAMMA
        hashes += words.values[offset : offset + len(hashes)]
    sizes = np.maximum(words.sizes - window_size + 1, 0)
    text_indices, positions = enumerate_lists(sizes)
    return RaggedArray(
        splitmix64(hashes[words.bounds[text_indices] + positions]),
        sizes_to_offsets(sizes),
    )


def hash_shingles(words: RaggedArray, shingle_words: int) -> RaggedArray:
    """Like ``hash_windows``, but pad short texts with at least one word to a single shingle."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(shingle_words - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    return hash_windows(
        RaggedArray(padded, sizes_to_offsets(words.sizes + pad_sizes)), shingle_words
    )


def compute_minhashes(sets: RaggedArray, n_hashes: int) -> np.ndarray:
    """Return a MinHash signature of ``n_hashes`` values for each non-empty set."""
    starts = sets.bounds[:-1][sets.sizes > 0]
    minhashes = np.empty((n_hashes, len(starts)), np.uint64)
    permuted = np.empty_like(sets.values)
    for row, multiplier in zip(
        minhashes,
        splitmix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | 1,
    ):
        np.minimum.reduceat(
            np.multiply(sets.values, multiplier, out=permuted), starts, out=row
        )
    return splitmix64(np.ascontiguousarray(minhashes.T))
