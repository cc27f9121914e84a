"""Token counting and encoding with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from textmon.llm.batches import split_into_chunks, encode_utf8
from textmon.llm.words import RaggedArray, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 16 << 20


class Tokenizer:
    """A BPE tokenizer whose rank file is read on the driver and broadcast to the executors.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in TOKENIZER_DIR. The first id after the vocabulary
    is the end-of-document token. Null and empty texts produce no tokens, not even end-of-document.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a rank file, or a TOKENIZER_DIR with {DEFAULT_VOCABULARY}"
            )
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, rank_file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_document = max(ranks.values()) + 1
        self._ranks = spark.sparkContext.broadcast(ranks)

    def count(self, text: Column | str) -> Column:
        ranks = self._ranks

        @F.arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = None
            for texts in batches:
                encoding = encoding or _build_encoding(ranks.value)
                chunk_counts = [
                    _count_tokens(encoding, texts[chunk])
                    for chunk in split_into_chunks(texts, _CHUNK_BYTES)
                ]
                counts = np.concatenate(chunk_counts)
                yield pa.array(counts + (counts > 0))

        return count_tokens(text)

    def encode(self, text: Column | str) -> Column:
        ranks = self._ranks
        end_token = self.end_of_document

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _build_encoding(ranks.value).encode_ordinary
            for texts in batches:
                token_ids = [
                    np.int32([*encode(doc), end_token] if doc else [])
                    for doc in texts.to_pylist()
                ]
                yield pa.array(token_ids, pa.list_(pa.int32()))

        return encode_texts(text)


def _build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count_tokens(encoding: tiktoken.Encoding, texts: pa.Array) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct segment only once.

    Texts are split before any space adjacent to a visible ASCII character. No token crosses such a
    boundary, so the segment counts sum to the count for the whole text.
    """
    encoded = encode_utf8(texts)
    data = b"".join(encoded)
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    byte_values = np.frombuffer(data, np.uint8)
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (byte_values[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    segments = segments.dictionary_encode()
    distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
    counts = np.fromiter(
        map(len, map(encoding.encode_ordinary, distinct_segments)), np.int64
    )
    return RaggedArray(
        counts[segments.indices.to_numpy()], np.searchsorted(boundaries, text_offsets)
    ).sums()
