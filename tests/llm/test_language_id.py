import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support.tables import read_table_rows
from textmon.llm import queries
from textmon.llm.language_id import PpmSettings, fit_language_model


def reference_ppm_code_length(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for context_length in range(min(pos, order) + 1):
                counts_by_context[data[pos - context_length : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for context_length in range(min(pos, order), -1, -1):
            if counts := counts_by_context[data[pos - context_length : pos]]:
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(257 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference(spark, order):
    texts_by_lang = {
        "aa": [generate_text(1, 60), "abracadabra", "é"],
        "bb": ["zwölf Äpfel", "abba " * 9],
    }
    rows = [(lang, text) for lang, texts in texts_by_lang.items() for text in texts]
    rows += [(None, "teaches nothing"), ("cc", None), ("dd", "")]
    training_df = create_documents_df(
        spark, [text for _, text in rows], lang=[lang for lang, _ in rows]
    )
    model = fit_language_model(training_df, PpmSettings(order))
    for row in collect_sorted_by_doc_id(
        model.predict(
            create_documents_df(
                spark, [generate_text(2, 9), "a", "abba Äpfel", "日本 ab"]
            )
        )
    ):
        bits_by_lang = {
            lang: reference_ppm_code_length(texts, row.text, order)
            for lang, texts in texts_by_lang.items()
        }
        min_bits = min(bits_by_lang.values())
        assert bits_by_lang[row.lang_pred] == min_bits
        assert row.bits_per_byte * len(row.text.encode()) == pytest.approx(min_bits)
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - bits) for bits in bits_by_lang.values())
        )


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row.doc_id: row.lang for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_sorted_by_doc_id(queries.language_id(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_handles_ties_and_empty_training_set(spark):
    docs_df = create_documents_df(spark, ["same", "same"], lang=["y", "x"])
    tied_model = fit_language_model(docs_df)
    untrained_model = fit_language_model(docs_df.limit(0))
    assert {
        (row.lang_pred, row.score)
        for row in collect_sorted_by_doc_id(tied_model.predict(docs_df))
    } == {("x", 0.5)}
    assert {
        (row.lang_pred, row.score)
        for row in collect_sorted_by_doc_id(untrained_model.predict(docs_df))
    } == {("und", 0)}
