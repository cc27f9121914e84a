"""Synthetic text generators and pure-Python reference implementations for operator tests."""

import itertools
import random
import re
import string

import pyarrow as pa

from tests.support.tables import collect_rows

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words, vocabulary=5000):
    """Generate random words without digits. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeiostnrlé")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = generate_text(f"{seed}-{index}", 1, 10**6)
    return " ".join(tokens)


def create_documents_df(spark, texts, id_column="doc_id", **extra_columns):
    """Create a DataFrame from ``texts`` with sequential IDs starting at 0."""
    columns = {id_column: pa.array(range(len(texts)), pa.int64())}
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(
        pa.table({**columns, "text": pa.array(texts, pa.string())})
    )


def collect_sorted_by_doc_id(df):
    return sorted(collect_rows(df), key=lambda row: row.doc_id)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def shingle_set(text, width=5):
    tokens = words(text)
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def find_similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
