import os
import random
from collections import defaultdict

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support.tables import collect_rows
from textmon.llm import queries
from textmon.llm.packing import (
    PackingSettings,
    pack_best_fit,
    pack_sequences,
    plan_sequences,
)

SMALL_PACKING_SETTINGS = PackingSettings(
    (32, 64, 128), overhead=2, attention_parity=1024, pieces_per_shard=60
)


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder that applies the same vocabulary with Hugging Face tokenizers."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: (
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 50256]
        if text
        else []
    )


def test_chunked_token_count_matches_full_text_encoding(spark, tokenizer, encode):
    fragments = [
        "a",
        "the",
        "é",
        "😀",
        "'s",
        "12",
        " ",
        " ",
        "  ",
        "\n",
        "\xa0",
        "　",
        "!",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)]
    docs_df = create_documents_df(spark, [*texts, None, "<|endoftext|>"])
    for row in collect_sorted_by_doc_id(
        docs_df.withColumn("n", tokenizer.count("text"))
    ):
        assert row.n == len(encode(row.text))


def test_best_fit_selects_cheapest_capacity_and_shrinks_to_fit():
    packing_settings = PackingSettings((10, 20), overhead=0, attention_parity=1000)
    assert pack_best_fit([6, 6, 6], packing_settings) == [
        (0, 0, 20),
        (0, 6, 20),
        (0, 12, 20),
    ]
    assert pack_best_fit([9, 9], packing_settings) == [(0, 0, 10), (1, 0, 10)]
    assert pack_best_fit([17, 15, 3], packing_settings) == [
        (0, 0, 20),
        (1, 0, 20),
        (0, 17, 20),
    ]
    # The 8-token piece opens a sequence with room for both 6-token pieces, but they fit more tightly elsewhere.
    assert pack_best_fit([14, 14, 8, 6, 6], packing_settings)[2] == (2, 0, 10)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 128), max_size=80))
def test_pieces_are_contiguous_and_use_smallest_sufficient_capacity(lengths):
    lengths.sort(reverse=True)
    placements = pack_best_fit(lengths, SMALL_PACKING_SETTINGS)
    loads = defaultdict(int)
    for length, (sequence_id, offset, _) in zip(lengths, placements, strict=True):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert all(
        capacity == SMALL_PACKING_SETTINGS.holding(loads[sequence_id])[0]
        for sequence_id, _, capacity in placements
    )


def brute_force_best_fit(lengths, packing_settings):
    """Pack each piece by scanning all open sequences and trying every capacity for a new sequence."""
    open_capacities, loads, placements = [], [], []
    for piece_index, length in enumerate(lengths):

        def cost_per_token(capacity):
            load = 0
            for piece_length in lengths[piece_index:]:
                load += piece_length if load + piece_length <= capacity else 0
            return packing_settings.cost(capacity) / load

        if not any(load + length <= size for size, load in zip(open_capacities, loads)):
            open_capacities.append(
                min(
                    (c for c in packing_settings.capacities if c >= length),
                    key=cost_per_token,
                )
            )
            loads.append(0)
        free_space = [
            (size - load, n)
            for n, (size, load) in enumerate(zip(open_capacities, loads))
        ]
        _, sequence_id = min(
            candidate for candidate in free_space if candidate[0] >= length
        )
        placements.append((sequence_id, loads[sequence_id]))
        loads[sequence_id] += length
    return [
        (n, offset, min(c for c in packing_settings.capacities if c >= loads[n]))
        for n, offset in placements
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 128), max_size=80))
def test_best_fit_matches_brute_force(lengths):
    lengths.sort(reverse=True)
    assert pack_best_fit(lengths, SMALL_PACKING_SETTINGS) == brute_force_best_fit(
        lengths, SMALL_PACKING_SETTINGS
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, encode):
    texts = [
        *(generate_text(seed, seed % 40) for seed in range(150)),
        None,
        generate_text(0, 3000),
        "tie",
        "tie",
    ]
    docs_df = create_documents_df(spark, texts).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(5))
    )
    docs_df = docs_df.union(docs_df.filter("doc_id = 7")).withColumns(
        {"piece": F.lit(1), "key": F.lit("x")}
    )
    sequences = {
        row.sequence_id: row
        for row in collect_rows(
            pack_sequences(docs_df, tokenizer, SMALL_PACKING_SETTINGS)
        )
    }
    plan = collect_rows(
        plan_sequences(docs_df.repartition(3), tokenizer, SMALL_PACKING_SETTINGS)
    )

    reconstructed = defaultdict(list)
    for piece in sorted(plan, key=lambda row: row.piece):
        assert piece.token_start == len(reconstructed[piece.doc_id])
        if piece.n_tokens:
            input_ids = sequences[piece.sequence_id].input_ids
            assert len(input_ids) == piece.capacity
            reconstructed[piece.doc_id] += input_ids[piece.sequence_offset :][
                : piece.n_tokens
            ]
    assert reconstructed == {
        None if n == 5 else n: encode(text) for n, text in enumerate(texts)
    }
    assert sum(sum(row.lengths) for row in sequences.values()) == sum(
        p.n_tokens for p in plan
    )
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 2
    assert collect_rows(pack_sequences(docs_df.limit(0), tokenizer)) == []


def test_job_achieves_high_packing_efficiency(spark, sample_dir):
    plan = collect_rows(queries.sequence_packing(spark, sample_dir))
    capacities = {row.sequence_id: row.capacity for row in plan}
    assert sum(row.n_tokens for row in plan) / sum(capacities.values()) > 0.99
    assert len(set(capacities.values())) == 4
