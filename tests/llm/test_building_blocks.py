import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    apply_random_edits,
    generate_text,
    shingle_set,
    find_component_roots,
    words,
)
from textmon.llm.batches import map_groups, split_into_chunks
from textmon.llm.components import connected_components
from textmon.llm.scratch import Scratch
from textmon.llm.tiles import jaccard_matrix
from textmon.llm.words import hash_words, compute_minhashes, hash_shingles
from textmon.sources.workspace import get_shared_folder

texts = st.lists(
    st.none() | st.text("aAbé😀1 _\n\0", max_size=40) | st.text("ab", max_size=30)
)


@settings(deadline=None, database=None)
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    word_hashes = hash_words(pa.array(["cut off", *batch], pa.string())[1:])
    assert word_hashes.sizes.tolist() == [len(words(text)) for text in batch]
    pairs = set(
        zip([word for text in batch for word in words(text)], word_hashes.values)
    )
    assert len(pairs) == len(dict(pairs)) == len(set(word_hashes.values))


@settings(deadline=None, database=None)
@given(texts.map(lambda batch: [text for text in batch if words(text)]).filter(bool))
def test_jaccard_matrix_matches_shingle_set_similarity(batch):
    shingle_hashes = hash_shingles(hash_words(pa.array(batch)), 2)
    matrix = jaccard_matrix([np.unique(shingle_hashes[i]) for i in range(len(batch))])
    shingle_sets = [shingle_set(text, 2) for text in batch]
    for (a, b), similarity in np.ndenumerate(matrix):
        assert a == b or similarity == len(shingle_sets[a] & shingle_sets[b]) / len(
            shingle_sets[a] | shingle_sets[b]
        )


def test_minhash_estimate_is_unbiased_with_binomial_variance():
    z_scores = []
    for seed in range(200):
        pair = [
            generate_text(seed, 200),
            apply_random_edits(generate_text(seed, 200), seed, 5),
        ]
        first, second = map(shingle_set, pair)
        jaccard = len(first & second) / len(first | second)
        estimate = np.equal(
            *compute_minhashes(hash_shingles(hash_words(pa.array(pair)), 5), 128)
        ).mean()
        z_scores.append((estimate - jaccard) / (jaccard * (1 - jaccard) / 128) ** 0.5)
    assert abs(np.mean(z_scores)) < 0.25 and 0.8 < np.std(z_scores) < 1.2


def test_chunks_cover_batch_without_overlap():
    batch = pa.array(["a" * 6, None, "b" * 25, "", "c" * 9])
    assert split_into_chunks(batch, 10) == [slice(0, 2), slice(2, 4), slice(4, 5)]


def test_groups_are_not_split_across_arrow_batches(spark):
    df = spark.range(50_000).selectExpr("id % 7 AS g")
    sizes_df = map_groups(df, "g", lambda _, bounds: {"n": np.diff(bounds)}, "n bigint")
    assert sorted(row.n for row in sizes_df.collect()) == [7142] + [7143] * 6


def test_connected_components_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr("textmon.llm.components.LINKS_PER_TASK", 40)
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 120)
    chain = list(zip(nodes[:40], nodes[1:41]))
    star = [(nodes[50], n) for n in nodes[51:100]]
    edges = [*chain, *star, *star, (nodes[110], nodes[111]), (nodes[115], nodes[115])]
    with Scratch(spark, "components") as scratch:
        edges_df = scratch.table(spark.createDataFrame(edges, "id long, root long"))
        roots = sorted(map(tuple, connected_components(edges_df, scratch).collect()))
    assert roots == sorted(
        (a, b) for a, b in find_component_roots(nodes, edges).items() if a != b
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    def list_scratch_tables():
        return sorted(
            path.name for path in Path(get_shared_folder(spark)).glob("own-job-*/*")
        )

    with Scratch(spark, "own-job") as scratch:
        first_df = scratch.table(spark.range(1))
        second_df = scratch.table(spark.range(2))
        scratch.discard(first_df, spark.range(3))
        assert list_scratch_tables() == ["1"] and second_df.count() == 2
    assert list_scratch_tables() == []
