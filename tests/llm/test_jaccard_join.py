import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    apply_random_edits,
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
    shingle_set,
    find_similar_pairs,
    find_component_roots,
)
from textmon.llm.jaccard_join import (
    JoinSettings,
    collision_probability,
    similarity_classes,
)


def brute_force_jaccard_join(texts, threshold=0.8):
    pairs = find_similar_pairs([shingle_set(text) for text in texts], threshold)
    roots = find_component_roots(range(len(texts)), pairs)
    link_counts = Counter(doc_id for pair in pairs for doc_id in pair)
    class_sizes = Counter(roots.values())
    return [
        (root, class_sizes[root], link_counts[doc_id], root == doc_id)
        for doc_id, root in roots.items()
    ]


def collect_results(result_df):
    return [
        (row.class_id, row.class_size, row.n_links, row.is_first)
        for row in collect_sorted_by_doc_id(result_df)
    ]


def generate_mixed_corpus():
    """Generate texts with a mix of similarity patterns.

    Includes exact duplicates, a chain of edits, a large near-duplicate group, and texts that
    share only one passage.
    """
    rng = random.Random(0)
    chain = [generate_text(1, 150)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts = [
        *chain,
        *[generate_text(2, 60)] * 20,
        generate_text(2, 60).upper(),
        "two words",
        "Two, words!",
        "two",
    ]
    texts += [
        apply_random_edits(generate_text(3, 200), seed, rng.randint(0, 5))
        for seed in range(100, 190)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, 40)}" for seed in range(200, 260)
    ]
    rng.shuffle(texts)
    return texts


def test_classes_and_links_match_brute_force(spark):
    texts = generate_mixed_corpus()
    assert collect_results(
        similarity_classes(create_documents_df(spark, texts))
    ) == brute_force_jaccard_join(texts)


def test_splitting_or_tiling_large_buckets_preserves_links(spark, tiny_blocks):
    texts = generate_mixed_corpus()
    result_df = similarity_classes(
        create_documents_df(spark, texts), JoinSettings(max_bucket=16, recall=0.99999)
    )
    assert collect_results(result_df) == brute_force_jaccard_join(texts)


def test_recall_for_pairs_exactly_at_threshold(spark):
    # Sharing 40 of 50 shingles meets the threshold exactly; 39 of 50 falls just below it.
    texts = [
        generate_text(seed, n_words)
        for seed in range(1500)
        for n_words in (54, 44 - seed // 1000)
    ]
    link_counts = [
        row.n_links
        for row in collect_sorted_by_doc_id(
            similarity_classes(create_documents_df(spark, texts))
        )
    ]
    assert np.mean(link_counts[:2000]) >= 0.995 and not any(link_counts[2000:])


def test_collision_probability_decays_slowly_at_threshold_and_quickly_below():
    similarities = np.array([0.8, 0.4])
    assert collision_probability(similarities, 0.8, 1) == pytest.approx([0.84, 0.46])
    at_threshold, below_threshold = collision_probability(similarities, 0.8, 10)
    assert at_threshold > 0.3 and below_threshold < 0.001
