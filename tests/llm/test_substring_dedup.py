import random
import re

from tests.llm.support import (
    apply_random_edits,
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
    sliding_windows,
    shingle_set,
    find_similar_pairs,
    find_component_roots,
    words,
)
from textmon.llm.substring_dedup import SubstringSettings, deduplicate_substrings


def brute_force_removed_positions(texts, window_size=50):
    """Return the set of character positions that deduplication should remove from each text."""
    removed, first_seen, paragraphs = [set() for _ in texts], {}, []
    for doc_id, text in enumerate(texts):
        spans = [
            match.span() for match in re.finditer(r"[A-Za-z0-9\x80-\U0010ffff]+", text)
        ]
        for start, ngram in enumerate(sliding_windows(words(text), window_size)):
            if (doc_id, start) >= first_seen.setdefault(
                ngram, (doc_id, start + window_size)
            ):
                removed[doc_id].update(
                    range(spans[start][0], spans[start + window_size - 1][1])
                )
        lines = re.finditer(r"[^\n]*\n?", text)
        paragraphs += [
            (doc_id, line) for line in lines if len(words(line[0])) >= window_size
        ]
    pairs = find_similar_pairs([shingle_set(line[0]) for _, line in paragraphs], 0.8)
    for paragraph_id, root in find_component_roots(
        range(len(paragraphs)), pairs
    ).items():
        if paragraph_id != root:
            removed[paragraphs[paragraph_id][0]].update(
                range(*paragraphs[paragraph_id][1].span())
            )
    return removed


def assert_matches_brute_force(spark, texts):
    rows = collect_sorted_by_doc_id(
        deduplicate_substrings(create_documents_df(spark, texts))
    )
    for text, row, removed in zip(
        texts, rows, brute_force_removed_positions(texts), strict=True
    ):
        assert {
            pos for span in row.removed_spans for pos in range(*span.values())
        } == removed
        assert row.text == "".join(
            char for pos, char in enumerate(text) if pos not in removed
        )
        assert (row.n_removed_chars, row.has_repeats) == (len(removed), bool(removed))
    return rows


def test_removes_duplicate_passages_at_any_offset(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    paragraph = generate_text(3, 95).split(" ")
    texts = [
        f"{generate_text(10, 30)} {passage} {generate_text(11, 30)}\n{short_passage}\n{' '.join(paragraph)}",
        f"😀 {generate_text(12, 200)} {passage} {generate_text(13, 200)}",
        f"{generate_text(14, 5)}\n{passage.replace(' ', ',\n', 30)}",
        f"{generate_text(15, 60)}\n{short_passage}",
        f"intro\n{' '.join([*paragraph[:47], 'changed', *paragraph[48:]])}\noutro",
        f"{generate_text(16, 70)} {generate_text(17, 9)} {generate_text(16, 70)}",
        "ha " * 99,
        "ho " * 130,
    ]
    rows = assert_matches_brute_force(spark, [*texts, texts[3]])
    assert [row.doc_id for row in rows if not row.has_repeats] == [0, 3, 6]
    assert rows[4].text == "intro\noutro"


def test_skewed_bucket_matches_all_pairs_clustering(spark, tiny_blocks, monkeypatch):
    monkeypatch.setattr("textmon.llm.substring_dedup.PROBES_PER_BUCKET", 3)
    monkeypatch.setattr("textmon.llm.substring_dedup.CROWDED_BUCKET", 3)
    rng = random.Random(0)
    variants = [
        apply_random_edits(generate_text(1, 120), seed, rng.randint(1, 4))
        for seed in range(80)
    ]
    variants += [apply_random_edits(variant, 99, 1) for variant in variants[::4]]
    assert_matches_brute_force(
        spark, [f"{generate_text(n, 8)}\n{text}" for n, text in enumerate(variants)]
    )


def test_selects_strictest_banding_that_meets_target_recall():
    assert SubstringSettings().banding() == (14, 4)
    assert SubstringSettings(recall=0.99).banding() == (12, 5)


def test_lsh_alone_detects_paragraphs_at_similarity_threshold(spark):
    """Every 46th word differs, so no 50-gram repeats and the Jaccard similarity is 0.8004."""
    originals = [generate_text(seed, 455, 10**6).split(" ") for seed in range(300)]
    variants = [
        [f"x{w}" if n % 46 == 20 else w for n, w in enumerate(doc_words)]
        for doc_words in originals
    ]
    texts = [" ".join(doc_words) for doc_words in (*originals, *variants)]
    original_shingles = shingle_set(texts[0])
    variant_shingles = shingle_set(texts[300])
    assert (
        0.8
        <= len(original_shingles & variant_shingles)
        / len(original_shingles | variant_shingles)
        < 0.801
    )
    has_repeats = [
        row.has_repeats
        for row in collect_sorted_by_doc_id(
            deduplicate_substrings(create_documents_df(spark, texts))
        )
    ]
    assert not any(has_repeats[:300]) and sum(has_repeats[300:]) >= 0.98 * 300
