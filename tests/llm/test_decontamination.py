import hashlib
from collections import defaultdict

from tests.llm.support import (
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
    sliding_windows,
    words,
)
from tests.support.tables import read_table_rows
from textmon.llm import queries
from textmon.llm.decontamination import find_contamination


def brute_force_contamination(texts, items):
    """Yield the word count, matched word positions and matched item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(words(text), min(len(words(text)), 10) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    for text in texts:
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(tokens, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(tokens), hit_positions, matched_ids - {None}


def containment(text, item):
    width = min(len(words(item)), 5)
    item_shingles = sliding_windows(words(item), width)
    text_shingles = sliding_windows(words(text), width)
    windows = [
        set(text_shingles[start : start + len(item_shingles)])
        for start in range(len(text_shingles) + 1)
    ]
    score = max(len(window & set(item_shingles)) for window in windows) / len(
        set(item_shingles)
    )
    return score if score >= 0.8 else 0.0


def assert_matches_brute_force(spark, texts, items):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    rows = collect_sorted_by_doc_id(
        find_contamination(create_documents_df(spark, texts), benchmark_df)
    )
    for row, (n_words, hit_positions, matched_ids) in zip(
        rows, brute_force_contamination(texts, items), strict=True
    ):
        assert {
            pos for span in row.hit_spans for pos in range(*span.values())
        } == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            sorted(matched_ids),
        )
        scores = [containment(row.text, item) for _, item in items if words(item)]
        assert (row.contaminated, row.containment) == (
            bool(hit_positions),
            max(scores, default=0),
        )
    return rows


def test_job_matches_brute_force(spark, sample_dir):
    documents = sorted(read_table_rows(sample_dir, "documents"))
    expected = brute_force_contamination(
        [row.text for row in documents], read_table_rows(sample_dir, "benchmark")
    )
    rows = collect_sorted_by_doc_id(queries.decontamination(spark, sample_dir))
    for row, (n_words, hit_positions, matched_ids) in zip(rows, expected, strict=True):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        assert row[1:6] == (
            n_words,
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in rows)


def test_detects_ngram_overlap_short_items_and_edited_items(spark):
    long_item = generate_text(1, 60)
    short_item = generate_text(2, 10)
    items = [
        (10, long_item),
        (9, long_item),
        (9, long_item),
        (3, "Oh, no"),
        (4, short_item),
        (5, None),
        (6, "?"),
    ]
    items.append((None, "one two three four five six"))
    texts = [
        f"{generate_text(11, 20)} {long_item.replace(' ', ', ').replace('w', 'W')}",
        f"{generate_text(1, 10)} {generate_text(12, 20)}",
        f"{generate_text(13, 20)} {generate_text(1, 9)}",
        f"{generate_text(2, 9)} other",
        "oh no oh oh no",
        "one two three four five six",
    ]
    rows = assert_matches_brute_force(spark, texts, items)
    assert [row.n_hit for row in rows] == [60, 10, 0, 0, 4, 6]
    assert rows[3].containment == 5 / 6


def test_handles_periodic_texts_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr("textmon.llm.decontamination.MAX_SIEVE_CELLS", 1)
    items = [
        (seed, generate_text(seed, 4 + 2 * seed, vocabulary=2)) for seed in range(1, 9)
    ]
    texts = [
        generate_text(seed, seed % 50, vocabulary=2 + seed % 2)
        for seed in range(100, 200)
    ]
    assert_matches_brute_force(spark, [*texts, "b a " * 5], [*items, (0, "a b " * 5)])


def test_empty_benchmark_matches_nothing(spark):
    assert_matches_brute_force(spark, ["some words"], [])


def test_detects_very_long_item(spark):
    item = generate_text(1, 30_000)
    docs_df = create_documents_df(spark, [f"before {item} after"])
    benchmark_df = create_documents_df(spark, [item], "item_id")
    (row,) = collect_sorted_by_doc_id(find_contamination(docs_df, benchmark_df))
    assert (row.hit_spans, row.containment) == ([{"start": 1, "end": 30_001}], 1.0)
