import random

import pytest
import regex

from tests.llm.support import (
    apply_random_edits,
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from textmon.llm.line_dedup import LineDedupSettings, deduplicate_lines


def brute_force_line_dedup(texts, threshold):
    seen, results = [], []
    for text in texts:
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            word_set = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))
            if not word_set or all(
                len(word_set & other) / len(word_set | other) < threshold
                for other in seen
            ):
                retained_lines.append(line)
            seen.append(word_set)
        results.append(
            ("\n".join(retained_lines), len(lines), len(lines) - len(retained_lines))
        )
    return results


def collect_results(deduped_df):
    return [
        (row.text, row.n_lines, row.n_removed_lines)
        for row in collect_sorted_by_doc_id(deduped_df)
    ]


def generate_near_threshold_corpus():
    """Generate short, small-vocabulary lines (many near any threshold) and two near-duplicate clusters."""
    rng = random.Random(0)
    lines = [
        generate_text(seed, rng.randint(1, 14), vocabulary=18) for seed in range(500)
    ]
    lines += [
        apply_random_edits(generate_text(1000, 40), seed, rng.randint(0, 7))
        for seed in range(150)
    ]
    lines += [
        apply_random_edits(generate_text(1001, 600), seed, rng.randint(25, 60))
        for seed in range(12)
    ]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


def test_removes_near_duplicate_lines_using_only_builtin_functions(
    spark, written_plans
):
    texts = [
        "red green blue pink\n\n---\nRED, green; Blue pink!",
        "red green blue pink grey\n---\nred green blue",
        "green blue pink grey",
    ]
    deduped_df = deduplicate_lines(create_documents_df(spark, texts))
    # The last text has Jaccard similarity 4/5 with a removed line, but only 3/5 with the first line.
    assert collect_results(deduped_df) == [
        ("red green blue pink\n\n---", 4, 1),
        ("---\nred green blue", 3, 1),
        ("", 1, 1),
    ]
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", written_plans(deduped_df)
    )


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    texts = generate_near_threshold_corpus()
    deduped_df = deduplicate_lines(
        create_documents_df(spark, texts), LineDedupSettings(threshold)
    )
    assert collect_results(deduped_df) == brute_force_line_dedup(texts, threshold)


def test_matches_brute_force_with_common_words_and_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr("textmon.llm.line_dedup.COMMON_WORD_COUNT", 64)
    monkeypatch.setattr("textmon.llm.line_dedup.LINES_PER_BLOCK", 5)
    texts = generate_near_threshold_corpus()
    docs_df = create_documents_df(spark, texts).repartition(3)
    deduped_df = deduplicate_lines(docs_df, LineDedupSettings(rarity_bits=9))
    assert collect_results(deduped_df) == brute_force_line_dedup(texts, 0.8)


def test_matches_brute_force_with_saturated_rarity_buckets(spark, monkeypatch):
    monkeypatch.setattr("textmon.llm.rarity.MAX_LISTED_WORDS", 50)
    texts = generate_near_threshold_corpus()
    deduped_df = deduplicate_lines(
        create_documents_df(spark, texts), LineDedupSettings(rarity_bits=1)
    )
    assert collect_results(deduped_df) == brute_force_line_dedup(texts, 0.8)


def test_deduplicates_document_with_many_lines(spark):
    texts = ["\n".join(generate_text(n * n % 331, 6) for n in range(400))]
    assert collect_results(
        deduplicate_lines(create_documents_df(spark, texts))
    ) == brute_force_line_dedup(texts, 0.8)


def test_tokenizes_on_non_word_characters_including_in_long_lines(spark):
    texts = [
        "Über  die\tBrücke,geht's\u00a0nach 東京 42\n  ",
        " 42 東京 nach s geht (brücke) die über \nüberdie brückegehts nach東京42",
        "aé " * 100_000 + "\nAÉ\na é",
    ]
    results = collect_results(deduplicate_lines(create_documents_df(spark, texts)))
    assert results == brute_force_line_dedup(texts, 0.8)
    assert [n_removed for _, _, n_removed in results] == [0, 1, 1]
