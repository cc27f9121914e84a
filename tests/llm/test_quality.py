import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
    sliding_windows,
)
from tests.support.tables import read_table_rows
from textmon.llm import queries
from textmon.llm.quality import apply_quality_rules, estimate_beta_prior


def compute_expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def extract_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_by_doc_id(queries.quality_rules(spark, sample_dir))
    for row, document in zip(
        rows, sorted(read_table_rows(sample_dir, "documents")), strict=True
    ):
        assert extract_metrics(row) == compute_expected_metrics(document.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (row.failed_rules == "")


def test_metrics_match_brute_force_on_random_texts(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "😀#",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    # Add a text with enough trigrams to cause collisions between their short hashes.
    texts.append(generate_text(1, 200_000))
    rows = collect_sorted_by_doc_id(
        apply_quality_rules(
            create_documents_df(spark, texts, source=[None] * len(texts))
        )
    )
    assert [extract_metrics(row) for row in rows] == [
        compute_expected_metrics(text) for text in texts
    ]


def test_rules_at_threshold_boundaries(spark, written_plans):
    half_repeated_text = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    expected = {
        generate_text(0, 50): [],
        generate_text(0, 49): ["too_short"],
        half_repeated_text: [],
        half_repeated_text.replace(f" {generate_text(2, 1)} ", " ", 1): ["repetitive"],
        generate_text(3, 60).replace(" ", "## "): ["symbols"],
        generate_text(4, 60).upper(): ["shouting"],
        generate_text(5, 60) + "\nmenu" * 3: [],
        generate_text(5, 60) + "\nmenu" * 4: ["duplicate_lines"],
    }
    result_df = apply_quality_rules(
        create_documents_df(spark, list(expected), source=[None] * len(expected))
    )
    assert [row.failed_rules for row in collect_sorted_by_doc_id(result_df)] == list(
        expected.values()
    )
    assert not re.search("Python|Arrow|Pandas", written_plans(result_df))


def test_blocks_host_only_with_sufficient_evidence(spark):
    # Synthetic hosts mapped to their (passing, failing) document counts.
    hosts = {"https://www.Farm.example/a?b": (5, 55), "tiny.example": (1, 2)}
    hosts |= {f"site{n}.example": (28, 2) for n in range(8)}
    doc_specs = [
        (h, n)
        for h, (n_passing, n_failing) in hosts.items()
        for n in [60] * n_passing + [5] * n_failing
    ]
    texts = [
        generate_text(seed, n_words) for seed, (_, n_words) in enumerate(doc_specs)
    ]
    rows = collect_sorted_by_doc_id(
        apply_quality_rules(
            create_documents_df(spark, texts, source=[host for host, _ in doc_specs])
        )
    )
    assert {row.host for row in rows if row.host_blocked} == {"farm.example"}
    assert all(
        row.kept == (row.n_words == 60 and row.host != "farm.example") for row in rows
    )
    rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        2 / 30
        < rates["site0.example"]
        < rates["tiny.example"]
        < 0.5
        < rates["farm.example"]
    )


def test_beta_prior_recovers_failure_rate_distribution():
    rng = np.random.default_rng(0)
    n = rng.integers(1, 60, 20_000)
    k = rng.binomial(n, rng.beta(3, 17, len(n)))
    prior = estimate_beta_prior(
        len(n), n.sum(), (n * n).sum(), k.sum(), (k * k / n).sum()
    )
    assert prior == pytest.approx((0.15, 20), rel=0.05)
