import json
import re
from collections import Counter, defaultdict

import pytest

from tests.support.brute_force import clean, terms, read_valid_rows
from tests.support.tables import assert_rows_equal, collect_rows, read_table_rows
from textmon.errors import DataCheckError, ModelError
from textmon.plans import corpus, evaluation


def message_tokens(data_dir):
    return [
        t
        for row in read_valid_rows(data_dir, "messages", "train")
        for t in clean(row.text).split()
    ]


def test_strict_checks_fail_after_writing_the_report(spark, odd_dir, tmp_path):
    with pytest.raises(DataCheckError):
        corpus.corpus_data_checks(spark, odd_dir, str(tmp_path), strict=True)
    assert spark.read.parquet(f"{tmp_path}/report").filter("not passed").count() > 0


def test_profiling_jobs_write_json_summaries(spark, odd_dir, tmp_path):
    profile = corpus.split_profile(spark, odd_dir, str(tmp_path)).first().asDict()
    written = json.loads((tmp_path / "split_info.json").read_text())
    assert written == {**profile, "source": f"{odd_dir}/reviews.parquet"}
    n_outliers = corpus.length_outliers(spark, odd_dir, str(tmp_path)).count()
    assert (
        json.loads((tmp_path / "outlier_summary.json").read_text())["n_outliers"]
        == n_outliers
    )


def test_quality_gate_raises_when_required_model_fails(spark, odd_dir):
    evaluation.quality_gate(spark, odd_dir, must_pass=("spam", "perfect"))
    with pytest.raises(ModelError, match="does not pass"):
        evaluation.quality_gate(spark, odd_dir, must_pass=("spam", "never"))


def test_cleaning_options(spark, data_dir):
    def build_variants(text):
        steps = ("lowercase", "strip_tags", "decode", "spacing")
        draft = " ".join(re.sub("<.*?>", "", text.lower()).split())
        return [*[clean(text, **{step: False}) for step in steps], draft]

    expected = [
        (
            row.message_id,
            *([None] * 5 if row.text is None else build_variants(row.text)),
        )
        for row in read_table_rows(data_dir, "messages")
    ]
    assert_rows_equal(corpus.clean_text_options(spark, data_dir), expected)


def test_length_quantiles_are_within_rank_error(spark, data_dir):
    lengths = defaultdict(list)
    for table in ("reviews", "messages"):
        for row in read_table_rows(data_dir, table):
            if row.text is not None:
                lengths[table, row.split].append(len(row.text))
    estimates = collect_rows(corpus.length_quantiles_approx(spark, data_dir))
    assert sorted(row[:4] for row in estimates) == [
        (*group, percent, len(lengths[group]))
        for group in sorted(lengths)
        for percent in (25, 50, 75, 95, 99)
    ]
    for row in estimates:
        group, quantile = lengths[row.corpus, row.split], row.percent / 100
        assert row.n_chars in group
        assert sum(n < row.n_chars for n in group) / len(group) <= quantile + 0.005
        assert sum(n <= row.n_chars for n in group) / len(group) >= quantile - 0.005


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    review_terms = [
        t
        for row in read_valid_rows(data_dir, "reviews", "train")
        for t in terms(clean(row.text))
    ]
    terms_by_kind = {
        "review_tokens": [term for term in review_terms if " " not in term],
        "review_pairs": [term for term in review_terms if " " in term],
        "message_tokens": message_tokens(data_dir),
    }
    estimates = collect_rows(corpus.vocabulary_size_approx(spark, data_dir))
    assert {row.kind: row[1:] for row in estimates} == {
        kind: (len(items), pytest.approx(len(set(items)), rel=0.05, abs=2))
        for kind, items in terms_by_kind.items()
    }


def test_frequent_tokens(spark, data_dir):
    counts = Counter(message_tokens(data_dir))
    total = counts.total()
    estimates = {
        row.token: row
        for row in collect_rows(corpus.frequent_tokens_approx(spark, data_dir))
    }
    assert {token for token, n in counts.items() if n >= 0.002 * total} <= set(
        estimates
    )
    for token, row in estimates.items():
        assert counts[token] >= 0.001 * total and row.total_tokens == total
        assert abs(counts[token] - row.frequency) <= 0.001 * total


def test_estimates_handle_empty_corpus(spark, empty_dir):
    kinds = ("review_tokens", "review_pairs", "message_tokens")
    assert_rows_equal(
        corpus.vocabulary_size_approx(spark, empty_dir),
        [(kind, 0, 0) for kind in kinds],
    )
    assert_rows_equal(corpus.frequent_tokens_approx(spark, empty_dir), [])
