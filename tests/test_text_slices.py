"""Tests that terms are counted in bounded-size slices, regardless of Spark's batch size."""

from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.support.tables import collect_rows, write_table
from textmon.functions import term_batches
from textmon.jobs import discover_jobs
from textmon.sources.tables import SCHEMAS

TEXTS = ["bad dull film " * 5, "good fine film " * 5]


@pytest.fixture
def run_in_slices(spark, tmp_path, monkeypatch):
    """Return a job runner that uses synthetic reviews and requests and fails on oversized slices."""

    def with_size_limit(count_fn):
        def wrapper(texts, *args):
            if sum(len(text or "") for text in texts.to_pylist()) > 300:
                raise MemoryError("too many texts at once")
            return count_fn(texts, *args)

        return wrapper

    monkeypatch.setattr(term_batches, "SLICE_BYTES", 200, raising=False)
    for name in ("count_all_terms", "count_known_terms"):
        monkeypatch.setattr(
            f"textmon.operators.tfidf.{name}",
            with_size_limit(getattr(term_batches, name)),
        )
    common_fields = (datetime(2025, 3, 3, tzinfo=UTC), "sentiment-api", 1)
    requests = [
        (n, *common_fields, "/predict", f'{{"text": "{TEXTS[n % 2]}"}}')
        for n in range(60)
    ]
    tables = {
        "reviews": [
            (n, "train", f"{TEXTS[n % 2]}{'.' * (n // 2)}", n % 2) for n in range(40)
        ],
        "model_terms": [("good", 1.0, 1.0), ("bad", 1.0, -1.0)],
        "api_requests": [*requests, (60, *common_fields, "/monitoring/drift", None)],
    }
    for name in SCHEMAS:
        write_table(tmp_path, name, tables.get(name, []))
    return lambda job_name: collect_rows(
        discover_jobs()[job_name](spark, str(tmp_path))
    )


@pytest.mark.parametrize(
    "expected",
    [[[]], [[None]], [["ab", None, "", "céd"], ["e" * 20], ["f", "g"], ["h"]]],
)
def test_slices_preserve_whole_texts_and_order(expected, monkeypatch):
    monkeypatch.setattr(term_batches, "SLICE_BYTES", 4)
    texts = pa.array(sum(expected, []), pa.string())
    assert [
        text_slice.to_pylist() for text_slice in term_batches.iter_text_slices(texts)
    ] == expected


def test_training_counts_terms_in_slices(run_in_slices):
    coefficients = dict(run_in_slices("sentiment_train"))
    assert coefficients["good"] > 0 > coefficients["bad"]


def test_scheduled_checks_count_terms_in_slices(run_in_slices):
    (report,) = run_in_slices("scheduled_drift_stream")
    assert (report.request_id, report.sample_size, report.drift_score) == (60, 60, 0)


def test_drift_check_counts_terms_in_slices(run_in_slices):
    (report,) = run_in_slices("text_drift_check")
    assert (report.status, report.sample_size, report.drift_score) == (
        "no_drift",
        60,
        0,
    )


def test_cross_validation_counts_terms_in_slices(run_in_slices):
    assert [row.mean_auc for row in run_in_slices("sentiment_cross_validation")] == [
        1,
        1,
        1,
    ]


def test_vocabulary_sizes_are_aggregated_across_slices(run_in_slices):
    expected = [
        ("message_tokens", 0, 0),
        ("review_pairs", 560, 6),
        ("review_tokens", 600, 5),
    ]
    assert sorted(run_in_slices("vocabulary_size_approx")) == expected


def test_setting_references_counts_terms_in_slices(run_in_slices):
    expected = [("texts", term, 60, 30, 0, 1, None) for term in ("bad", "good")]
    assert sorted(run_in_slices("monitoring_references_set")) == expected
