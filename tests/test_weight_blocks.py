"""Tests that a text reference is compact and gives exact results regardless of weight block size."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.tables import collect_rows, write_table
from textmon.operators.text_drift import (
    TextDriftSettings,
    TextReference,
    count_term_weights,
)
from textmon.operators.tfidf import Vectorizer
from textmon.streaming import released

WORDS = [f"w{n:02}" for n in range(40)]


def create_random_texts_df(spark, n_texts, n_words, words=WORDS):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words, rng.integers(n_words))) for _ in range(n_texts)]
    return spark.createDataFrame(
        list(enumerate(texts)), "request_id bigint, text string"
    )


@pytest.fixture
def vectorizer(spark):
    """Return a vectorizer whose IDF values include negatives and one zero."""
    terms = [(word, (n - 3) / 7) for n, word in enumerate(WORDS)]
    return Vectorizer(spark.createDataFrame(terms, "term string, idf double"))


def dense_weights(vectorizer, texts_df):
    matrix = np.zeros((len(WORDS), texts_df.count()))
    for row in collect_rows(vectorizer.weights(texts_df, "text")):
        matrix[row.term_index, row.request_id] = round(row.weight * 1e9) / 1e9
    return np.sort(matrix)


def test_small_blocks_give_exact_distances_and_counts(spark, vectorizer, monkeypatch):
    monkeypatch.setattr("textmon.operators.weight_blocks.VALUES_PER_BLOCK", 8)
    monkeypatch.setattr("textmon.operators.weight_blocks.SAMPLES_PER_BLOCK", 4)
    reference_df = create_random_texts_df(spark, 120, 30, WORDS[1:-1])
    current_df = create_random_texts_df(spark, 200, 20)
    current_df = current_df.union(
        reference_df.withColumn("request_id", reference_df.request_id + 200)
    )
    reference = TextReference.from_texts(vectorizer, reference_df)
    assert reference.steps.filter("n IS NOT NULL").count() > 3 * len(WORDS)

    reference_weights = dense_weights(vectorizer, reference_df)
    current_weights = dense_weights(vectorizer, current_df)
    ks_distances = [
        max(abs(np.mean(ref <= x) - np.mean(cur <= x)) for x in {*ref, *cur})
        for ref, cur in zip(reference_weights, current_weights)
    ]
    members_df = current_df.withColumns({"sample": F.lit(1), "window_size": F.lit(320)})
    samples_df = members_df.select("sample", "window_size").distinct()
    report = reference.reports(
        samples_df, members_df, current_df, "sample", TextDriftSettings()
    ).first()
    assert report.drift_score == pytest.approx(np.mean(ks_distances), abs=1e-12)

    counts = {
        (row.term_index, row.value): row.n
        for row in collect_rows(count_term_weights(reference.steps))
    }
    assert counts == Counter(
        (term_index, x)
        for term_index, values in enumerate(reference_weights)
        for x in values
    )


def test_reviews_are_reloaded_only_when_changed(spark, tmp_path):
    write_table(tmp_path, "reviews", [(1, "train", "good", 1), (2, "test", "bad", 0)])
    load_reviews = released.make_reviews_loader(spark, str(tmp_path))
    assert load_reviews() is load_reviews()
    write_table(tmp_path, "reviews", [(3, "train", "fine", 1)])
    assert [split_df.count() for split_df in load_reviews()] == [2, 1]


def test_saved_reference_uses_under_four_bytes_per_weight(spark, vectorizer, out):
    texts_df = create_random_texts_df(spark, 3000, 100)
    bundle = TextReference.from_texts(vectorizer, texts_df).bundle()
    bundle.tables["term_steps"].write.parquet(str(out))
    n_bytes = sum(path.stat().st_size for path in out.glob("*.parquet"))
    assert n_bytes < 4 * vectorizer.weights(texts_df, "text").count()
