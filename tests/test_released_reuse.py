"""Tests that the released service reuses loaded and computed data while it remains valid."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support.odd_rows import START
from tests.support.streams import ONE_FILE_PER_BATCH, write_input_batches
from tests.support.tables import assert_rows_equal, write_table
from textmon.models.releases import load_model_from_package
from textmon.sources.bundles import load_bundle
from textmon.sources.tables import read_table
from textmon.streaming import released

MODEL_PACKAGE_ROWS = [
    (1, 7, "good", 1.0, -2.0),
    (2, 7, "bad", 2.0, 1.0),
    (3, 7, "<intercept>", 0.0, 0.5),
]


def test_model_package_is_loaded_in_one_scan(spark, tmp_path):
    n_scanned = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_scanned_rows(coefficient):
        n_scanned.add(1)
        return coefficient

    write_table(tmp_path, "model_packages", MODEL_PACKAGE_ROWS)
    packages_df = read_table(spark, tmp_path, "model_packages")
    instrumented_df = packages_df.withColumn(
        "coefficient", count_scanned_rows("coefficient")
    ).filter("coefficient != 0")
    model = load_model_from_package(instrumented_df, 7)
    assert (model.intercept, model.vectorizer.size) == (0.5, 2)
    n_scanned_during_load = n_scanned.value
    instrumented_df.collect()
    assert n_scanned.value == 2 * n_scanned_during_load


def test_reviews_are_cleaned_once_and_references_loaded_once_per_package(
    spark, tmp_path, out, monkeypatch
):
    calls = Counter()

    def count_calls(name):
        original = getattr(released, name)
        monkeypatch.setattr(
            released, name, lambda *args: calls.update([name]) or original(*args)
        )

    # These reviews are synthetic test data.
    texts = ["GOOD <br /> film!", "GOOD <br /> film!", "bad, good", "", "?!", None]
    reviews = [(review_id, "test", text, 1) for review_id, text in enumerate(texts)]
    write_table(
        tmp_path, "reviews", [*reviews, (-1, "train", "good", 1), (-2, None, "bad", 0)]
    )
    write_table(tmp_path, "model_terms", [("good", 1.0, 2.0)])
    write_table(tmp_path, "model_packages", MODEL_PACKAGE_ROWS)
    write_table(
        tmp_path, "model_releases", [(1, START + timedelta(minutes=5), "new", 7, 3)]
    )
    first, second, third = [
        (
            minute,
            START + timedelta(minutes=minute),
            "sentiment-api",
            1,
            "/monitoring/drift",
            None,
        )
        for minute in (1, 2, 9)
    ]
    write_input_batches(
        tmp_path, "api_requests", [[first], [first, second, third, third]]
    )
    for name in ("clean_text", "text_reference", "output_reference"):
        count_calls(name)

    reports_df = released.monitoring_reinitialize_stream(
        spark, str(tmp_path), str(out), ONE_FILE_PER_BATCH
    )
    assert sorted(reports_df.select("request_id", "run_id").collect()) == [
        (1, None),
        (2, None),
        (9, "new"),
    ]
    assert calls == {"clean_text": 1, "text_reference": 2, "output_reference": 2}
    model = load_model_from_package(read_table(spark, tmp_path, "model_packages"), 7)
    raw_df = read_table(spark, tmp_path, "reviews").filter(
        "split = 'test' and text is not null"
    )
    expected = model.score(raw_df).select(F.round("probability", 9)).collect()
    assert_rows_equal(
        load_bundle(spark, f"{out}/references").tables["probabilities"], expected
    )
