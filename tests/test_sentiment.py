import json
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import (
    LogisticProblem,
    PackagedModel,
    clean,
    read_valid_rows,
)
from tests.support.tables import (
    assert_rows_equal,
    read_deduplicated_feed,
    collect_rows,
    read_table_rows,
    write_table,
)
from textmon.errors import ModelError, SchemaError
from textmon.plans import dashboards, sentiment


@pytest.fixture(scope="module")
def problem(data_dir):
    train_rows = read_valid_rows(data_dir, "reviews", "train")
    return LogisticProblem(
        [clean(row.text) for row in train_rows], [row.label for row in train_rows]
    )


@pytest.fixture(scope="module")
def minimiser(problem):
    return problem.minimiser()


def expected_scores(data_dir):
    model = PackagedModel(data_dir)
    return [
        (row.review_id, *([None] * 3 if row.text is None else model.answer(row.text)))
        for row in read_table_rows(data_dir, "reviews")
    ]


def test_prepare_cleans_or_quarantines_every_row(spark, data_dir, tmp_path):
    valid_rows = read_valid_rows(data_dir, "reviews")
    prepared_df = sentiment.reviews_prepare(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        prepared_df,
        [(row.review_id, row.split, row.label, clean(row.text)) for row in valid_rows],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").filter(
        "reason is not null"
    )
    rejected_rows = set(read_table_rows(data_dir, "reviews")) - set(valid_rows)
    assert_rows_equal(
        quarantine_df.select("review_id", "split", "text", "label"), rejected_rows
    )


def test_rerunning_prepare_overwrites_tables(spark, tmp_path):
    write_table(
        tmp_path / "old", "reviews", [(1, "train", "old", 0), (2, "test", "old", 1)]
    )
    write_table(tmp_path / "new", "reviews", [(3, "train", "New", 1)])
    sentiment.reviews_prepare(spark, f"{tmp_path}/old", f"{tmp_path}/out")
    prepared_df = sentiment.reviews_prepare(spark, f"{tmp_path}/new", f"{tmp_path}/out")
    assert_rows_equal(prepared_df, [(3, "train", 1, "new")])


def test_prepare_reads_external_files_and_reports_missing_columns(spark, tmp_path):
    (tmp_path / "train").write_text(
        'label,text\n1," A <i>Quiet</i>, Fine Film ! "\nfive,stars\n'
    )
    (tmp_path / "test").write_text("text\nfine\n")
    with pytest.raises(SchemaError, match="test lacks label"):
        sentiment.reviews_prepare(spark, "unused", raw_dir=str(tmp_path))
    (tmp_path / "test").write_text("text,label\nDull  plot ;-) ,0\n")
    prepared_rows = collect_rows(
        sentiment.reviews_prepare(spark, "unused", raw_dir=str(tmp_path))
    )
    expected = {("train", 1, "a quiet , fine film!"), ("test", 0, "dull plot ;-)")}
    assert {row[1:] for row in prepared_rows} == expected
    assert len({row.review_id for row in prepared_rows}) == 2


def test_vocabulary(spark, data_dir):
    texts = [clean(row.text) for row in read_valid_rows(data_dir, "reviews", "train")]
    vocabulary_df = sentiment.reviews_tfidf_vocabulary(spark, data_dir)
    assert_rows_equal(vocabulary_df, brute_force.fit_vocabulary(texts))


def test_features(spark, data_dir, problem, tmp_path):
    reviews = read_valid_rows(data_dir, "reviews")
    expected = [
        (row.review_id, row.split, term, problem.index[term], weight)
        for row in reviews
        for term, weight in brute_force.weights(clean(row.text), problem.idf).items()
    ]
    assert_rows_equal(
        sentiment.reviews_tfidf_features(spark, data_dir, str(tmp_path)), expected
    )
    assert spark.read.parquet(f"{tmp_path}/features").count() == len(reviews)
    assert spark.read.parquet(f"{tmp_path}/vocabulary").count() == len(problem.idf)


def test_saved_vocabulary_vectorizes_new_reviews(spark, odd_dir, tmp_path):
    vocabulary_df = sentiment.reviews_tfidf_vocabulary(spark, odd_dir, tmp_path)
    term_index = vocabulary_df.filter("term = 'good'").first().term_index
    write_table(tmp_path, "reviews", [(1, "train", "Good, unheard", 1)])
    vocabulary_dir = f"{tmp_path}/vocabulary"
    weights_df = sentiment.reviews_tfidf_features(
        spark, tmp_path, vocabulary_dir=vocabulary_dir
    )
    assert_rows_equal(weights_df, [(1, "train", "good", term_index, 1.0)])


def test_training_requires_both_classes(spark, tmp_path):
    rows = [(review_id, "train", "good film", 1) for review_id in range(5)] + [
        (9, "test", "bad", 0)
    ]
    write_table(tmp_path, "reviews", rows)
    with pytest.raises(ModelError, match="both classes"):
        sentiment.sentiment_train(spark, str(tmp_path))


def test_loss_decreases_from_ln_2_to_minimum(spark, data_dir, problem, minimiser):
    curve = sorted(collect_rows(sentiment.sentiment_training_curve(spark, data_dir)))
    iterations, sizes, losses = map(list, zip(*curve))
    n_train = len(read_valid_rows(data_dir, "reviews", "train"))
    assert iterations == list(range(len(curve))) and set(sizes) == {n_train}
    assert losses == sorted(losses, reverse=True) and losses[0] == pytest.approx(
        math.log(2)
    )
    assert losses[-1] * n_train == pytest.approx(
        problem.objective(minimiser), rel=0.001
    )


def test_baseline_does_not_strip_markup(spark, data_dir, tmp_path):
    train_rows, test_rows = (
        read_valid_rows(data_dir, "reviews", split) for split in ("train", "test")
    )
    baseline = LogisticProblem(
        [row.text.lower() for row in train_rows], [row.label for row in train_rows]
    )
    expected_probabilities = baseline.probabilities(
        [row.text.lower() for row in test_rows], baseline.minimiser()
    )
    (row,) = collect_rows(
        sentiment.sentiment_baseline_model(spark, data_dir, str(tmp_path))
    )
    assert row[:3] == (len(train_rows), len(test_rows), len(baseline.idf))
    accuracy = np.mean(
        (expected_probabilities > 0.5) == [review.label for review in test_rows]
    )
    assert row.accuracy == pytest.approx(accuracy, abs=0.02)
    assert json.loads((tmp_path / "metrics.json").read_text())["f1"] == row.f1


def test_batch_scores(spark, data_dir):
    assert_rows_equal(
        sentiment.sentiment_batch_score(spark, data_dir), expected_scores(data_dir)
    )


def test_logged_texts_are_rescored(spark, data_dir):
    log_pattern = re.compile(
        r"Predicted sentiment for input text: '(.*)' has sentiment: (positive|negative)"
        r" with probability: ([0-9]+\.[0-9]+)\Z"
    )
    model = PackagedModel(data_dir)
    changes = defaultdict(list)
    for entry in read_deduplicated_feed(data_dir, "container_logs"):
        if "sentiment-api" in entry.container and (
            match := log_pattern.search(entry.line or "")
        ):
            probability, _, label = model.answer(match[1])
            change = (label != match[2], abs(probability - float(match[3])))
            changes[entry.container.removeprefix("/")].append(change)
    expected = []
    for container, rows in changes.items():
        label_flips, probability_deltas = zip(*rows)
        expected.append(
            (
                container,
                len(rows),
                sum(label_flips),
                sum(probability_deltas) / len(rows),
            )
        )
    assert_rows_equal(dashboards.logged_text_rescore(spark, data_dir), expected)


def test_exported_model_scores_match_source_model(spark, data_dir, tmp_path):
    model = PackagedModel(data_dir)
    package_dir = f"{tmp_path}/package"
    expected = [
        (term, index, model.idf[term], model.coefficients[term], model.intercept, 0.5)
        for index, term in enumerate(sorted(model.idf))
    ]
    assert_rows_equal(
        sentiment.sentiment_model_export(spark, data_dir, package_dir), expected
    )
    write_table(tmp_path, "reviews", read_table_rows(data_dir, "reviews"))
    scored_df = sentiment.sentiment_batch_score(
        spark, str(tmp_path), model_dir=package_dir
    )
    assert_rows_equal(scored_df, expected_scores(data_dir))


def test_export_requires_model_and_overwrites_only_when_forced(
    spark, odd_dir, tmp_path
):
    package_dir = f"{tmp_path}/package"
    with pytest.raises(ModelError, match="missing"):
        sentiment.sentiment_model_export(spark, str(tmp_path), package_dir)
    sentiment.sentiment_model_export(spark, odd_dir, package_dir)
    write_table(tmp_path, "model_terms", [("only", 2.0, 3.0)])
    with pytest.raises(FileExistsError):
        sentiment.sentiment_model_export(spark, str(tmp_path), package_dir)
    exported_df = sentiment.sentiment_model_export(
        spark, str(tmp_path), package_dir, force=True
    )
    assert_rows_equal(exported_df, [("only", 0, 2.0, 3.0, 0.0, 0.5)])
    assert len(list(tmp_path.glob("package/tables-*"))) == 1
