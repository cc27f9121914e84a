import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.tables import assert_rows_equal, collect_rows
from textmon.operators import sketches
from textmon.operators.logs import Selector, select_entries
from textmon.operators.ordering import add_running_totals, top_n_per_group
from textmon.operators.profiling import compute_histogram
from textmon.operators.sampling import sample_rows, stratified_split
from textmon.operators.series import count_over_time
from textmon.operators.tfidf import TfidfSettings, fit_vectorizer


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, place, amount, restart) rows skewed towards a single hot key."""
    rng = random.Random(0)
    keys = rng.choices(["hot", "warm", None, "a", "z"], [70, 20, 4, 3, 3], k=3000)
    return [
        (key, position, rng.randrange(4), position % 1100 == 0)
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(
        skewed_rows, "key string, place long, amount long, restart boolean"
    )


def test_running_totals_accumulate_across_slices(skewed, skewed_rows, many_slices):
    running_totals = Counter()
    totals_since_reset = Counter()
    totals = Counter()
    expected = []
    for key, _, amount, _ in skewed_rows:
        totals[key] += amount
    for key, position, amount, restart in skewed_rows:
        running_totals[key] += amount
        totals_since_reset[key] = 0 if restart else totals_since_reset[key] + amount
        expected.append(
            (
                key,
                position,
                amount,
                restart,
                running_totals[key],
                totals[key],
                totals_since_reset[key],
            )
        )
    totals_df = add_running_totals(
        skewed, ["key"], ["place"], {"sum": F.col("amount")}, F.col("restart")
    )
    assert_rows_equal(totals_df, expected)


@pytest.mark.parametrize("n", [3, 50, 1200])
def test_top_n_per_group(skewed, skewed_rows, monkeypatch, n):
    monkeypatch.setattr("textmon.operators.ordering.MAX_ROWS_PER_GROUP", 100)
    positions_by_key = defaultdict(list)
    for key, position, _, _ in reversed(skewed_rows):
        positions_by_key[key].append(position)
    expected = [
        (k, p, rank)
        for k in positions_by_key
        for rank, p in enumerate(positions_by_key[k][:n], start=1)
    ]
    top_n_df = top_n_per_group(
        skewed.select("key", "place"), ["key"], [F.desc("place")], n, "rank"
    )
    assert_rows_equal(top_n_df, expected)


def test_stratified_split_is_exact_and_ignores_row_order(spark, many_slices):
    stratum = (
        F.when(F.col("id") < 2, "tiny")
        .when(F.col("id") < 15, "small")
        .otherwise("large")
    )
    df = spark.range(1019).withColumn("label", stratum)
    split_rows = collect_rows(stratified_split(df, "id", "label"))
    test_rows = [row for row in split_rows if row.split == "test"]
    assert Counter(row.label for row in test_rows) == {"small": 3, "large": 201}
    assert 400 < sum(row.id for row in test_rows) / len(test_rows) < 600
    assert_rows_equal(
        stratified_split(df.orderBy(F.desc("id")).repartition(3), "id", "label"),
        split_rows,
    )


def test_samples_depend_on_seed_and_draw_only(spark):
    def sample_ids(df, **kwargs):
        return {row.id for row in sample_rows(df, "id", 20, **kwargs).collect()}

    df = spark.range(1000)
    assert sample_ids(df) == sample_ids(df.repartition(7))
    assert (
        len(sample_ids(df) | sample_ids(df, seed=1) | sample_ids(df, draw="other")) > 50
    )


def test_histogram_with_single_distinct_length(spark):
    bins = collect_rows(
        compute_histogram(
            spark.createDataFrame([(7, 3)], "n_chars long, n_texts long"), 50
        )
    )
    assert len(bins) == 50
    assert_rows_equal([row for row in bins if row.n_texts], [(25, 7.0, 7.02, 3)])


def test_term_pruning_and_tie_breaking(spark):
    texts_df = spark.createDataFrame(
        [("all zz yy xx",), ("all zz yy xx zz",), ("all rare",)], "t string"
    )
    settings = TfidfSettings(max_terms=2, ngram_range=(1, 1))
    terms_df = fit_vectorizer(texts_df, "t", settings).terms.drop("idf")
    assert_rows_equal(terms_df, [("xx", 0, 2, 2), ("zz", 1, 2, 3)])


def test_empty_vocabulary_produces_no_weights(spark):
    texts_df = spark.createDataFrame([(1, "one text")], "id long, t string")
    assert fit_vectorizer(texts_df, "t").weights(texts_df, "t").count() == 0


def test_frequent_tokens_stay_within_error_bound_after_many_merges(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TOKENS_PER_MERGE", 100)
    rng = random.Random(0)
    texts = [
        [str(int(rng.paretovariate(0.3))) for _ in range(3)] for _ in range(45_000)
    ]
    counts = Counter(token for tokens in texts for token in tokens)
    df = spark.createDataFrame([(tokens,) for tokens in texts], "tokens array<string>")
    estimates = {
        row.token: row
        for row in sketches.find_frequent_tokens(df, 0.02, 0.01).collect()
    }
    total = counts.total()
    assert {token for token, n in counts.items() if n >= 0.02 * total} <= set(estimates)
    for token, row in estimates.items():
        assert counts[token] >= 0.01 * total and row.total_tokens == total
        assert 0 <= counts[token] - row.frequency <= 0.01 * total


def test_selector_patterns_require_full_match(spark):
    logs_df = spark.createDataFrame(
        [("api-1",), ("my-api-1",), ("api-12",)], "container string"
    )
    assert_rows_equal(
        select_entries(logs_df, Selector(matches={"container": r"api-\d|x"})),
        [("api-1",)],
    )


def test_windows_are_start_exclusive_and_end_inclusive(spark):
    entries_df = spark.range(600, 602).select(F.timestamp_seconds("id").alias("ts"))
    counts_df = count_over_time(entries_df, [], minutes=10, step=5)
    assert_rows_equal(
        counts_df.select(F.unix_seconds("window_end"), "n_entries"),
        [(600, 1), (900, 2), (1200, 1)],
    )
    with pytest.raises(ValueError, match="multiple"):
        count_over_time(entries_df, [], minutes=7, step=5)
