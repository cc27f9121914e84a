"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from textmon.functions.text import clean_text
from textmon.operators.lookups import skew_safe_join
from textmon.operators.ordering import add_row_numbers
from textmon.plans import dashboards, drift, monitoring, releases
from textmon.plans.inputs import load_production_model
from textmon.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_plans(spark, plan_of, monkeypatch):
    """Record the physical plan operators of every DataFrame checkpointed during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(operators(plan_of(df)))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return plans


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_scoring_uses_one_python_pass_and_no_shuffle(spark, odd_dir, plan_of):
    scored_df = load_production_model(spark, odd_dir).predict(
        read_table(spark, odd_dir, "reviews")
    )
    plan_operators = operators(plan_of(scored_df))
    assert (
        plan_operators.count("ArrowEvalPython") == 1
        and "Exchange" not in plan_operators
    )


def test_cleaning_needs_no_python_worker(spark, odd_dir, plan_of):
    cleaned_df = read_table(spark, odd_dir, "reviews").select(clean_text("text"))
    assert set(operators(plan_of(cleaned_df))) <= {"Scan", "ColumnarToRow", "Project"}


def test_cleaned_text_can_be_passed_directly_to_python_udf(spark):
    upper_udf = F.udf(lambda text: text.upper())
    assert (
        spark.range(1).select(upper_udf(clean_text(F.lit("a &amp; b")))).first()[0]
        == "A & B"
    )


def test_request_bodies_are_parsed_and_vectorized_once(spark, odd_dir, plan_of):
    plan = plan_of(drift.request_term_vectors(spark, odd_dir))
    assert (
        plan.count("from_json") == 1 and operators(plan).count("ArrowEvalPython") == 1
    )


def test_log_filter_is_pushed_down_and_lines_are_parsed_once(spark, odd_dir, plan_of):
    plan = plan_of(dashboards.mean_value_series(spark, odd_dir))
    assert "StringStartsWith(line,{)" in plan and "log_stream" not in plan
    assert plan.count("from_json") == 1


def test_epochs_are_aggregated_without_shuffle(spark, odd_dir, plan_of):
    assert "Exchange" not in operators(plan_of(releases.best_epochs(spark, odd_dir)))


def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, stored_plans):
    monitoring.prediction_window_stats(spark, odd_dir)
    (plan_operators,) = stored_plans
    assert plan_operators.index("WindowGroupLimit") < plan_operators.index("Exchange")


def test_running_total_uses_one_shuffle(spark, many_slices, stored_plans):
    add_row_numbers(spark.range(1000), [], ["id"], "position")
    assert stored_plans[0].count("Exchange") == 1 and "Window" in stored_plans[0]


def test_window_statistics_do_not_explode_rows(spark, odd_dir, stored_plans):
    monitoring.prediction_stats_history(spark, odd_dir)
    assert not any("Generate" in plan_operators for plan_operators in stored_plans)


def test_hot_key_is_distributed_across_partitions(spark, many_slices, monkeypatch):
    monkeypatch.setattr("textmon.operators.lookups.MAX_BROADCAST_BYTES", 0)
    skewed_df = spark.range(20_000).withColumn("key", F.floor(F.col("id") / 1e9))
    lookup_df = spark.range(10).toDF("key").hint("shuffle_merge")
    assert (
        largest_partition_fraction(
            skew_safe_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
        )
        < 0.4
    )
    assert (
        largest_partition_fraction(
            add_row_numbers(skewed_df, ["key"], ["id"], "position")
        )
        < 0.35
    )
