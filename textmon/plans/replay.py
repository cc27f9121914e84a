"""Jobs for sampling test rows to replay against the services and parsing the responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmon.functions import responses
from textmon.functions.json_values import json_number, json_object
from textmon.functions.text import clean_text
from textmon.operators.corpora import CORPORA, get_valid_rows
from textmon.operators.frames import union_by_name
from textmon.operators.sampling import SEED, sample_rows
from textmon.plans.inputs import read_holdout_examples
from textmon.sources.tables import read_table

# A small sample to check accuracy, and a larger one to exceed the monitors' minimum sample size.
SAMPLE_SIZES = {"accuracy": 10, "warm_up": 60}


def replay_sample(
    spark: SparkSession,
    data_dir: str,
    sizes: Mapping[str, int] = SAMPLE_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample test rows for both tasks and build the request body for each row."""
    samples = []
    for corpus in CORPORA:
        valid_df = get_valid_rows(read_table(spark, data_dir, corpus.table), corpus)
        samples += [
            sample_rows(
                valid_df.filter("split = 'test'"),
                corpus.row_id,
                size,
                seed,
                sample_name,
            ).select(
                F.lit(corpus.task).alias("task"),
                F.lit(sample_name).alias("draw"),
                F.col(corpus.row_id).alias("example_id"),
                corpus.class_number().alias("expected_label"),
                "text",
            )
            for sample_name, size in sizes.items()
        ]
    sample_window = Window.partitionBy("task", "draw").orderBy("example_id")
    return union_by_name(samples).select(
        "task",
        "draw",
        F.row_number().over(sample_window).alias("position"),
        "example_id",
        "expected_label",
        F.to_json(F.struct(clean_text("text").alias("text"))).alias("body"),
    )


def replay_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-task accuracy of the labels the services predicted for replayed test rows."""
    body = F.when(F.col("http_status") == 200, F.col("body"))
    replays = read_table(spark, data_dir, "api_responses").filter(
        "example_id is not null"
    )
    parsed_responses = replays.select(
        "task", "example_id", json_object(body, ["label"]).alias("answer")
    )
    # Pre-aggregate per example so that frequently replayed examples do not skew the join.
    predicted_label = json_number(F.col("answer.label"))
    example_counts = parsed_responses.groupBy("task", "example_id").agg(
        F.count("*").alias("sent"),
        F.count("answer").alias("answered"),
        F.array(
            F.count_if(predicted_label == 0), F.count_if(predicted_label == 1)
        ).alias("by_class"),
    )
    labeled_counts = example_counts.join(
        read_holdout_examples(spark, data_dir), ["task", "example_id"]
    )
    n_correct = F.sum(F.get("by_class", "label"))
    return labeled_counts.groupBy("task").agg(
        F.sum("sent").alias("n_sent"),
        (F.sum("sent") - F.sum("answered")).alias("n_failed"),
        F.sum("answered").alias("n_answered"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, F.sum("answered")).alias("accuracy"),
    )


def spam_response_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract label and probability from spam responses of any schema, and derive ``is_spam``."""
    response = F.col("answer")
    probability = F.col("probability")
    return (
        _parse_responses(spark, data_dir, "spam", responses.SPAM_FIELDS)
        .withColumn("probability", responses.extract_spam_probability(response))
        .withColumn("label", responses.extract_spam_label(response, probability))
        .select("response_id", "label", probability)
        .withColumn("is_spam", responses.is_spam(F.col("label"), probability))
    )


def sentiment_response_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sentiment and probability from sentiment responses of any schema."""
    response = F.col("answer")
    probability = F.col("probability")
    sentiment = responses.sentiment(response, probability)
    return (
        _parse_responses(spark, data_dir, "sentiment", responses.SENTIMENT_FIELDS)
        .withColumn("probability", responses.extract_sentiment_probability(response))
        .select("response_id", sentiment.alias("sentiment"), probability)
    )


def _parse_responses(
    spark: SparkSession, data_dir: str, task: str, fields: Sequence[str]
) -> DataFrame:
    api_responses = read_table(spark, data_dir, "api_responses")
    successful_responses = api_responses.filter(
        (F.col("task") == task) & (F.col("http_status") == 200)
    )
    return successful_responses.select(
        "response_id", json_object("body", fields).alias("answer")
    )
