"""Model evaluation reports based on predicted probabilities for the test set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.errors import ModelError
from textmon.functions.expressions import map_lookup
from textmon.functions.labels import evaluation_label
from textmon.functions.statistics import is_probability
from textmon.operators import metrics
from textmon.operators.corpora import CORPORA
from textmon.operators.frames import union_by_name
from textmon.plans.inputs import read_holdout_examples, read_labelled_examples
from textmon.plans.reports import ReleaseCriteria
from textmon.sources.files import write_parquet
from textmon.sources.tables import read_table
from textmon.sources.workspace import checkpoint, resolve_output_folder

MODEL_KEYS = ("task", "model_name")
EXAMPLE_KEYS = ["task", "example_id"]


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics for always predicting the training set's majority class."""
    cells = metrics.majority_class_cells(
        read_labelled_examples(spark, data_dir), ["task"]
    )
    n_test = metrics.n_pairs().alias("n_test")
    return metrics.with_metrics(cells).select(
        "task", "majority_label", n_test, "accuracy", "f1"
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for each model, including zero-count cells."""
    cells = metrics.confusion(_read_scored_examples(spark, data_dir), MODEL_KEYS)
    return metrics.confusion_rows(cells, MODEL_KEYS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1, with support, for each model."""
    cells = metrics.confusion(_read_scored_examples(spark, data_dir), MODEL_KEYS)
    return metrics.class_rows(cells, MODEL_KEYS)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = tuple(range(5, 100, 5)),
) -> DataFrame:
    """Compute each model's metrics across decision thresholds to help select one for packaging."""
    cells = metrics.sweep_thresholds(
        _read_scored_examples(spark, data_dir), MODEL_KEYS, percents
    )
    return metrics.with_metrics(
        cells.select(*MODEL_KEYS, "threshold_percent", "tp", "fp", "fn", "tn")
    )


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    criteria: ReleaseCriteria = ReleaseCriteria(),
    must_pass: tuple[str, str] | None = None,
) -> DataFrame:
    """Check that each model meets the release criteria and has one valid probability per input.

    If ``must_pass`` is set to ``(task, model_name)``, raise ``ModelError`` unless that model passes.
    """
    folder = resolve_output_folder(spark, out_dir, "quality-gate")
    inputs = checkpoint(_read_test_inputs(spark, data_dir))
    count_exprs = [
        F.count_if(F.col("task") == corpus.task).alias(corpus.task)
        for corpus in CORPORA
    ]
    inputs_per_task = inputs.agg(*count_exprs).first().asDict()
    n_inputs = F.coalesce(map_lookup("task", inputs_per_task), F.lit(0)).cast("long")

    joined_scores = _read_latest_scores(spark, data_dir).join(
        inputs, EXAMPLE_KEYS, "left"
    )
    counts = joined_scores.groupBy(*MODEL_KEYS).agg(
        n_inputs.alias("n_inputs"),
        F.sum("n_scores").alias("n_outputs"),
        F.sum("n_invalid").alias("n_invalid"),
        (n_inputs - F.count("is_input")).alias("n_missing"),
        *metrics.cell_counts(F.col("label"), F.col("predicted")),
    )
    meets_criteria = (F.col("accuracy") >= criteria.min_accuracy) & (
        F.col("f1") >= criteria.min_f1
    )
    is_complete = F.expr("n_invalid = 0 and n_missing = 0 and n_outputs = n_inputs")
    gate_results = metrics.with_metrics(counts).withColumn(
        "passed", meets_criteria & is_complete
    )
    report = write_parquet(
        gate_results.drop(*metrics.CELLS, "precision", "recall"), f"{folder}/report"
    )

    if must_pass:
        task, model_name = must_pass
        is_required_model = (F.col("task") == task) & (
            F.col("model_name") == model_name
        )
        if report.filter(is_required_model & F.col("passed")).isEmpty():
            raise ModelError(
                f"{task} model {model_name} does not pass; see {folder}/report"
            )
    return report


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest probability (null if invalid) and score counts per model and example."""
    scores = read_table(spark, data_dir, "holdout_scores")
    is_valid = is_probability("probability")
    latest_scores = scores.groupBy(*MODEL_KEYS, "example_id").agg(
        F.max_by(F.when(is_valid, F.col("probability")), "score_id").alias(
            "probability"
        ),
        F.count("*").alias("n_scores"),
        F.count_if(~is_valid).alias("n_invalid"),
    )
    return latest_scores.withColumn("predicted", evaluation_label("probability"))


def _read_scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_scores = _read_latest_scores(spark, data_dir).filter(
        "probability is not null"
    )
    return valid_scores.join(read_holdout_examples(spark, data_dir), EXAMPLE_KEYS)


def _read_test_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test rows that a model must score. Unknown labels are mapped to null."""
    return union_by_name(
        read_table(spark, data_dir, corpus.table)
        .filter("split = 'test' and text is not null")
        .select(
            F.lit(corpus.task).alias("task"),
            F.col(corpus.row_id).alias("example_id"),
            corpus.class_number().alias("label"),
            F.lit(True).alias("is_input"),
        )
        for corpus in CORPORA
    )
