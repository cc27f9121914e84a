"""Metrics reporting shared by all evaluation jobs."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from textmon.operators.metrics import CELLS, METRICS, confusion, n_pairs, with_metrics
from textmon.sources.run_records import Run
from textmon.sources.storage import Location
from textmon.sources.workspace import checkpoint


@dataclass(frozen=True)
class ReleaseCriteria:
    """Metric thresholds a model must meet on the test split before it can be released."""

    min_accuracy: float = 0.85
    min_f1: float = 0.85

    def are_met(self, metrics: Mapping[str, float]) -> bool:
        return metrics["accuracy"] >= self.min_accuracy and metrics["f1"] >= self.min_f1


def report_metrics(
    predictions: DataFrame,
    folder: str,
    run: Run,
    inputs: Mapping[str, object],
    criteria: ReleaseCriteria = ReleaseCriteria(),
) -> DataFrame:
    """Compare ``predicted`` with ``label``; write ``metrics.json`` and record the run in ``runs``.

    The result is one row: ``n_test``, the four confusion counts and the four metrics.
    """
    spark = predictions.sparkSession
    metrics_df = with_metrics(confusion(predictions))
    summary = checkpoint(metrics_df.select(n_pairs().alias("n_test"), *CELLS, *METRICS))
    row = summary.first()
    metrics = {name: row[name] for name in METRICS}
    Location(spark, f"{folder}/metrics.json").write_json(
        {
            **metrics,
            "labels": [0, 1],
            "confusion_matrix": [[row.tn, row.fp], [row.fn, row.tp]],
            "release_criteria": {
                **asdict(criteria),
                "reached": criteria.are_met(metrics),
            },
            "inputs": inputs,
            "run_id": run.run_id,
        }
    )
    run.record(spark, f"{folder}/runs", inputs, metrics)
    return summary
