"""Prediction monitors that track a sliding window of recent predictions per service replica."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmon.functions import events
from textmon.functions.expressions import map_lookup
from textmon.functions.labels import DECISION_THRESHOLD
from textmon.functions.statistics import (
    confidence,
    is_probability,
    ks_p_value,
    safe_divide,
)
from textmon.operators import drift
from textmon.operators.lookups import skew_safe_join
from textmon.operators.ordering import add_running_totals
from textmon.operators.windows import CHECK, ITEM, OTHER, RESET, CountWindow, has_role
from textmon.sources.workspace import checkpoint

MONITOR_KEYS = ("service", "replica_id")
RECORD_SCHEMA = (
    "record_id bigint, ts timestamp, service string, replica_id bigint, role string, "
    "probability double, label int"
)
STATISTIC_TYPES = {
    "n_predictions": "bigint",
    "n_positive": "bigint",
    "n_negative": "bigint",
    "positive_ratio": "double",
    "avg_confidence": "double",
    "confidence_std": "double",
    "n_low_confidence": "bigint",
}
BALANCED_RATIO = 0.5

# At this scale, the sum of a trillion squared confidences still fits in a decimal.
_FIXED_POINT_SCALE = 1e13


@dataclass(frozen=True)
class MonitorSettings:
    """Window size and alert thresholds for a prediction monitor.

    ``ratio_critical`` is checked first, so warnings only fire if ``ratio_warning`` is lower.
    """

    window_size: int = 1000
    low_confidence: float = 0.6
    alert_every: int = 100
    min_sample_size: int = drift.MIN_SAMPLE_SIZE
    ratio_critical: float = 0.2
    ratio_warning: float = 0.3
    significance: float = drift.SIGNIFICANCE

    @property
    def window(self) -> CountWindow:
        return CountWindow(MONITOR_KEYS, "record_id", self.window_size)


def to_monitor_records(feed: DataFrame) -> DataFrame:
    """Assign window roles to the feed. Only valid predictions keep their probability and label."""
    is_valid = (
        (F.col("kind") == "prediction")
        & is_probability("probability")
        & feed.label.isin(0, 1)
    )
    role = F.coalesce(
        F.when(is_valid, ITEM),
        map_lookup("kind", {"reset": RESET, "check": CHECK}),
        F.lit(OTHER),
    )
    payload = [
        F.when(is_valid, F.col(name)).alias(name) for name in ("probability", "label")
    ]
    return feed.select("record_id", "ts", *MONITOR_KEYS, role.alias("role"), *payload)


def compute_window_statistics(
    df: DataFrame, group_cols: Sequence[str], settings: MonitorSettings
) -> DataFrame:
    """Compute class balance and confidence statistics per group; all-null groups get zeros."""
    confidence_score = confidence("probability")
    n_predictions = F.count("probability")
    n_positive = F.count_if(F.col("label") == 1)
    return df.groupBy(*group_cols).agg(
        n_predictions.alias("n_predictions"),
        n_positive.alias("n_positive"),
        (n_predictions - n_positive).alias("n_negative"),
        safe_divide(n_positive, n_predictions).alias("positive_ratio"),
        F.coalesce(F.avg(confidence_score), F.lit(0.0)).alias("avg_confidence"),
        F.coalesce(F.stddev_pop(confidence_score), F.lit(0.0)).alias("confidence_std"),
        F.count_if(confidence_score < settings.low_confidence).alias(
            "n_low_confidence"
        ),
    )


def build_window_measures(settings: MonitorSettings) -> dict[str, Column]:
    """Build the measures that ``count_items`` must accumulate for ``add_window_statistics``.

    Confidences are summed as fixed-point integers, so subtracting running totals is exact.
    """
    confidence_score = F.coalesce(confidence("probability"), F.lit(0.0))
    scaled_confidence = (
        F.rint(confidence_score * _FIXED_POINT_SCALE).cast("long").cast("decimal(14,0)")
    )
    return {
        "positives": (has_role(ITEM) & (F.col("label") == 1)).cast("long"),
        "unsure": (has_role(ITEM) & (confidence_score < settings.low_confidence)).cast(
            "long"
        ),
        "units": scaled_confidence.cast("decimal(20,0)"),
        "squares": scaled_confidence * scaled_confidence,
    }


def add_window_statistics(
    windows: DataFrame, predictions: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Add window statistics from the predictions' running totals of ``build_window_measures``."""
    measure_cols = list(build_window_measures(settings))
    n = F.col("window_size")
    n_positive = F.col("positives")
    scaled_sum = F.col("units")
    scaled_std = F.sqrt((F.col("squares") * n - scaled_sum * scaled_sum).cast("double"))
    statistics = {
        "n_predictions": n,
        "n_positive": n_positive,
        "n_negative": n - n_positive,
        "positive_ratio": safe_divide(n_positive, n),
        "avg_confidence": safe_divide(scaled_sum.cast("double"), n)
        / _FIXED_POINT_SCALE,
        "confidence_std": safe_divide(scaled_std, n) / _FIXED_POINT_SCALE,
        "n_low_confidence": F.col("unsure"),
    }
    window_sums = settings.window.with_sums(windows, predictions, measure_cols)
    return window_sums.withColumns(statistics).drop(*measure_cols)


def find_low_confidence_predictions(
    counted_df: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Return every ``alert_every``-th prediction since the last reset, if its confidence is low."""
    predictions = counted_df.filter(has_role(ITEM)).withColumns(
        {
            "ordinal": F.col("seen_since_restart"),
            "confidence": confidence("probability"),
        }
    )
    is_sampled = F.col("ordinal") % settings.alert_every == 0
    return predictions.filter(
        is_sampled & (F.col("confidence") < settings.low_confidence)
    ).select("record_id", "ts", *MONITOR_KEYS, "ordinal", "confidence")


class OutputReference:
    """Reference distribution of the probabilities predicted by ``service`` on held-out data.

    Other services have no reference: they are assumed to be class-balanced and skip drift testing.
    """

    def __init__(
        self, probabilities: DataFrame, service: str = events.SENTIMENT_SERVICE
    ):
        self._service = service
        valid_df = probabilities.filter(is_probability("probability"))
        by_value = valid_df.groupBy(F.col("probability").alias("value"))
        self._counts = checkpoint(by_value.agg(F.count("*").alias("n")))
        positive_count = F.when(
            F.col("value") >= DECISION_THRESHOLD, F.col("n")
        ).otherwise(0)
        size, n_positive = self._counts.agg(F.sum("n"), F.sum(positive_count)).first()
        self.size = size or 0
        self.positive_ratio = n_positive / size if size else BALANCED_RATIO

    def covers_row(self) -> Column:
        return (F.col("service") == self._service) & F.lit(self.size > 0)

    def with_ratio_level(
        self, statistics: DataFrame, settings: MonitorSettings
    ) -> DataFrame:
        """Add ``reference_ratio`` and a severity ``level`` for the positive ratio's deviation."""
        expected_ratio = F.when(self.covers_row(), self.positive_ratio).otherwise(
            BALANCED_RATIO
        )
        deviation = F.abs(F.col("positive_ratio") - expected_ratio)
        level = (
            F.when(
                F.col("n_predictions") < settings.min_sample_size,
                drift.INSUFFICIENT_DATA,
            )
            .when(deviation >= settings.ratio_critical, "critical")
            .when(deviation >= settings.ratio_warning, "warning")
            .otherwise("ok")
        )
        return statistics.withColumns(
            {"reference_ratio": expected_ratio, "level": level}
        )

    def locate(self, predictions: DataFrame, spread_by: str = "record_id") -> DataFrame:
        """Filter to this service's predictions and join each to its reference CDF values."""
        values = predictions.filter(self.covers_row()).withColumn(
            "value", F.col("probability")
        )
        reference_cdf = drift.compute_reference_cdf(values, self._counts)
        return skew_safe_join(values, reference_cdf, ["value"], spread_by=[spread_by])

    def test_windows(
        self,
        windows: DataFrame,
        count_window: CountWindow,
        predictions: DataFrame,
        settings: MonitorSettings,
    ) -> DataFrame:
        """Test windows of counted predictions for drift, adding the ``with_drift_status`` columns."""
        # Look up the CDF once per prediction, before replicating it across overlapping windows.
        predictions_with_cdf = count_window.items_in(
            windows, self.locate(predictions, count_window.record_id)
        )
        samples = windows.join(
            compute_window_distances(predictions_with_cdf, ["window_id"]),
            "window_id",
            "left",
        )
        samples_with_size = samples.withColumn("sample_size", F.col("window_size"))
        return self.with_drift_status(samples_with_size, settings)

    def with_drift_status(
        self, samples: DataFrame, settings: MonitorSettings
    ) -> DataFrame:
        """Add ``p_value`` and ``status`` based on ``service``, ``sample_size`` and ``distance``."""
        is_too_small = F.col("sample_size") < settings.min_sample_size
        status = (
            F.when(~self.covers_row(), drift.NO_REFERENCE)
            .when(is_too_small, drift.INSUFFICIENT_DATA)
            .otherwise(drift.drift_status(F.col("p_value") < settings.significance))
        )
        return (
            samples.withColumn("distance", F.when(~is_too_small, F.col("distance")))
            .withColumn(
                "p_value", ks_p_value("distance", F.lit(self.size), "sample_size")
            )
            .withColumn("status", status)
        )


def compute_window_distances(
    predictions_with_cdf: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each window's KS ``distance`` to the reference.

    Requires ``window_size`` and the reference CDF columns from ``OutputReference.locate``.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy("value"))
    cdf_gaps = predictions_with_cdf.withColumn(
        "gap", drift.cdf_gap_to_reference(rank - 1, rank, F.col("window_size"))
    )
    return cdf_gaps.groupBy(*group_cols).agg(F.max("gap").alias("distance"))


def compute_period_distances(
    counts_with_cdf: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Like ``compute_window_distances``, but for groups of any size given as value counts ``n``."""
    cumulative_df = add_running_totals(
        counts_with_cdf, group_cols, ["value"], {"rank": F.col("n")}
    )
    cdf_gap = drift.cdf_gap_to_reference(
        F.col("rank") - F.col("n"), F.col("rank"), F.col("rank_total")
    )
    return cumulative_df.groupBy(*group_cols).agg(F.max(cdf_gap).alias("distance"))


def build_confidence_alerts(
    predictions: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Build alerts from the output of ``find_low_confidence_predictions``."""
    message = F.lit(events.LOW_CONFIDENCE_MESSAGE)
    threshold = F.lit(settings.low_confidence)
    return _build_alerts(
        predictions, F.lit("info"), message, "confidence", "confidence", threshold
    )


def build_ratio_alerts(levels: DataFrame) -> DataFrame:
    """Build alerts for the critical and warning rows from ``with_ratio_level``."""

    def format_percent(col_name: str) -> Column:
        # Scale first to round half to even; casting via decimal keeps the format locale-independent.
        return (
            (F.rint(F.col(col_name) * 100 * 100) / 100)
            .cast("decimal(5,2)")
            .cast("string")
        )

    message = F.format_string(
        "%s (%s%% vs %s%%)",
        map_lookup("level", events.RATIO_MESSAGES),
        format_percent("positive_ratio"),
        format_percent("reference_ratio"),
    )
    breaches = levels.filter(F.col("level").isin(*events.RATIO_MESSAGES))
    expected_ratio = F.col("reference_ratio")
    return _build_alerts(
        breaches,
        F.col("level"),
        message,
        "positive_ratio",
        "positive_ratio",
        expected_ratio,
    )


def build_drift_alerts(statuses: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Build alerts for the rows where ``with_drift_status`` detected drift."""
    drifted_df = statuses.filter(F.col("status") == drift.DRIFT_DETECTED)
    message = F.lit(events.OUTPUT_DRIFT_MESSAGE)
    threshold = F.lit(settings.significance)
    return _build_alerts(
        drifted_df, F.lit("critical"), message, "output_drift", "p_value", threshold
    )


def _build_alerts(
    df: DataFrame,
    level: Column,
    message: Column,
    metric: str,
    value_col: str,
    threshold: Column,
) -> DataFrame:
    return df.withColumns(
        {
            "level": level,
            "message": message,
            "metric": F.lit(metric),
            "value": F.col(value_col),
            "threshold": threshold,
        }
    )
