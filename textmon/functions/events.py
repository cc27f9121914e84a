"""JSON log events written by the services and consumed by the log jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENT_SERVICE = "sentiment-api"
SPAM_SERVICE = "spam-api"

EVENT_VERSION = 1
PREDICTION = "prediction"
PREDICTION_STATS = "prediction_stats"
DRIFT_REPORT = "drift_report"
MONITORING_ALERT = "monitoring_alert"

ALERT_FIELDS = ("level", "message", "metric", "value", "threshold")
# Alert messages. Dashboards and alert rules search the logs for these strings.
LOW_CONFIDENCE_MESSAGE = "Low confidence prediction detected"
OUTPUT_DRIFT_MESSAGE = "Output distribution drift detected"
RATIO_MESSAGES = {
    "critical": "Prediction ratio critically different from reference",
    "warning": "Prediction ratio differs from reference",
}


def to_json_line(*fields: Column | str) -> Column:
    """Serialize the columns as a JSON object, keeping null fields and writing timestamps in UTC."""
    return F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )


def build_event_line(service: Column | str, event: str, **payload: object) -> Column:
    """Serialize an event as a JSON line. Service and payload values can be columns or literals."""
    fields = {"service": service, "event": event, "version": EVENT_VERSION, **payload}
    return to_json_line(*[F.lit(value).alias(name) for name, value in fields.items()])


def prediction_event(service: str, *fields: str) -> Column:
    """Build a ``prediction`` event from the named columns."""
    return build_event_line(
        service, PREDICTION, **{name: F.col(name) for name in fields}
    )


def statistics_event(**extra: Column) -> Column:
    """Build a ``prediction_stats`` event from a row of window statistics."""
    return build_event_line(
        F.col("service"),
        PREDICTION_STATS,
        replica_id=F.col("replica_id"),
        total_predictions=F.col("n_predictions"),
        positive_predictions=F.col("n_positive"),
        negative_predictions=F.col("n_negative"),
        positive_ratio=F.col("positive_ratio"),
        avg_confidence=F.col("avg_confidence"),
        confidence_std=F.col("confidence_std"),
        low_confidence_count=F.col("n_low_confidence"),
        **extra,
    )


def drift_report_event(threshold: float, **extra: Column) -> Column:
    """Build a ``drift_report`` event from a text drift report row."""
    return build_event_line(
        SENTIMENT_SERVICE,
        DRIFT_REPORT,
        replica_id=F.col("replica_id"),
        status=F.col("status"),
        p_value=F.col("p_value"),
        threshold=threshold,
        sample_size=F.col("sample_size"),
        detector_type="ks",
        **extra,
    )


def alert_event(**extra: Column) -> Column:
    """Build a ``monitoring_alert`` event from an alert table row."""
    payload = {name: F.col(name) for name in ("replica_id", *ALERT_FIELDS)}
    return build_event_line(F.col("service"), MONITORING_ALERT, **payload, **extra)
