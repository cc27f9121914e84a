"""Boundary tests for each rule, using small synthetic tables and hand-computed results."""

import json
import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.support.tables import assert_rows_equal, collect_rows, write_table
from textmon.operators.logs import Selector
from textmon.operators.monitors import MonitorSettings
from textmon.plans import (
    alerts,
    corpus,
    dashboards,
    evaluation,
    health,
    log_queries,
    monitoring,
    releases,
)
from textmon.streaming import logs

API = "sentiment-api"
SPAM = "spam-api"
UPDATER = "deployment-spam-model-updater-1"
SMALL_WINDOW = MonitorSettings(window_size=2, alert_every=2, min_sample_size=2)
LOW_CONFIDENCE_MESSAGE = "Low confidence prediction detected"


def timestamp_at(minutes):
    """Offset the base time by ``minutes``. Minute 2 is midnight, so windows and episodes span days."""
    return datetime(2025, 3, 3, 23, 58, tzinfo=UTC) + timedelta(minutes=minutes)


def make_event_line(name, **fields):
    return json.dumps({"service": API, "event": name, **fields})


LOW_CONFIDENCE_LINE = make_event_line(
    "monitoring_alert", level="info", message=LOW_CONFIDENCE_MESSAGE, value=0.1
)
LOG_LINES = [
    (
        0,
        API,
        make_event_line(
            "drift_report", status="drift_detected", p_value=0.01, sample_size=50
        ),
    ),
    (
        5,
        API,
        make_event_line(
            "drift_report", status="drift_detected", p_value="n/a", sample_size=1.5
        ),
    ),
    (0, API, make_event_line("prediction", probability=0.8, sentiment="positive")),
    (0.5, API, make_event_line("prediction", probability=1, latency=12)),
    (1, API, LOW_CONFIDENCE_LINE),
    (
        1,
        API,
        make_event_line("prediction_stats", avg_confidence="n/a", confidence_std=0.25),
    ),
    (1, SPAM, '"POST /predict HTTP/1.1" 200 OK'),
    (1.01, SPAM, '"POST /predict HTTP/1.1" 307 Redirect'),
    (0, SPAM, "Predicted spam for a text"),
    (2, UPDATER, "Local spam_model is up to date"),
    (2.5, UPDATER, "spam-api reloaded successfully"),
    (0.1, "ui", "New user session started"),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    train = [("", 1), ("😀b", 1), ("😀b", 0), ("abcd", 1), ("x" * 12, 1), (None, 2)]
    reviews = [("train", *row) for row in train] + [
        ("test", "t", n) for n in (1, 1, 0, None)
    ]
    write_table(data_dir, "reviews", [(n, *row) for n, row in enumerate(reviews)])
    write_table(
        data_dir, "messages", [(7, "train", "a", "Spam"), (3, "train", "a", "Spam")]
    )

    # Review 6 is scored twice, and review 99 does not exist.
    scores = [(6, 0.1), (6, 0.9), (7, 0.5), (8, 0.2), (99, math.nan)]
    scores = [(n, "sentiment", "production", *row) for n, row in enumerate(scores)]
    write_table(data_dir, "holdout_scores", scores)

    events = [0.9, 0.6, "check", "reset", "check", 1.0, math.nan, 0.25, 0.5]
    records = [
        (x, None, None) if x == str(x) else ("prediction", x, int(x > 0.4))
        for x in events
    ]
    feed = [(n, timestamp_at(0), API, 1, *record) for n, record in enumerate(records)]
    write_table(data_dir, "monitor_feed", [*feed, feed[0]][::-1])

    lines = [
        (n, timestamp_at(m), f"/{name}", "stdout", line)
        for n, (m, name, line) in enumerate(LOG_LINES)
    ]
    write_table(data_dir, "container_logs", lines * 2)

    batches = [
        (1, 1, 4.0, 1),
        (1, 3, 0.0, 1),
        (2, 2, 1.0, 1),
        (2, 9, math.nan, 9),
        (3, 0, 1.0, 0),
    ]
    runs = [
        ("a", 1, 3000, {"stage": "eval", "note": "production"}, None),
        ("b", 1, 2000, {"stage": "eval", "Not-PRODUCTION": None}, None),
        ("c", 1, 2000, {"stage": "eval", "labels": "production"}, batches),
    ]
    write_table(data_dir, "tracking_runs", runs)
    deployments = [
        (1, 1, API, "c", 2000, None),
        (2, 1, API, "a", 3000, "2025-03-04T01:30:00.9+02:00"),
        (3, 1, SPAM, None, None, None),
    ]
    write_table(data_dir, "deployments", deployments)
    return str(data_dir)


MODEL_KEY = ("sentiment", "production")
# Each example is (job, filter applied to its result, expected rows).
EXAMPLES = [
    (
        corpus.corpus_data_checks,
        "split = 'train'",
        [
            ("reviews", "train", 6, 1, 0, 1, 1, False),
            ("messages", "train", 2, 0, 0, 2, 2, False),
        ],
    ),
    (corpus.unknown_spam_labels, "true", [("Spam", 2, 3)]),
    (
        corpus.duplicate_counts,
        "corpus = 'reviews'",
        [("reviews", "train", 6, 0, 1, 1), ("reviews", "test", 4, 1, 3, 1)],
    ),
    (
        corpus.label_distribution,
        "split = 'test'",
        [("reviews", "test", "1", 2, 2 / 3), ("reviews", "test", "0", 1, 1 / 3)],
    ),
    (corpus.split_profile, "true", [(6, 4, 4, 1, 2, 1, 42)]),
    (corpus.label_previews, "true", [(1, 0, ""), (0, 2, "😀b")]),
    (
        corpus.length_summary,
        "n_texts = 5",
        [("reviews", "train", 5, 4.0, math.sqrt(22), 0, 2.0, 2.0, 4.0, 12)],
    ),
    (
        corpus.length_box_by_label,
        "label = 1",
        [(1, 4, 4.5, 0, 0.0, 1.5, 3.0, 6.0, 12.0, 12)],
    ),
    (
        corpus.length_histogram,
        "n_texts > 0",
        [
            (0, 0.0, 0.24, 1),
            (8, 1.92, 2.16, 2),
            (16, 3.84, 4.08, 1),
            (49, 11.76, 12.0, 1),
        ],
    ),
    (corpus.length_outliers, "true", [(4, 12, -1.0, 7.0, 20.0)]),
    (evaluation.majority_baseline, "true", [("sentiment", 1, 3, 2 / 3, 0.8)]),
    (
        evaluation.confusion_matrices,
        "true",
        [
            (*MODEL_KEY, 0, 0, 1),
            (*MODEL_KEY, 0, 1, 0),
            (*MODEL_KEY, 1, 0, 1),
            (*MODEL_KEY, 1, 1, 1),
        ],
    ),
    (
        evaluation.class_report,
        "class_name IN ('1', 'weighted')",
        [
            (*MODEL_KEY, "1", 1.0, 0.5, 2 / 3, 2, 2 / 3),
            (*MODEL_KEY, "weighted", 5 / 6, 2 / 3, 2 / 3, 3, 2 / 3),
        ],
    ),
    (
        evaluation.threshold_sweep,
        "threshold_percent IN (50, 55)",
        [
            (*MODEL_KEY, 50, 2, 0, 0, 1, 1.0, 1.0, 1.0, 1.0),
            (*MODEL_KEY, 55, 1, 0, 1, 1, 2 / 3, 1.0, 0.5, 2 / 3),
        ],
    ),
    (evaluation.quality_gate, "true", [(*MODEL_KEY, 4, 5, 1, 1, 2 / 3, 2 / 3, False)]),
    (
        dashboards.drift_event_rates,
        "true",
        [(API, "drift_detected", timestamp_at(m), 1, 1 / 300) for m in range(10)],
    ),
    (
        dashboards.prediction_volume_series,
        "true",
        [(SPAM, timestamp_at(m), 1, 1 / 300 if m < 5 else None) for m in range(60)],
    ),
    (
        dashboards.mean_value_series,
        "n_values = 1",
        [
            (API, "probability", timestamp_at(0), 1, 0.8),
            (API, "probability", timestamp_at(5), 1, 1.0),
        ],
    ),
    (
        dashboards.api_calls_by_status,
        "true",
        [(SPAM, "ok", timestamp_at(1), 1), (SPAM, "error", timestamp_at(2), 1)],
    ),
    (
        dashboards.model_updater_activity,
        "true",
        [
            ("spam", UPDATER, timestamp_at(2), 1, 0),
            ("spam", UPDATER, timestamp_at(12), 0, 1),
        ],
    ),
    (
        dashboards.high_probability_events,
        "true",
        [(3, timestamp_at(0.5), API, API, 1.0)],
    ),
    (
        dashboards.drift_report_listing,
        "true",
        [
            (1, 1, timestamp_at(5), API, "drift_detected", None, None),
            (2, 0, timestamp_at(0), API, "drift_detected", 0.01, 50),
        ],
    ),
    (
        dashboards.low_confidence_listing,
        "true",
        [(API, 1, 4, timestamp_at(1), API, LOW_CONFIDENCE_LINE)],
    ),
    (
        dashboards.dashboard_status_tiles,
        "true",
        [
            ("drift", API, timestamp_at(5), 1, "red"),
            ("predictions", SPAM, timestamp_at(5), 1, "green"),
            ("low_confidence", API, timestamp_at(5), 1, "yellow"),
        ],
    ),
    (
        log_queries.log_search,
        "true",
        [
            (
                4,
                timestamp_at(1),
                API,
                API,
                "info",
                LOW_CONFIDENCE_MESSAGE,
                None,
                0.1,
                None,
            )
        ],
    ),
    (
        log_queries.service_event_rates,
        "n_events > 1",
        [(API, "prediction", timestamp_at(m), 2, 2 / 300) for m in range(1, 5)],
    ),
    (
        log_queries.event_field_means,
        "n_values > 1",
        [(API, timestamp_at(m), 2, 0.9) for m in range(1, 5)],
    ),
    (
        alerts.monitoring_alert_rules,
        "n_entries > 1",
        [
            ("multiple_drift_events", API, timestamp_at(m), "critical", 2, "ok")
            for m in range(5, 10)
        ],
    ),
    (
        alerts.model_update_alert_states,
        "state != 'no_data'",
        [("spam_model_updated", timestamp_at(3), 1, "firing")],
    ),
    (
        health.service_hourly_rollup,
        "true",
        [
            (API, timestamp_at(2), 0, 0, 2, 0.9, 1, 1),
            (API, timestamp_at(62), 0, 0, 0, None, 0, 1),
            (SPAM, timestamp_at(2), 2, 1, 0, None, 0, 0),
        ],
    ),
    (
        releases.latest_production_runs,
        "true",
        [(1, "eval", "b", 2000, datetime.fromtimestamp(2, UTC), 2, True)],
    ),
    (
        releases.stale_deployments,
        "true",
        [(2, "b", "1970-01-01 00:00:02 UTC", "ahead", "2025-03-03 23:30:00 UTC")],
    ),
    (
        releases.model_refresh,
        "true",
        [
            (1, "up_to_date", "c", 2000),
            (2, "updated", "b", 2000),
            (3, "no_run", None, None),
        ],
    ),
    (
        releases.epoch_history,
        "true",
        [("c", 1, 2, 4, 1.0, 0.5), ("c", 2, 1, 2, 1.0, 0.5)],
    ),
    (releases.best_epochs, "true", [("c", 2, 1, 0.5)]),
    (
        logs.log_ingest_stream,
        "entry_id = 1",
        [
            (
                1,
                timestamp_at(5),
                API,
                "stdout",
                API,
                "drift_report",
                "drift_detected",
                *[None] * 6,
            )
        ],
    ),
    (
        logs.prediction_rate_stream,
        "rate_1m > 0",
        [
            (API, timestamp_at(0), 1, 1 / 300, 1 / 60, 0.8),
            (API, timestamp_at(1), 2, 2 / 300, 1 / 60, 0.9),
        ],
    ),
    (logs.ui_sessions_stream, "true", [(timestamp_at(1), 1)]),
    (
        logs.alert_episodes_stream,
        "severity = 'warning'",
        [
            ("drift_detected", API, timestamp_at(0), timestamp_at(10), "warning", 1),
            (
                "low_confidence_sentiment",
                API,
                timestamp_at(1),
                timestamp_at(6),
                "warning",
                1,
            ),
        ],
    ),
]


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example[0].__name__)
def test_job(spark, tables, example):
    job, condition, expected = example
    assert_rows_equal(job(spark, tables).filter(condition), expected)


MONITOR_EXAMPLES = {
    monitoring.prediction_window_stats: [(API, 1, 2, 1, 1, 0.5, 0.25, 0.25, 2)],
    monitoring.prediction_stats_history: [
        (2, timestamp_at(0), API, 1, 2, 2, 0, 1.0, 0.5, 0.3, 1),
        (4, timestamp_at(0), API, 1, 0, 0, 0, 0.0, 0.0, 0.0, 0),
    ],
    monitoring.low_confidence_alerts: [
        (1, timestamp_at(0), API, 1, 2, 0.2),
        (7, timestamp_at(0), API, 1, 2, 0.5),
    ],
    monitoring.recent_alerts: [(API, 1, 1, 7, timestamp_at(0), 0.5, True)],
    monitoring.positive_ratio_alerts: [(API, 1, 2, 0.5, 0.5, "ok")],
}


@pytest.mark.parametrize("job", MONITOR_EXAMPLES)
def test_monitor_job(spark, tables, job):
    assert_rows_equal(job(spark, tables, settings=SMALL_WINDOW), MONITOR_EXAMPLES[job])


def test_log_queries_support_arbitrary_event_fields(spark, tables):
    selector = Selector(equals={"event": "prediction"}, types={"latency": "integer"})
    result = log_queries.log_search(spark, tables, selector, ["sentiment", "latency"])
    assert_rows_equal(result.drop("ts"), [(2, "positive", None), (3, None, 12)])
    for field, mean in (("confidence_std", 0.25), ("latency", 12)):
        means = collect_rows(
            log_queries.event_field_means(spark, tables, Selector(), field)
        )
        assert [row.mean_value for row in means] == [mean] * 5


def test_null_counts_distinguish_nulls_from_empty_strings(spark, tmp_path):
    reviews = [(1, "train", None, 1), (2, "train", "", None), (3, "train", None, None)]
    write_table(tmp_path, "reviews", reviews)
    write_table(tmp_path, "messages", [(1, "test", "null", None), (2, "test", " ", "")])
    counts = collect_rows(corpus.corpus_null_counts(spark, tmp_path))
    assert sorted(row[1:] for row in counts) == [
        ("test", 2, "label", 1),
        ("test", 2, "message_id", 0),
        ("test", 2, "text", 0),
        ("train", 3, "label", 2),
        ("train", 3, "review_id", 0),
        ("train", 3, "text", 2),
    ]
