"""Tests for selectors on raw and stored logs, and event value thresholds. Log lines are synthetic."""

import re
from datetime import timedelta

import pytest

from tests.support.odd_rows import START
from tests.support.tables import (
    assert_rows_equal,
    read_json_lines,
    collect_rows,
    write_table,
)
from textmon.jobs import build_job_arguments
from textmon.operators.alert_rules import AlertRule
from textmon.operators.logs import Selector
from textmon.plans import alerts, dashboards, log_queries, log_views
from textmon.plans.inputs import LogScope
from textmon.session import temporary_setting
from textmon.streaming.alerting import alert_notifications_stream

DRIFT_EVENT_FIELDS = (
    '"event": "drift_report", "service": "sentiment-api", "status": "drift_detected"'
)
LOG_LINES = [
    f'{{{DRIFT_EVENT_FIELDS}, "p_value": 0.001, "sample_size": 500}}',
    f'{{{DRIFT_EVENT_FIELDS}, "p_value": 0.01, "sample_size": 50}}',
    f'{{{DRIFT_EVENT_FIELDS}, "p_value": "0.001", "sample_size": 60.5}}',
    f'{{{DRIFT_EVENT_FIELDS}, "p_value": 1e-9, "detector_type": "ks"}}',
    f'{{{DRIFT_EVENT_FIELDS}, "p_value": 0.001',
    r'{"event": "drift\u005freport", "p_value": 0.5, "latency": 12}',
    '{"event": "prediction", "probability": 0.8}',
    '{"event": "prediction", "probability": 0.81}',
    '{"event": "prediction_stats", "avg_confidence": 0}',
    '{"event": "prediction_stats", "avg_confidence": 0.59}',
    None,
]


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def logs_dir(spark, tmp_path_factory):
    """Write the log lines to the raw table and the ``events`` store, line n with ID n at minute n."""
    base_dir = tmp_path_factory.mktemp("selectors")
    rows = [
        (entry_id, timestamp_at(entry_id), "/api", "stderr", line)
        for entry_id, line in enumerate(LOG_LINES)
    ]
    write_table(base_dir, "container_logs", rows * 2)
    log_views.log_store_load(spark, base_dir, str(base_dir))
    return str(base_dir)


def get_scan_pushdown(df, capsys):
    """Return the pushed filters and read schema of the Parquet scan."""
    with temporary_setting(
        df.sparkSession, "spark.sql.maxMetadataStringLength", "10000"
    ):
        df.explain("formatted")
    # A pushed filter may contain a newline.
    scan_match = re.search(
        r"PushedFilters: ((?s:.*?))\nReadSchema: (.*)", capsys.readouterr().out
    )
    return scan_match.groups()


@pytest.mark.parametrize(
    ("selector", "ids"),
    [
        (Selector({"event": "drift_report"}), [0, 1, 2, 3, 5]),
        (Selector({"detector": "ks"}), [3]),
        (Selector(below={"p_value": 0.01}), [0, 3]),
        (Selector(above={"p_value": 0.001}, below={"p_value": 0.5}), [1]),
        (Selector(above={"sample_size": 50}), [0]),
        (Selector(above={"sample_size": 50}, types={"sample_size": "number"}), [0, 2]),
        (Selector({"p_value": "0.001"}, types={"p_value": "string"}), [2]),
        (Selector({"event": "prediction"}, above={"probability": 0.8}), [7]),
        (Selector(above={"latency": 10}, types={"latency": "integer"}), [5]),
    ],
)
def test_selector_matches_same_entries_in_raw_and_stored_logs(
    spark, logs_dir, selector, ids
):
    for scope in (LogScope(), LogScope(store_dir=f"{logs_dir}/events")):
        matched_df = log_queries.log_search(spark, logs_dir, selector, ["event"], scope)
        assert sorted(row.entry_id for row in collect_rows(matched_df)) == ids


@pytest.mark.parametrize(
    ("job", "pushed", "reads_lines"),
    [
        (dashboards.drift_event_rates, "EqualTo(event,drift_report)", False),
        (log_queries.service_event_rates, "IsNotNull(event)", False),
        (log_queries.event_label_sets, "IsNotNull(event)", False),
        (dashboards.high_probability_events, "EqualTo(event,prediction)", True),
        (alerts.value_alert_episodes, "LessThan(p_value,0.5)", True),
    ],
)
def test_filters_on_stored_fields_are_pushed_down(
    spark, logs_dir, capsys, job, pushed, reads_lines
):
    result_df = job(
        spark, "no tables needed", scope=LogScope(store_dir=f"{logs_dir}/events")
    )
    filters, read_schema = get_scan_pushdown(result_df, capsys)
    assert pushed in filters and ("line:" in read_schema) == reads_lines
    assert_rows_equal(result_df, collect_rows(job(spark, logs_dir)))


def test_threshold_requires_numeric_field_and_is_configurable():
    with pytest.raises(ValueError, match="status has a bound"):
        Selector(above={"status": 1})
    job_args = build_job_arguments(
        log_queries.log_search, {"selector": {"below": {"value": 0.2}}}
    )
    assert job_args == {
        "selector": Selector({"event": "monitoring_alert"}, below={"value": 0.2})
    }


def test_value_rules_fire_same_alerts_in_batch_and_streaming(spark, logs_dir):
    episodes = [
        ("broad_drift", "api", timestamp_at(0), timestamp_at(8), "critical", 3),
        ("low_mean_confidence", "api", timestamp_at(9), timestamp_at(14), "warning", 1),
    ]
    assert_rows_equal(alerts.value_alert_episodes(spark, logs_dir), episodes)
    notifications_df = alert_notifications_stream(
        spark, logs_dir, rules=alerts.VALUE_RULES, planned_edits=[]
    )
    firing = [
        (rule, container, start, "firing", 1) for rule, container, start, *_ in episodes
    ]
    resolved = [
        (rule, container, end, "resolved", None)
        for rule, container, _, end, *_ in episodes
    ]
    assert_rows_equal(notifications_df, firing + resolved)


def test_alert_states_cover_time_range_and_only_new_alerts_notify(spark, logs_dir, out):
    rules = [AlertRule("drift", Selector({"event": "drift_report"}), minutes=1)]

    def get_line_counts(start, end):
        scope = LogScope(start, end, f"{logs_dir}/events")
        states_df = alerts.model_update_alert_states(
            spark, "no tables needed", str(out), rules, scope
        )
        return {row.evaluated_at: row.n_lines for row in collect_rows(states_df)}

    assert get_line_counts(timestamp_at(2.5), timestamp_at(6)) == {
        timestamp_at(3): 1,
        timestamp_at(4): None,
        timestamp_at(5): 1,
        timestamp_at(6): None,
    }
    assert len(read_json_lines(out / "notifications")) == 1
    assert get_line_counts(None, timestamp_at(1)) == {
        timestamp_at(0): 1,
        timestamp_at(1): 1,
    }
    assert get_line_counts(timestamp_at(8), None) == {
        timestamp_at(9): None,
        timestamp_at(10): None,
    }
    assert get_line_counts(timestamp_at(500), timestamp_at(502)) == {
        timestamp_at(501): None,
        timestamp_at(502): None,
    }
    assert get_line_counts(timestamp_at(500), None) == {}
