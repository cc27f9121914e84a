"""Tests that incremental batch jobs are idempotent and recover from interruptions."""

import random
from datetime import timedelta

import pytest

from tests.support.tables import (
    assert_matches_sql,
    read_json_lines,
    collect_rows,
    read_table_rows,
    write_table,
)
from textmon.operators.alert_rules import AlertRule
from textmon.operators.logs import Selector
from textmon.plans import alerts, health, health_sql, releases, releases_sql
from textmon.sources.tables import SCHEMAS, read_table
from textmon.sources.upserts import UpsertTable


def stop(*_):
    raise InterruptedError


def test_refresh_updates_stale_rows_exactly_once_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("textmon.sources.upserts.commit_manifest", stop)
        releases.model_refresh(spark, odd_dir, str(tmp_path))
    refreshed_df = releases.model_refresh(spark, odd_dir, str(tmp_path))
    assert_matches_sql(refreshed_df, odd_dir, releases_sql.MODEL_REFRESH)
    updated_ids = sorted(
        row.deployment_id
        for row in collect_rows(refreshed_df)
        if row.action == "updated"
    )
    rerun_df = releases.model_refresh(spark, odd_dir, str(tmp_path))
    assert rerun_df.filter("action = 'updated'").isEmpty()

    table = UpsertTable(
        spark, f"{tmp_path}/deployments", SCHEMAS["deployments"], ["deployment_id"]
    )
    stored = set(collect_rows(table.read()))
    original = set(read_table_rows(odd_dir, "deployments"))
    assert len(stored) == len(original)
    assert sorted(row.deployment_id for row in stored - original) == updated_ids
    assert all(row.downloaded_at.endswith("+00:00") for row in stored - original)
    assert (
        sorted(n["deployment_id"] for n in read_json_lines(tmp_path / "reload_notices"))
        == updated_ids
    )


def test_log_upsert_handles_overlapping_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    logs = read_table_rows(odd_dir, "container_logs")
    random.Random(0).shuffle(logs)
    for name, rows in (("a", logs[:2000]), ("b", logs[1500:])):
        write_table(tmp_path / name, "container_logs", rows)

    def load_batch(name):
        health.upsert_log_batch(
            read_table(spark, f"{tmp_path}/{name}", "container_logs"), output_dir
        )

    output_dir = f"{tmp_path}/out"
    load_batch("b")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("textmon.sources.upserts.commit_manifest", stop)
        load_batch("a")
    load_batch("a")
    load_batch("b")
    health_df = health.get_health_table(spark, output_dir).read()
    assert_matches_sql(health_df, odd_dir, health_sql.SERVICE_HOURLY_ROLLUP)


def test_alert_rule_notifies_only_on_transition_to_firing(spark, odd_dir, tmp_path):
    states = collect_rows(
        alerts.model_update_alert_states(spark, odd_dir, str(tmp_path))
    )
    firing = {(row.rule, row.evaluated_at) for row in states if row.state == "firing"}
    transitions = [
        (rule, ts)
        for rule, ts in firing
        if (rule, ts - timedelta(minutes=1)) not in firing
    ]
    notifications = [
        (n["rule"], n["started_at"][:16])
        for n in read_json_lines(tmp_path / "notifications")
    ]
    assert sorted(notifications) == sorted(
        (rule, ts.isoformat()[:16]) for rule, ts in transitions
    )
    assert len(transitions) < len(firing)


def test_evaluates_custom_alert_rule(spark, odd_dir):
    rule = AlertRule(
        "errors", Selector(matches={"line": r'.*" 5\d\d X'}), minutes=2, limit=1
    )
    evaluations = collect_rows(
        alerts.monitoring_alert_rules(spark, odd_dir, rules=[rule])
    )
    error_logs = {
        r
        for r in read_table_rows(odd_dir, "container_logs")
        if (r.line or "").endswith("500 X")
    }
    assert sum(row.n_entries for row in evaluations) == 2 * len(error_logs) > 0
    assert all((row.state == "firing") == (row.n_entries > 1) for row in evaluations)
