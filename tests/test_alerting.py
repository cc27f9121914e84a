"""Tests for streaming alerts driven by a rule table, using synthetic log lines."""

import functools
from collections import Counter
from datetime import timedelta

import pytest

from tests.support.odd_rows import START
from tests.support.streams import make_ordered_batches, polling
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    read_deduplicated_feed,
    collect_rows,
    write_table,
)
from textmon.operators.alert_rules import AlertRule
from textmon.operators.logs import Selector
from textmon.sources.rule_table import RuleEdit, RuleTable
from textmon.streaming.alerting import NOTIFICATIONS_SCHEMA, alert_notifications_stream
from textmon.streaming.alerting_sql import ALERT_NOTIFICATIONS
from textmon.streaming.runner import read_appended


def at(minutes):
    return START + timedelta(minutes=minutes)


def line(entry_id, minutes, text):
    return (entry_id, at(minutes), "/api", "stderr", text)


def make_alert_rule(text, minutes, limit=0, name=None):
    return AlertRule(name or text, Selector(contains={"line": text}), minutes, limit)


def sent(spark, out):
    return read_appended(spark, f"{out}/notifications", NOTIFICATIONS_SCHEMA)


def test_default_rules_and_edit_match_sql(spark, sample_dir, empty_dir):
    for data_dir in (sample_dir, empty_dir):
        notifications_df = alert_notifications_stream(spark, data_dir)
        assert_matches_sql(notifications_df, data_dir, ALERT_NOTIFICATIONS)


def test_matches_per_minute_evaluation_across_edits_batches_and_restarts(
    spark, feed, odd_dir, out
):
    initial_rules = [
        make_alert_rule("session", 3),
        make_alert_rule("/predict", 10, 2),
        make_alert_rule("reloaded", 5),
    ]
    edits = [
        RuleEdit(
            at(40),
            [make_alert_rule("/predict", 4, 1), make_alert_rule("up to date", 30, 2)],
            ["session"],
        ),
        RuleEdit(
            at(90.5),
            [
                make_alert_rule("session", 2),
                make_alert_rule("Predicted", 7, name="reloaded"),
            ],
        ),
    ]
    job = functools.partial(
        alert_notifications_stream, rules=initial_rules, planned_edits=edits
    )
    batches = make_ordered_batches(
        odd_dir, "container_logs", lambda row: row.ts.second == 0
    )
    result = feed(job, odd_dir, *batches)

    rules, prev_firing, expected = {rule.name: rule for rule in initial_rules}, {}, []
    entries = read_deduplicated_feed(odd_dir, "container_logs")
    for now in map(at, range(-1, 200)):
        for edit in edits:
            if edit.valid_from <= now < edit.valid_from + timedelta(minutes=1):
                remaining = {
                    name: rule
                    for name, rule in rules.items()
                    if name not in edit.removed
                }
                rules = remaining | {rule.name: rule for rule in edit.rules}
        firing = {}
        for rule in rules.values():
            start, text = (
                now - timedelta(minutes=rule.minutes),
                rule.selector.contains["line"],
            )
            matches = [
                e for e in entries if start < e.ts <= now and text in (e.line or "")
            ]
            counts = Counter(entry.container.removeprefix("/") for entry in matches)
            firing |= {
                (rule.name, name): n for name, n in counts.items() if n > rule.limit
            }
        expected += [
            (*series, now, "firing", firing[series])
            for series in firing.keys() - prev_firing
        ]
        expected += [
            (*series, now, "resolved", None) for series in prev_firing.keys() - firing
        ]
        prev_firing = firing
    assert_rows_equal(result, expected)
    assert_rows_equal(
        sent(spark, out), [row for row in expected if row[2] < entries[-1].ts]
    )


def test_running_stream_applies_rule_edits(spark, tmp_path, out):
    table = RuleTable(spark, out / "rules")
    settings = {"rules": [], "planned_edits": []}
    job = alert_notifications_stream
    with polling(spark, tmp_path, "container_logs", job, str(out), **settings) as (
        send_batch,
        _,
    ):
        send_batch(line(1, 0.5, "ERROR"), line(2, 2.5, "fine"))
        assert sent(spark, out).isEmpty()
        table.apply(RuleEdit(rules=[make_alert_rule("ERROR", 60)]))
        send_batch(line(3, 4.5, "fine"))
        assert_rows_equal(sent(spark, out), [("ERROR", "api", at(3), "firing", 1)])
        table.apply(RuleEdit(at(7), removed=["ERROR"]))
        send_batch(line(4, 9, "ERROR"))
        resolved_df = sent(spark, out).filter("state = 'resolved'")
        assert_rows_equal(resolved_df, [("ERROR", "api", at(7), "resolved", None)])


def test_emits_only_closed_minutes_and_late_data_does_not_change_them(
    spark, tmp_path, out
):
    def run(*lines, **settings):
        write_table(tmp_path, "container_logs", lines)
        rule_settings = {"rules": [make_alert_rule("ERROR", 3)], "planned_edits": []}
        notifications_df = alert_notifications_stream(
            spark, tmp_path, str(out), **rule_settings, **settings
        )
        return sorted(row[2:] for row in collect_rows(notifications_df))

    firing_row = (at(1), "firing", 1)
    assert run(line(1, 1, "ERROR"), line(2, 2, "fine")) == [
        firing_row,
        (at(4), "resolved", None),
    ]
    assert sent(spark, out).count() == 1
    late = line(3, 0.5, "ERROR")
    on_time = line(4, 2, "ERROR")
    assert run(late, on_time, feed_has_ended=True) == [
        firing_row,
        (at(5), "resolved", None),
    ]
    assert sent(spark, out).count() == 2


def test_rule_versions_are_contiguous_and_last_write_wins(spark, tmp_path):
    table = RuleTable(spark, tmp_path / "rules")
    for edit in (
        RuleEdit(rules=[make_alert_rule("a", 1), make_alert_rule("b", 1)]),
        RuleEdit(at(20), removed=["a"]),
        RuleEdit(at(10), [make_alert_rule("a", 2)]),
        RuleEdit(at(10), [make_alert_rule("a", 3)]),
        RuleEdit(removed=["b"]),
    ):
        table.apply(edit)
    versions_df = table.versions().select(
        "rule", "valid_from", "valid_until", "minutes"
    )
    assert_rows_equal(versions_df, [("a", None, at(10), 1), ("a", at(10), at(20), 3)])


@pytest.mark.parametrize(
    ("rules", "complaint"),
    [
        ([AlertRule("a", Selector(matches={"status": "("}), 5)], "regexp|[Uu]nclosed"),
        ([AlertRule("a", Selector(equals={"label": "spam"}), 5)], "CAST_INVALID_INPUT"),
        ([make_alert_rule("a", 0)], "a minute at least"),
        ([make_alert_rule("a", 1), make_alert_rule("a", 2)], "each rule once"),
    ],
)
def test_rejects_invalid_rule_edit(spark, tmp_path, rules, complaint):
    table = RuleTable(spark, tmp_path / "rules")
    with pytest.raises(Exception, match=complaint):
        table.apply(RuleEdit(rules=rules))
    assert table.is_new()
