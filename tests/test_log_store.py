"""Tests for the log store, time range filters on log jobs, and retention. Log lines are synthetic."""

import re
from datetime import timedelta, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support.odd_rows import START
from tests.support.streams import (
    ONE_FILE_PER_BATCH,
    write_input_batches,
    make_out_of_order_batches,
)
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_table,
)
from textmon.functions.clock import MICROS_PER_HOUR, TimeRange, epoch_micros
from textmon.plans import alerts, dashboards, log_queries, log_views
from textmon.plans.inputs import LogScope
from textmon.sources import log_store
from textmon.sources.log_store import LogStore
from textmon.sources.tables import SCHEMAS
from textmon.streaming import logs, logs_sql

FIRST_HOUR = epoch_micros(START) // MICROS_PER_HOUR


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


def entry(entry_id, minutes, line="plain"):
    return (entry_id, timestamp_at(minutes), "api", "stdout", line)


def create_logs_df(spark, *entries):
    return spark.createDataFrame(list(entries), SCHEMAS["container_logs"])


def get_partition_hours(paths):
    """Return the sorted, distinct hour partitions of the paths as offsets from ``START``."""
    return sorted(
        {int(re.search(r"hour=(-?\d+)", str(path))[1]) - FIRST_HOUR for path in paths}
    )


def collect_entry_ids(df):
    return sorted(row.entry_id for row in collect_rows(df))


@pytest.fixture(scope="module")
def store_dir(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("store")
    log_views.log_store_load(spark, odd_dir, str(output_dir), deliveries=3)
    return f"{output_dir}/events"


def test_time_range_normalizes_time_zones_and_formats():
    ist_time = timestamp_at(60).astimezone(timezone(timedelta(hours=5.5)))
    equivalent_times = [
        timestamp_at(60),
        ist_time,
        ist_time.isoformat(),
        "2025-03-09T00:00",
        epoch_micros(timestamp_at(60)),
    ]
    assert len({TimeRange(end=time) for time in equivalent_times}) == 1
    assert TimeRange(timestamp_at(12.5), timestamp_at(47)).for_windows(
        30, step=10
    ) == TimeRange(timestamp_at(-10), timestamp_at(40))
    assert TimeRange().for_windows(5) == TimeRange()


def test_late_entry_is_read_from_its_event_time_partition(spark, tmp_path):
    store = LogStore(spark, tmp_path)
    store.load(
        create_logs_df(spark, *map(entry, [1, 2, 3, 4, 5], [0, 30, 60, 61, 500]))
    )
    store.load(create_logs_df(spark, entry(6, 59), entry(7, 501)))
    hour_df = store.read(TimeRange(timestamp_at(0), timestamp_at(60)))
    assert collect_entry_ids(hour_df) == [2, 3, 6] and get_partition_hours(
        hour_df.inputFiles()
    ) == [1]
    assert collect_entry_ids(store.read(TimeRange(start=timestamp_at(500)))) == [7]
    assert (
        collect_entry_ids(store.read(TimeRange(timestamp_at(200), timestamp_at(300))))
        == []
    )
    assert store.newest() == epoch_micros(timestamp_at(501))


@pytest.mark.parametrize("lookup", ["by filter", "by broadcast", "by shuffle"])
def test_overlapping_and_partial_loads_are_deduplicated(
    spark, tmp_path, monkeypatch, lookup
):
    if lookup != "by filter":
        monkeypatch.setattr("textmon.sources.hourly.MAX_PROBED_IDS", 0)
    if lookup == "by shuffle":
        monkeypatch.setattr("textmon.operators.lookups.MAX_BROADCAST_BYTES", 0)
    ids = [-(2**63), *range(18), 2**63 - 1]
    store = LogStore(spark, tmp_path)
    entries = [entry(entry_id, 10 * i) for i, entry_id in enumerate(ids)]
    store.load(create_logs_df(spark, *entries[::2], *entries[:3]))
    for _ in range(2):
        store.load(create_logs_df(spark, *entries, *entries))
        assert collect_entry_ids(store.read()) == ids


def test_bloom_filters_exclude_files_without_entry_id(spark, store_dir):
    store = LogStore(spark, store_dir)
    file_glob = f"{store_dir}/*/*.parquet"
    target_id = collect_entry_ids(store.read())[1000]
    probes = duckdb.sql(
        f"FROM parquet_bloom_probe('{file_glob}', 'entry_id', {target_id}::BIGINT)"
    )
    excluded = [is_excluded for *_, is_excluded in probes.fetchall()]
    assert excluded.count(False) == 1 < len(excluded)
    assert (
        collect_entry_ids(store.find([target_id, 10**15])) == [target_id]
        and store.find([]).isEmpty()
    )


@pytest.mark.parametrize(
    ("job", "time", "hours"),
    [
        (log_queries.log_search, "ts", [2]),
        (dashboards.high_probability_events, "ts", [2]),
        (dashboards.api_calls_by_status, "window_end", [2]),
        (dashboards.model_updater_activity, "window_end", [2]),
        (dashboards.ui_sessions, "window_end", [2]),
        (dashboards.drift_event_rates, "window_end", [1, 2]),
        (dashboards.mean_value_series, "window_end", [1, 2]),
        (dashboards.prediction_volume_series, "window_end", [1, 2]),
        (log_queries.service_event_rates, "window_end", [1, 2]),
        (log_queries.event_field_means, "window_end", [1, 2]),
        (alerts.monitoring_alert_rules, "evaluated_at", None),
    ],
)
def test_time_range_query_matches_full_scan_and_prunes_partitions(
    spark, odd_dir, store_dir, job, time, hours
):
    start = timestamp_at(60.5)
    end = timestamp_at(114.5)
    expected = [
        row
        for row in collect_rows(job(spark, odd_dir))
        if start < getattr(row, time) <= end
    ]
    result_df = job(spark, "no tables needed", scope=LogScope(start, end, store_dir))
    assert_rows_equal(result_df, expected)
    assert expected and (
        hours is None or get_partition_hours(result_df.inputFiles()) == hours
    )


@pytest.mark.parametrize(
    "job", [dashboards.drift_report_listing, dashboards.low_confidence_listing]
)
def test_listing_rows_are_numbered_within_time_range(spark, odd_dir, store_dir, job):
    expected_df = job(spark, odd_dir).filter(
        (F.col("ts") > timestamp_at(60)) & (F.col("ts") <= timestamp_at(120))
    )
    for source in (None, store_dir):
        listing_df = job(
            spark, odd_dir, scope=LogScope(timestamp_at(60), timestamp_at(120), source)
        )
        assert_rows_equal(
            listing_df.drop("position"), collect_rows(expected_df.drop("position"))
        )
        assert (
            max(
                collect_rows(listing_df), key=lambda row: (row.ts, row.entry_id)
            ).position
            == 1
        )


def test_tiles_show_latest_value_in_time_range(spark, tmp_path):
    entry_offsets = enumerate([1, 50, 70, 200])
    rows = [
        (entry_id, timestamp_at(minutes), "/spam-api", "stdout", "Predicted spam")
        for entry_id, minutes in entry_offsets
    ]
    write_table(tmp_path, "container_logs", rows)

    def get_tiles(start, end):
        return dashboards.dashboard_status_tiles(
            spark, tmp_path, LogScope(timestamp_at(start), timestamp_at(end))
        )

    assert_rows_equal(
        get_tiles(90, 100), [("predictions", "spam-api", timestamp_at(100), 2, "green")]
    )
    assert_rows_equal(
        get_tiles(120, 180),
        [("predictions", "spam-api", timestamp_at(129), 1, "green")],
    )
    assert_rows_equal(get_tiles(129, 180), [])


def test_dashboard_view_reads_from_store_without_source_tables(
    spark, odd_dir, store_dir
):
    ranges = log_views.ChartRanges(services=5, operations=20)
    view_df = log_views.dashboard_view(
        spark, "no tables needed", timestamp_at(128), store_dir, ranges
    )
    assert get_partition_hours(view_df.inputFiles()) == [2, 3]
    assert_rows_equal(
        view_df,
        collect_rows(
            log_views.dashboard_view(spark, odd_dir, timestamp_at(128), ranges=ranges)
        ),
    )
    with pytest.raises(FileNotFoundError):
        log_views.dashboard_view(
            spark, odd_dir, timestamp_at(128), f"{store_dir}-misspelt"
        )


def test_retention_handles_out_of_order_batches_and_restarts(feed, sample_dir):
    retained_df = feed(
        logs.log_retention_stream,
        sample_dir,
        *make_out_of_order_batches(sample_dir, "container_logs"),
    )
    assert_matches_sql(retained_df, sample_dir, logs_sql.RETAINED_VOLUMES)


def test_expired_partitions_are_deleted_and_not_recreated(spark, tmp_path, out):
    event = '{"event": 1, "note": "é"}'
    batches = [
        [entry(1, 10), entry(2, 70), entry(3, 121, None)],
        [entry(4, 240, event)],
        [
            entry(1, 10),
            entry(5, 120),
            entry(3, 121, None),
            entry(6, 130, ""),
            entry(6, 130, ""),
        ],
    ]
    write_input_batches(tmp_path, "container_logs", batches)
    retained_df = logs.log_retention_stream(
        spark, tmp_path, str(out), ONE_FILE_PER_BATCH, retention_hours=2
    )
    last_hour_row = (
        "api",
        timestamp_at(240),
        1,
        1,
        len(event) + 1,
        timestamp_at(240),
        timestamp_at(240),
    )
    assert_rows_equal(
        retained_df,
        [
            ("api", timestamp_at(180), 2, 0, 0, timestamp_at(121), timestamp_at(130)),
            last_hour_row,
        ],
    )
    assert get_partition_hours(out.glob("events/hour=*")) == [3, 4]
    assert not (out / "checkpoint/state").exists()


def test_expired_partitions_from_previous_run_are_hidden_and_reported(spark, tmp_path):
    store = LogStore(spark, tmp_path)
    store.load(create_logs_df(spark, entry(1, 10)))
    log_store._written_hours.clear()
    store.load(create_logs_df(spark, entry(2, 70), entry(3, 130)))
    store.expire(timestamp_at(120))
    store.expire(timestamp_at(0))
    assert collect_entry_ids(store.read()) == [3]
    assert get_partition_hours(Path(tmp_path).glob("hour=*")) == [
        1,
        3,
    ] and get_partition_hours(store.left_over()) == [1]
