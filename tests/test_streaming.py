"""Streaming job tests. Each stream is fed several batches, interrupted mid-batch, and resumed."""

import functools
import itertools
import json
import random
from collections import Counter, defaultdict, deque
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.brute_force import (
    OutputDriftOracle,
    PackagedModel,
    TextDriftOracle,
    read_valid_requests,
)
from tests.support.odd_rows import START
from tests.support.streams import (
    make_out_of_order_batches,
    make_ordered_batches,
    polling,
    read_state_store,
)
from tests.support.tables import (
    assert_matches_sql,
    assert_rows_equal,
    read_deduplicated_feed,
    read_json_lines,
    collect_rows,
    read_table_rows,
    write_table,
)
from textmon.models.registry import ModelRegistry
from textmon.models.sentiment import SentimentModel
from textmon.operators.monitors import MonitorSettings
from textmon.plans import dashboards, dashboards_sql, monitoring_sql
from textmon.sources.tables import SCHEMAS
from textmon.streaming import (
    logs,
    logs_sql,
    monitors,
    released,
    services,
    serving,
    text_drift,
)
from textmon.streaming.runner import StreamOptions


def test_sentiment_serving(spark, feed, odd_dir, out):
    model = PackagedModel(odd_dir)
    valid_requests = read_valid_requests(odd_dir, "sentiment-api")
    result = feed(
        serving.sentiment_serve_stream,
        odd_dir,
        *make_out_of_order_batches(odd_dir, "api_requests"),
    )
    assert_rows_equal(
        result,
        [
            (r.request_id, r.ts, r.replica_id, *model.answer(t))
            for r, t in valid_requests
        ],
    )
    assert_rows_equal(
        [event.values() for event in read_json_lines(out / "events")],
        [
            ("sentiment-api", "prediction", 1, *model.answer(text))
            for _, text in valid_requests
        ],
    )
    predict_requests = [
        request
        for request in brute_force.read_service_requests(odd_dir, "sentiment-api")
        if request.endpoint == "/predict"
    ]
    rejected = [
        (r.request_id, r.body)
        for r in predict_requests
        if brute_force.extract_request_text(r) is None
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine").select("request_id", "body"), rejected
    )


def test_serving_with_monitors(feed, odd_dir, out):
    model, expected = PackagedModel(odd_dir), []
    for replica, buffer in brute_force.replay_buffers(odd_dir, 1000)[0].items():
        predictions = [model.answer(text) for _, text in buffer]
        confidences = [2 * abs(probability - 0.5) for probability, _, _ in predictions]
        mean = sum(confidences) / max(len(predictions), 1)
        n_low = sum(c < 0.6 for c in confidences)
        expected.append(
            (
                replica,
                len(predictions),
                sum(label for _, label, _ in predictions),
                mean,
                n_low,
            )
        )
    batches = make_out_of_order_batches(odd_dir, "api_requests")
    assert_rows_equal(
        feed(serving.serve_and_monitor_stream, odd_dir, *batches), expected
    )
    assert len(read_json_lines(out / "events")) == len(
        read_valid_requests(odd_dir, "sentiment-api")
    )


def test_text_buffers(feed, odd_dir):
    expected = [
        (replica, position, request.request_id, text, len(buffer))
        for replica, buffer in brute_force.replay_buffers(odd_dir, 500)[0].items()
        for position, (request, text) in enumerate(buffer, start=1)
    ]
    batches = make_out_of_order_batches(odd_dir, "api_requests")
    assert_rows_equal(feed(text_drift.text_buffer_stream, odd_dir, *batches), expected)


def test_scheduled_drift_checks(feed, odd_dir, out):
    oracle = TextDriftOracle(odd_dir)
    expected = [
        (check.request_id, check.ts, check.replica_id, *oracle.report(buffer))
        for check, buffer in brute_force.replay_buffers(odd_dir, 500)[1]
    ]
    batches = make_ordered_batches(
        odd_dir, "api_requests", lambda row: row.endpoint == "/monitoring/drift"
    )
    assert_rows_equal(
        feed(text_drift.scheduled_drift_stream, odd_dir, *batches), expected
    )
    assert len(read_json_lines(out / "events")) == len(expected)


def test_monitor_statistics_from_bounded_state(spark, feed, odd_dir, out):
    result = feed(
        monitors.prediction_monitor_stream,
        odd_dir,
        *make_out_of_order_batches(odd_dir, "monitor_feed"),
    )
    assert_matches_sql(result, odd_dir, monitoring_sql.PREDICTION_WINDOW_STATS)
    assert (
        read_state_store(spark, out, 2)
        .filter("size(value.groupState.record_id) > 1001")
        .isEmpty()
    )


def test_low_confidence_alerts(feed, odd_dir, out):
    replica_records = [
        r
        for r in read_deduplicated_feed(odd_dir, "monitor_feed")
        if r[2:4] == ("sentiment-api", 1)
    ]
    alert_check_ids = {
        record.record_id
        for record in list(filter(brute_force.is_prediction, replica_records))[99::100]
    }
    batches = make_ordered_batches(
        odd_dir, "monitor_feed", lambda row: row.record_id in alert_check_ids
    )
    result = feed(monitors.low_confidence_alert_stream, odd_dir, *batches)
    assert_matches_sql(result, odd_dir, monitoring_sql.LOW_CONFIDENCE_ALERTS)
    fields = ("event", "level", "message", "metric", "threshold", "value")
    alert = (
        "monitoring_alert",
        "info",
        "Low confidence prediction detected",
        "confidence",
        0.6,
    )
    events = [
        [event[field] for field in fields] for event in read_json_lines(out / "events")
    ]
    assert_rows_equal(
        events, [(*alert, row.confidence) for row in collect_rows(result)]
    )


def test_monitor_checks(feed, odd_dir, out):
    oracle, expected = OutputDriftOracle(odd_dir), []
    for check, window in brute_force.replay_monitors(odd_dir)[1]:
        status, _, p_value = oracle.test(check.service, window)
        level = oracle.ratio_level(check.service, window)
        expected.append(
            (check.record_id, *check[2:4], len(window), level, status, p_value)
        )
    batches = make_ordered_batches(
        odd_dir, "monitor_feed", lambda row: row.kind == "check"
    )
    assert_rows_equal(feed(monitors.monitor_checks_stream, odd_dir, *batches), expected)
    assert len(read_json_lines(out / "events")) == len(expected)
    n_alerts = sum(
        row.count("critical") + row.count("drift_detected") for row in expected
    )
    assert len(read_json_lines(out / "alerts")) == n_alerts > 0


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (monitors.low_confidence_alert_stream, "prediction"),
        (monitors.monitor_checks_stream, "check"),
    ],
)
def test_late_records_are_quarantined(spark, odd_dir, tmp_path, job, kind):
    (tmp_path / "holdout_scores.parquet").symlink_to(
        Path(odd_dir) / "holdout_scores.parquet"
    )
    for record_ids in ([1, 3], [1, 2, 3, 4]):
        records = [
            (record_id, START, "spam-api", 1, kind, 0.5, 1) for record_id in record_ids
        ]
        write_table(tmp_path, "monitor_feed", records)
        result = job(
            spark, tmp_path, f"{tmp_path}/out", settings=MonitorSettings(alert_every=1)
        )
    assert_rows_equal(result.select("record_id"), [(1,), (3,), (4,)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "record_id", "reason"
    )
    assert_rows_equal(quarantined_df, [(1, "out_of_order"), (2, "out_of_order")])


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(logs.log_ingest_stream, logs_sql.INGESTED_EVENTS, id="ingest"),
        pytest.param(
            logs.prediction_rate_stream, logs_sql.PREDICTION_RATES, id="rates"
        ),
        pytest.param(
            logs.ui_sessions_stream, dashboards_sql.UI_SESSIONS, id="sessions"
        ),
        pytest.param(
            logs.alert_episodes_stream, logs_sql.ALERT_EPISODES, id="episodes"
        ),
    ],
)
def test_log_streams(spark, feed, odd_dir, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)
    assert_matches_sql(
        feed(job, odd_dir, *make_out_of_order_batches(odd_dir, "container_logs")),
        odd_dir,
        sql,
    )


def test_operations_dashboard_matches_batch_panels(spark, feed, odd_dir, out):
    calls = collect_rows(dashboards.api_calls_by_status(spark, odd_dir))
    expected = Counter(
        {(f"calls_{r.status_type}", r.app, r.window_end): r.n_calls for r in calls}
    )
    for row in collect_rows(dashboards.model_updater_activity(spark, odd_dir)):
        expected[f"{row.task}_up_to_date", row.container, row.window_end] = (
            row.n_up_to_date
        )
        expected[f"{row.task}_reloads", row.container, row.window_end] = row.n_reloads
    high_probability_rows = collect_rows(
        dashboards.high_probability_events(spark, odd_dir)
    )
    for row in high_probability_rows:
        minute_end = row.ts + (START - row.ts) % timedelta(minutes=1)
        expected["high_probability", row.container, minute_end] += 1
    batches = make_out_of_order_batches(odd_dir, "container_logs")
    result = feed(logs.operations_dashboard_stream, odd_dir, *batches)
    assert_rows_equal(result, [(*key, n) for key, n in expected.items() if n])
    assert_rows_equal(
        spark.read.parquet(f"{out}/high_probability").drop("batch"),
        high_probability_rows,
    )


def test_backlog_is_committed_incrementally(spark, odd_dir, out):
    options = StreamOptions(
        rows_per_step=len(read_table_rows(odd_dir, "monitor_feed")) // 3
    )
    result = monitors.low_confidence_alert_stream(spark, odd_dir, str(out), options)
    assert_matches_sql(result, odd_dir, monitoring_sql.LOW_CONFIDENCE_ALERTS)
    assert len(list(out.glob("alerts/batch=*"))) == 3


def test_both_services_with_windows_alerts_and_statistics(
    spark, feed, odd_dir, tmp_path, out
):
    rng, rows = random.Random(0), []
    endpoint_weights = {
        "/predict": 88,
        "/monitoring/stats": 8,
        "/monitoring/alerts/clear": 1,
    }
    endpoint_weights |= {"/monitoring/reset": 1, "/health": 2}
    for request_id in range(900):
        service = rng.choice(["sentiment-api", "spam-api"])
        replica = rng.choice([1, 1, 2])
        (endpoint,) = rng.choices(list(endpoint_weights), endpoint_weights.values())
        body = json.dumps(
            {"text": rng.choice(["good", "bad", "the film", "", "good bad", 7])}
        )
        ts = START + timedelta(seconds=request_id // 3)
        rows.append((request_id, ts, service, replica, endpoint, body))
    write_table(tmp_path / "all", "api_requests", rows)
    settings = MonitorSettings(window_size=7, alert_every=2)
    job = functools.partial(services.monitored_services_stream, settings=settings)
    result = collect_rows(
        feed(
            job, odd_dir, *make_ordered_batches(tmp_path / "all", "api_requests", bool)
        )
    )

    predictions_by_id = {row.request_id: row for row in result}
    expected = []
    expected_stats = []
    histories = defaultdict(list)
    recent_alerts = defaultdict(lambda: deque(maxlen=10))
    for call in read_deduplicated_feed(tmp_path / "all", "api_requests"):
        history, alerts = histories[call[2:4]], recent_alerts[call[2:4]]
        if brute_force.extract_request_text(call) is not None:
            history.append(prediction := predictions_by_id[call.request_id])
            confidences = [2 * abs(row.probability - 0.5) for row in history[-7:]]
            if alerted := len(history) % 2 == 0 and confidences[-1] < 0.6:
                alerts.append(call.request_id)
            n_positive = sum(row.label for row in history[-7:])
            counts = (
                len(confidences),
                n_positive,
                sum(value < 0.6 for value in confidences),
            )
            mean = sum(confidences) / len(confidences)
            expected.append(
                (*call[:4], *prediction[4:6], len(history), alerted, *counts, mean)
            )
        elif call.endpoint == "/monitoring/stats":
            expected_stats.append((*call[2:4], len(history[-7:]), list(alerts)))
        elif call.endpoint == "/monitoring/alerts/clear":
            alerts.clear()
        elif call.endpoint == "/monitoring/reset":
            history.clear()
            alerts.clear()
    assert_rows_equal(result, expected)
    model = PackagedModel(odd_dir)
    valid_requests = read_valid_requests(tmp_path / "all", "sentiment-api")
    for request, text in valid_requests:
        assert predictions_by_id[request.request_id][4:6] == pytest.approx(
            model.answer(text)[:2]
        )
    fields = ("service", "replica_id", "total_predictions")
    actual_stats = [
        (*map(event.get, fields), [alert["record_id"] for alert in event["alerts"]])
        for event in read_json_lines(out / "statistics")
    ]
    assert_rows_equal(actual_stats, expected_stats)
    assert (
        len(read_json_lines(out / "alerts")) == sum(row.alerted for row in result) > 0
    )
    assert sum(len(read_json_lines(path)) for path in out.glob("*-api/events")) == len(
        result
    )


@pytest.fixture
def tenures(odd_dir, tmp_path):
    """Return a function mapping a request to its active run ID and a data directory with that model."""
    package_dirs = {}
    for package_id in (1, 5):
        package_dirs[package_id] = tmp_path / f"package-{package_id}"
        terms = [
            row[2:]
            for row in read_table_rows(odd_dir, "model_packages")
            if row[1] == package_id
        ]
        write_table(package_dirs[package_id], "model_terms", terms)
        write_table(
            package_dirs[package_id], "reviews", read_table_rows(odd_dir, "reviews")
        )
    runs = {
        70: ("last", package_dirs[5]),
        50: ("again", package_dirs[1]),
        30: ("first", package_dirs[1]),
    }

    def get_active_run(request):
        started_runs = (
            run
            for minute, run in runs.items()
            if request.ts >= START + timedelta(minutes=minute)
        )
        return next(started_runs, (None, odd_dir))

    return get_active_run


def test_requests_use_latest_valid_release_at_event_time(feed, odd_dir, tenures, out):
    load_model = functools.cache(PackagedModel)
    expected = []
    for request, text in read_valid_requests(odd_dir, "sentiment-api"):
        run_id, package_dir = tenures(request)
        expected.append(
            (
                *request[:2],
                request.replica_id,
                *load_model(package_dir).answer(text),
                run_id,
            )
        )
    batches = make_out_of_order_batches(odd_dir, "api_requests")
    assert_rows_equal(feed(released.model_hot_swap_stream, odd_dir, *batches), expected)
    faults = [
        attempt["fault"] for attempt in json.loads((out / "swaps.json").read_text())
    ]
    assert list(filter(None, faults)) == [
        "incomplete",
        "not_finite",
        "repeated_term",
        "no_terms",
    ]


def test_references_and_buffers_track_active_package(feed, odd_dir, tenures, tmp_path):
    @functools.cache
    def load_references(package_dir):
        model = PackagedModel(package_dir)
        test_rows = brute_force.read_valid_rows(odd_dir, "reviews", "test")
        return (
            model,
            TextDriftOracle(package_dir),
            [round(model.answer(row.text)[0], 9) for row in test_rows],
        )

    monitoring_calls = [
        (29, "drift"),
        (31, "drift"),
        (60, "drift"),
        (61, "reinitialize"),
        (62, "drift"),
    ]
    extra_requests = [
        (
            -minute,
            START + timedelta(minutes=minute),
            "sentiment-api",
            1,
            f"/monitoring/{name}",
            None,
        )
        for minute, name in monitoring_calls
    ]
    write_table(
        tmp_path / "all",
        "api_requests",
        [*read_table_rows(odd_dir, "api_requests"), *extra_requests],
    )
    buffers, expected = defaultdict(list), []
    for request in brute_force.read_service_requests(tmp_path / "all", "sentiment-api"):
        run_id, package_dir = tenures(request)
        (model, oracle, reference_scores), buffer = (
            load_references(package_dir),
            buffers[package_dir, request.replica_id],
        )
        if (text := brute_force.extract_request_text(request)) is not None:
            buffer.append((round(model.answer(text)[0], 9), text))
        elif request.endpoint in ("/monitoring/reset", "/monitoring/reinitialize"):
            buffer.clear()
        elif request.endpoint == "/monitoring/drift":
            status, size, p_value, *_, score = oracle.report(buffer[-500:])
            output_drift = ("insufficient_data", None)
            if len(buffer) >= 50:
                p = brute_force.ks_test(
                    reference_scores, [probability for probability, _ in buffer]
                )[1]
                output_drift = ("drift_detected" if p < 0.05 else "no_drift", p)
            report = (size, status, p_value, score, len(buffer), *output_drift)
            expected.append((*request[:2], request.replica_id, run_id, *report))
    batches = make_ordered_batches(
        tmp_path / "all", "api_requests", lambda row: row.request_id < 0
    )
    assert_rows_equal(
        feed(released.monitoring_reinitialize_stream, odd_dir, *batches), expected
    )
    assert len(read_json_lines(tmp_path / "out" / "events")) == len(expected)


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path):
    with polling(spark, tmp_path, "container_logs", logs.ui_sessions_stream) as (
        send_batch,
        future,
    ):
        send_batch((1, START, "/ui", "stdout", "New user session started"))
        send_batch((2, START, "/ui", "stdout", "New user session started"))
        send_batch(
            (
                3,
                START - timedelta(days=365),
                "/ui",
                "stdout",
                "New user session started",
            )
        )
    assert_rows_equal(future.result(), [(START, 2), (START - timedelta(days=365), 1)])


def test_running_stream_swaps_model_once_package_is_valid(spark, tmp_path, out):
    registry_dir = tmp_path / "registry"
    request_ids = itertools.count()
    write_table(tmp_path, "deployments", [(1, 7, "sentiment-api", "old", 100, None)])

    def write_production_run(run_id, start_ms):
        tags = {"stage": "eval", "production": "true"}
        write_table(tmp_path, "tracking_runs", [(run_id, 7, start_ms, tags, None)])

    def publish_model(run_id, coefficient):
        terms_df = spark.createDataFrame(
            [("good", 1.0, coefficient)], SCHEMAS["model_terms"]
        )
        SentimentModel.from_terms(terms_df).save(f"{registry_dir}/{run_id}", force=True)

    def make_request():
        return (
            next(request_ids),
            START,
            "sentiment-api",
            1,
            "/predict",
            '{"text": "good"}',
        )

    publish_model("old", 2.0)
    write_production_run("new", 200)
    job = functools.partial(
        released.model_hot_swap_stream, registry=ModelRegistry(str(registry_dir), 1)
    )
    with polling(spark, tmp_path, "api_requests", job, str(out)) as (send_batch, _):
        send_batch(make_request())
        publish_model("new", float("nan"))
        send_batch(make_request())
        publish_model("new", -2.0)
        send_batch(make_request())
    write_production_run("never published", 300)
    write_table(tmp_path, "api_requests", [make_request()])
    resumed_rows = sorted(collect_rows(job(spark, str(tmp_path), str(out))))
    assert [(row.run_id, row.sentiment) for row in resumed_rows] == [
        *[("old", "positive")] * 2,
        *[("new", "negative")] * 2,
    ]
    attempts = json.loads((out / "swaps.json").read_text())
    assert [bool(attempt["fault"]) for attempt in attempts] == [True, True, False, True]
