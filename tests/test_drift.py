import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.brute_force import (
    OutputDriftOracle,
    PackagedModel,
    TextDriftOracle,
    read_valid_rows,
    read_valid_requests,
)
from tests.support.odd_rows import START
from tests.support.tables import (
    assert_rows_equal,
    read_deduplicated_feed,
    read_json_lines,
    collect_rows,
    read_table_rows,
    write_table,
)
from textmon.operators.logs import add_event_fields
from textmon.operators.monitors import MonitorSettings
from textmon.operators.text_drift import TextDriftSettings
from textmon.plans import detectors, drift, monitoring, references
from textmon.plans.inputs import load_production_vectorizer, train_review_words
from textmon.streaming.text_drift import scheduled_drift_stream


def get_reference_and_current_features(data_dir, column):
    """Map each (detector ID, feature index) to its reference and current values, if it has both."""
    values_by_feature = defaultdict(lambda: defaultdict(list))
    for row in read_table_rows(data_dir, "feature_samples"):
        for index, value in enumerate(getattr(row, column) or []):
            if isinstance(value, str) or value is not None and math.isfinite(value):
                values_by_feature[row.detector_id, index][row.side].append(value)
    pairs = {
        feature: (by_side["reference"], by_side["current"])
        for feature, by_side in values_by_feature.items()
    }
    return {feature: pair for feature, pair in pairs.items() if all(pair)}


def expected_ks(data_dir):
    return [
        (*feature, *map(len, samples), *brute_force.ks_test(*samples))
        for feature, samples in get_reference_and_current_features(
            data_dir, "numeric_features"
        ).items()
    ]


def expected_chi2(data_dir):
    results = []
    for feature, samples in get_reference_and_current_features(
        data_dir, "category_features"
    ).items():
        pooled_counts = Counter(samples[0] + samples[1])
        statistic = 0.0
        for observed in map(Counter, samples):
            for category, total in pooled_counts.items():
                expected = observed.total() * total / pooled_counts.total()
                statistic += (observed[category] - expected) ** 2 / expected
        dof = len(pooled_counts) - 1
        p_value = brute_force.chi2_sf(statistic, dof)
        results.append((*feature, *map(len, samples), statistic, dof, p_value))
    return results


def test_ks_per_feature(spark, data_dir, many_slices):
    assert_rows_equal(drift.feature_ks_drift(spark, data_dir), expected_ks(data_dir))


def test_approximate_ks_is_within_error_bound(spark, data_dir):
    estimates = sorted(collect_rows(drift.feature_ks_approx(spark, data_dir)))
    for estimate, exact in zip(estimates, sorted(expected_ks(data_dir)), strict=True):
        assert estimate[:4] == exact[:4]
        assert estimate.distance == pytest.approx(exact[4], abs=0.01 if exact[4] else 0)


def test_chi2_per_feature(spark, data_dir):
    assert_rows_equal(
        drift.feature_chi2_drift(spark, data_dir), expected_chi2(data_dir)
    )


def test_tabular_report(spark, data_dir, tmp_path):
    results_by_detector = defaultdict(list)
    sizes = Counter()
    expected = []
    for result in expected_ks(data_dir) + expected_chi2(data_dir):
        results_by_detector[result[0]].append((result[4], result[-1]))
    for row in read_table_rows(data_dir, "feature_samples"):
        sizes[row.detector_id] += row.side == "current"
    for detector_id, size in sizes.items():
        results = results_by_detector[detector_id]
        n_drifted = sum(p_value < 0.05 / len(results) for _, p_value in results)
        status = "drift_detected" if n_drifted else "no_drift" if results else "error"
        metrics = brute_force.summarize_drift_tests(results) if results else [None] * 5
        expected.append((detector_id, status, size, len(results), n_drifted, *metrics))
    assert_rows_equal(
        drift.tabular_drift_report(spark, data_dir, str(tmp_path)), expected
    )
    written = read_json_lines(tmp_path / "reports")
    assert_rows_equal(
        [(r["detector_id"], r["threshold"], r["details"]["p_min"]) for r in written],
        [(row[0], 0.05, row[6]) for row in expected],
    )


def test_detector_type_selects_tested_features(spark, odd_dir):
    reports = collect_rows(
        drift.tabular_drift_report(spark, odd_dir, detector_type="chi2")
    )
    assert sum(report.n_features for report in reports) == len(expected_chi2(odd_dir))
    fallback_reports = collect_rows(
        drift.tabular_drift_report(spark, odd_dir, detector_type="other")
    )
    assert_rows_equal(
        drift.tabular_drift_report(spark, odd_dir, detector_type="ks"), fallback_reports
    )


def test_request_vectors(spark, data_dir):
    idf = PackagedModel(data_dir).idf
    expected = []
    for request, text in read_valid_requests(data_dir, "sentiment-api"):
        counts, weights = Counter(brute_force.terms(text)), brute_force.weights(
            text, idf
        )
        expected += [
            (request.request_id, term, counts[term], w) for term, w in weights.items()
        ]
    assert_rows_equal(drift.request_term_vectors(spark, data_dir), expected)


def test_ks_per_term_matches_dense_oracle(spark, data_dir, many_slices):
    oracle = TextDriftOracle(data_dir)
    live_texts = [text for _, text in read_valid_requests(data_dir, "sentiment-api")]
    reference_doc_freq, live_doc_freq = (
        Counter(term for text in texts for term in set(brute_force.terms(text)))
        for texts in (oracle.texts, live_texts)
    )
    expected = [
        (
            term,
            reference_doc_freq[term],
            live_doc_freq[term],
            distance,
            p,
            p < 0.05 / len(oracle.idf),
        )
        for term, (distance, p) in oracle.tests(live_texts).items()
    ]
    assert_rows_equal(drift.term_ks_drift(spark, data_dir), expected)


def test_ks_per_term_reads_each_review_once(spark, tmp_path, monkeypatch):
    n_scanned = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_scanned_row(_):
        n_scanned.add(1)
        return True

    # These reviews and requests are synthetic test data.
    texts = [(1, "GOOD"), (1, "GOOD"), (None, "other"), (2, ""), (3, None)]
    write_table(
        tmp_path,
        "reviews",
        [(review_id, "train", text, 1) for review_id, text in texts],
    )
    request = (1, START, "sentiment-api", 1, "/predict", '{"text": "good"}')
    write_table(tmp_path, "api_requests", [request, request])
    write_table(tmp_path, "model_terms", [("good", 1.0, 2.0), ("bad", 1.0, -2.0)])
    train_df = train_review_words(spark, tmp_path).filter(
        count_scanned_row.asNondeterministic()("review_id")
    )
    monkeypatch.setattr(drift, "train_review_words", lambda *_: train_df)

    results_df = drift.term_ks_drift(spark, tmp_path).drop("p_value", "drifted")
    assert_rows_equal(results_df, [("good", 2, 1, 0.5), ("bad", 0, 0, 0.0)])
    assert n_scanned.value == 4


def expected_text_reports(data_dir, review_ids=None):
    oracle, (buffers, _) = TextDriftOracle(
        data_dir, review_ids
    ), brute_force.replay_buffers(data_dir, 500)
    return [(replica, *oracle.report(buffer)) for replica, buffer in buffers.items()]


def test_text_drift_matches_dense_oracle(spark, data_dir, tmp_path):
    expected = expected_text_reports(data_dir)
    assert_rows_equal(drift.text_drift_check(spark, data_dir, str(tmp_path)), expected)
    fields = (
        "replica_id",
        "status",
        "sample_size",
        "p_value",
        "event",
        "detector_type",
    )
    events = [
        [event[field] for field in fields]
        for event in read_json_lines(tmp_path / "events")
    ]
    assert_rows_equal(
        events, [(*report[:4], "drift_report", "ks") for report in expected]
    )


def test_missing_references_are_reported_without_raising(
    spark, odd_dir, tmp_path, caplog
):
    missing_dir = f"{tmp_path}/missing"
    text_reports = collect_rows(
        drift.text_drift_check(spark, odd_dir, reference_dir=missing_dir)
    )
    assert {row[1:] for row in text_reports} == {("error", 0, *[None] * 5)}
    output_reports = collect_rows(
        monitoring.output_drift_check(spark, odd_dir, reference_dir=missing_dir)
    )
    assert {row.status for row in output_reports} == {"no_reference"}
    assert "no reference" in caplog.text


def test_saved_references(spark, data_dir, tmp_path):
    reference_dir = f"{tmp_path}/references"
    saved = sorted(
        collect_rows(
            references.monitoring_initialize(spark, data_dir, reference_dir, size=80)
        )
    )
    sampled_ids = [row.review_id for row in saved[:80]]
    assert sampled_ids == sorted(
        set(sampled_ids) & {r[0] for r in read_valid_rows(data_dir, "reviews", "train")}
    )
    model = PackagedModel(data_dir)
    test_reviews = read_valid_rows(data_dir, "reviews", "test")[:80]
    scored = [(row.review_id, model.answer(row.text)[0]) for row in test_reviews]
    expected = [
        ("features", n, review_id, None)
        for n, review_id in enumerate(sampled_ids, start=1)
    ]
    assert_rows_equal(
        saved, expected + [("predictions", n, *row) for n, row in enumerate(scored, 1)]
    )
    settings = references.load_references(spark, reference_dir).settings
    assert settings["positive_ratio"] == sum(p >= 0.5 for _, p in scored) / 80

    reports_df = drift.sampled_reference_drift_check(spark, data_dir, str(tmp_path))
    assert_rows_equal(reports_df, expected_text_reports(data_dir, set(sampled_ids)))


def test_corpus_drift_matches_dense_oracle(spark, odd_dir, tmp_path):
    oracle, expected = TextDriftOracle(odd_dir), []
    corpora = {
        "test_reviews": [
            brute_force.clean(r.text)
            for r in read_valid_rows(odd_dir, "reviews", "test")
        ],
        "messages": [
            r.text for r in read_table_rows(odd_dir, "messages") if r.text is not None
        ],
    }
    for name, texts in corpora.items():
        status, size, *metrics = oracle.report(list(enumerate(texts)))
        n_drifted = sum(
            p < 0.05 / len(oracle.idf) for _, p in oracle.tests(texts).values()
        )
        expected.append((name, status, size, n_drifted, *metrics))
    assert_rows_equal(drift.corpus_drift_check(spark, odd_dir, str(tmp_path)), expected)
    assert {
        report["corpus"] for report in read_json_lines(tmp_path / "reports")
    } == set(corpora)


def test_corpus_drift_handles_small_and_empty_custom_tables(spark, odd_dir, tmp_path):
    paths = {name: f"{tmp_path}/{name}" for name in ("fifty", "fewer", "none")}
    for path, n in zip(paths.values(), (50, 49, 0)):
        pq.write_table(
            pa.table({"text": pa.array(["good"] * n + [None], pa.string())}), path
        )
    reports_df = drift.corpus_drift_check(
        spark, odd_dir, reference_path=paths["fewer"], corpus_paths=paths
    )
    expected = [
        ("fewer", "insufficient_data", 49, None),
        ("none", "insufficient_data", 0, None),
    ]
    assert_rows_equal(
        [row[:4] for row in collect_rows(reports_df)],
        [("fifty", "no_drift", 50, 0), *expected],
    )
    empty_reference_report_df = drift.corpus_drift_check(
        spark,
        odd_dir,
        reference_path=paths["none"],
        corpus_paths={"fifty": paths["fifty"]},
    )
    assert_rows_equal(empty_reference_report_df, [("fifty", "error", 0, *[None] * 6)])


def test_reference_store_keeps_latest_version_per_name(spark, odd_dir, tmp_path):
    live_texts = [text for _, text in read_valid_requests(odd_dir, "sentiment-api")]
    weights_by_term = brute_force.compute_weights_by_term(
        live_texts, PackagedModel(odd_dir).idf
    )
    values_by_key = defaultdict(
        list,
        {
            ("texts", term): weights.tolist()
            for term, weights in weights_by_term.items()
        },
    )
    for row in read_table_rows(odd_dir, "feature_samples"):
        for index, value in enumerate(row.numeric_features or []):
            if row.side == "reference" and value is not None and math.isfinite(value):
                values_by_key[f"detector_{row.detector_id}", str(index)].append(value)
    for row in read_table_rows(odd_dir, "holdout_scores"):
        if row[1:3] == ("sentiment", "production") and brute_force.is_probability(
            row.probability
        ):
            values_by_key["predictions", "probability"].append(row.probability)
    expected = []
    for key, values in values_by_key.items():
        positive_ratio = (
            sum(value >= 0.5 for value in values) / len(values)
            if key[0] == "predictions"
            else None
        )
        expected.append(
            (
                *key,
                len(values),
                sum(map(bool, values)),
                min(values),
                max(values),
                positive_ratio,
            )
        )
    store_dir = str(tmp_path)
    models = ("candidate", "production")
    assert_rows_equal(
        references.monitoring_references_set(spark, odd_dir, store_dir, models),
        expected,
    )

    assert_rows_equal(
        drift.feature_ks_drift(spark, odd_dir, store_dir), expected_ks(odd_dir)
    )
    assert_rows_equal(
        drift.feature_chi2_drift(spark, odd_dir, store_dir), expected_chi2(odd_dir)
    )
    default_reports = collect_rows(monitoring.output_drift_check(spark, odd_dir))
    reports_df = monitoring.output_drift_check(
        spark, odd_dir, reference_dir=f"{store_dir}/predictions"
    )
    assert_rows_equal(reports_df, default_reports)


def test_named_reference_is_replaced_atomically(spark, odd_dir, tmp_path):
    store = references.ReferenceStore(spark, tmp_path)
    texts_df = train_review_words(spark, odd_dir)
    with pytest.raises(ValueError, match="needs features, or texts"):
        store.set_drift_reference("own")
    store.set_drift_reference(
        "own", texts_df, load_production_vectorizer(spark, odd_dir)
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.set_prediction_reference(
            "own", spark.range(2).selectExpr("1 / id AS probability")
        )
    reports_df = drift.text_drift_check(spark, odd_dir, reference_dir=f"{tmp_path}/own")
    assert_rows_equal(reports_df, expected_text_reports(odd_dir))

    features_df = spark.range(2).selectExpr("array(double(id)) AS numeric_features")
    store.set_drift_reference(
        "own", texts_df, features=features_df, detector_type="unheard of"
    )
    assert_rows_equal(store.describe(), [("own", "0", 2, 1, 0.0, 1.0, None)])
    assert (
        references.load_references(spark, f"{tmp_path}/own").settings["detector_type"]
        == "ks"
    )
    store.set_drift_reference("own", features=features_df.limit(0))
    assert store.describe().isEmpty()


def test_output_drift(spark, data_dir, tmp_path):
    oracle, expected = OutputDriftOracle(data_dir), []
    for (service, replica), window in brute_force.replay_monitors(data_dir)[0].items():
        status, distance, p_value = oracle.test(service, window)
        expected.append((service, replica, status, len(window), distance, p_value))
    assert_rows_equal(
        monitoring.output_drift_check(spark, data_dir, str(tmp_path)), expected
    )
    alerts = read_json_lines(tmp_path / "alerts")
    assert_rows_equal(
        [(a["replica_id"], a["level"], a["metric"], a["value"]) for a in alerts],
        [
            (r[1], "critical", "output_drift", r[5])
            for r in expected
            if r[2] == "drift_detected"
        ],
    )


def test_hourly_output_drift(spark, data_dir, many_slices):
    oracle = OutputDriftOracle(data_dir)
    records_by_hour = defaultdict(list)
    for record in read_deduplicated_feed(data_dir, "monitor_feed"):
        if record.service == "sentiment-api" and brute_force.is_prediction(record):
            records_by_hour[
                record.ts.replace(minute=0, second=0, microsecond=0)
            ].append(record)
    expected = []
    for hour, rows in records_by_hour.items():
        positive_ratio = sum(row.label for row in rows) / len(rows)
        expected.append(
            (hour, len(rows), positive_ratio, *oracle.test("sentiment-api", rows))
        )
    assert_rows_equal(monitoring.hourly_output_drift(spark, data_dir), expected)


def test_ratio_alerts_use_custom_warning_and_critical_thresholds(
    spark, odd_dir, tmp_path
):
    settings = MonitorSettings(ratio_warning=0.001, ratio_critical=0.3)
    results = collect_rows(
        monitoring.positive_ratio_alerts(spark, odd_dir, str(tmp_path), settings)
    )
    triggered = {
        row[:2]: row for row in results if row.level in ("warning", "critical")
    }
    alerts = read_json_lines(tmp_path / "alerts")
    assert len(alerts) == len(triggered) and {a["level"] for a in alerts} == {
        "warning",
        "critical",
    }
    for alert in alerts:
        row = triggered[alert["service"], alert["replica_id"]]
        assert alert["message"].endswith(
            f"({row.positive_ratio:.2%} vs {row.reference_ratio:.2%})"
        )


def test_status_report_combines_check_results(spark, odd_dir, tmp_path):
    oracle = OutputDriftOracle(odd_dir)
    alert_counts = Counter(
        r[:2]
        for r in collect_rows(monitoring.recent_alerts(spark, odd_dir))
        if r.in_stats
    )
    expected = []
    for monitor, window in brute_force.replay_monitors(odd_dir)[0].items():
        level = oracle.ratio_level(monitor[0], window)
        drift_result = oracle.test(monitor[0], window)
        expected.append(
            (
                *monitor,
                len(window),
                level,
                drift_result[0] == "drift_detected",
                alert_counts[monitor],
            )
        )
    report = collect_rows(
        monitoring.monitor_status_report(spark, odd_dir, str(tmp_path))
    )
    assert_rows_equal([(*row[:3], *row[-4:-1]) for row in report], expected)
    alerts = [
        alert
        for event in read_json_lines(tmp_path / "events")
        for alert in event["alerts"]
    ]
    assert Counter(alert["metric"] for alert in alerts) == {
        "confidence": alert_counts.total()
    }


def test_snapshots_are_appended_and_events_round_trip(spark, odd_dir, tmp_path):
    for _ in range(2):
        snapshot = collect_rows(
            monitoring.prediction_window_stats(spark, odd_dir, str(tmp_path))
        )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/statistics").drop("taken_at"), snapshot * 2
    )
    lines_df = spark.read.text(f"{tmp_path}/events").drop("run").toDF("line")
    events_df = add_event_fields(lines_df, ["service", "event", "avg_confidence"]).drop(
        "line"
    )
    expected = [
        (row.service, "prediction_stats", row.avg_confidence) for row in snapshot
    ]
    assert_rows_equal(events_df, expected * 2)


def expected_detector_rows(data_dir, detector):
    """Yield expected rows from brute-force tests per term or feature, using the detector's settings."""
    settings, subjects = detector.settings, {}
    if detector.watches == "texts":
        oracle = TextDriftOracle(data_dir)
        for replica, buffer in brute_force.replay_buffers(
            data_dir, settings.window_size
        )[0].items():
            has_min_samples = len(buffer) >= settings.min_sample_size
            results = (
                list(oracle.tests([text for _, text in buffer]).values())
                if has_min_samples
                else []
            )
            subjects[replica] = ("insufficient_data", len(buffer), results)
    else:
        by_type = {"ks": expected_ks(data_dir), "chi2": expected_chi2(data_dir)}
        feature_results = by_type.get(
            detector.detector_type, by_type["ks"] + by_type["chi2"]
        )
        samples = read_table_rows(data_dir, "feature_samples")
        for subject in {row.detector_id for row in samples}:
            size = sum(row[1:3] == (subject, "current") for row in samples)
            subjects[subject] = (
                "error",
                size,
                [(r[4], r[-1]) for r in feature_results if r[0] == subject],
            )
    for subject, (fallback_status, size, results) in subjects.items():
        n_drifted = sum(p < settings.significance / len(results) for _, p in results)
        status = (
            ("drift_detected" if n_drifted else "no_drift")
            if results
            else fallback_status
        )
        p_mean, p_min, _, _, score = (
            brute_force.summarize_drift_tests(results) if results else [None] * 5
        )
        yield (
            detector.name,
            subject,
            status,
            size,
            len(results),
            n_drifted,
            p_mean,
            p_min,
            score,
        )


def test_saved_detectors_use_persisted_settings(spark, odd_dir, tmp_path, out):
    expected = [
        row
        for detector in detectors.DETECTORS
        for row in expected_detector_rows(odd_dir, detector)
    ]
    assert_rows_equal(
        detectors.saved_detector_check(spark, odd_dir, str(out)), expected
    )
    reported_settings = {
        (report["detector"], report["threshold"], report["details"]["detector_type"])
        for report in read_json_lines(out / "reports")
    }
    assert reported_settings == {
        (detector.name, detector.settings.significance, detector.detector_type)
        for detector in detectors.DETECTORS
    }

    current_rows = [
        row
        for row in read_table_rows(odd_dir, "feature_samples")
        if row.side != "reference"
    ]
    write_table(tmp_path, "feature_samples", current_rows)
    write_table(tmp_path, "api_requests", read_table_rows(odd_dir, "api_requests"))
    names = ["text_short", "chi2", "never saved"]
    reports_df = detectors.load_and_check_detectors(
        spark, tmp_path, f"{out}/detectors", names
    )
    no_reference_row = ("never saved", None, "no_reference", 0, 0, 0, None, None, None)
    assert_rows_equal(
        reports_df, [*(row for row in expected if row[0] in names), no_reference_row]
    )


def test_feature_references_use_saved_detector_type_unless_overridden(
    spark, odd_dir, out
):
    store = references.ReferenceStore(spark, out)
    samples_df = references.read_named_samples(spark, odd_dir)
    reference_df = samples_df.filter("side = 'reference'")
    store.set_feature_references(reference_df, samples_df, "chi2")
    detector_df = reference_df.filter("detector_id = 1")
    strict_settings = TextDriftSettings(significance=0)
    store.set_drift_reference(
        "detector_1", features=detector_df, detector_type="ks", settings=strict_settings
    )

    def get_reports_by_detector(**settings):
        reports_df = drift.tabular_drift_report(
            spark, odd_dir, reference_dir=str(out), **settings
        )
        return {
            row.detector_id: row
            for row in collect_rows(reports_df.filter("n_features > 0"))
        }

    n_ks, n_chi2 = (
        Counter(r[0] for r in f(odd_dir)) for f in (expected_ks, expected_chi2)
    )
    baseline = get_reports_by_detector()
    overridden = get_reports_by_detector(detector_type="tabular", significance=1000)
    assert {key: row.n_features for key, row in baseline.items()} == {
        **n_chi2,
        1: n_ks[1],
    }
    assert {key: row.n_drifted for key, row in overridden.items()} == n_ks + n_chi2
    assert baseline[1].status == "no_drift"


def test_text_checks_use_saved_window_size_unless_overridden(spark, odd_dir, out):
    texts_df = train_review_words(spark, odd_dir)
    vectorizer = load_production_vectorizer(spark, odd_dir)
    short_window_settings = TextDriftSettings(min_sample_size=5, window_size=20)
    store = references.ReferenceStore(spark, out)
    store.set_drift_reference("a", texts_df, vectorizer, settings=short_window_settings)

    def get_max_sample_size(job, **settings):
        reports_df = job(spark, odd_dir, reference_dir=f"{out}/a", **settings)
        return max(
            row.sample_size
            for row in collect_rows(reports_df)
            if row.p_value is not None
        )

    assert (
        get_max_sample_size(drift.text_drift_check)
        == get_max_sample_size(scheduled_drift_stream)
        == 20
    )
    assert (
        get_max_sample_size(
            drift.text_drift_check, settings=TextDriftSettings(window_size=60)
        )
        == 60
    )
