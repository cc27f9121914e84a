"""Streaming jobs over container logs: event ingestion, metric time series and alert episodes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmon.functions.clock import (
    MICROS_PER_HOUR,
    MINUTES_PER_DAY,
    add_minutes,
    epoch_day,
)
from textmon.operators import alert_rules, series
from textmon.operators.alert_rules import SERIES_KEYS, AlertRule
from textmon.operators.frames import union_by_name
from textmon.operators.logs import select_entries, normalize_container_names
from textmon.plans.alerts import MONITORING_RULES
from textmon.plans.dashboards import (
    HIGH_PROBABILITY,
    NEW_SESSIONS,
    PREDICTION_EVENTS,
    select_operations_entries,
)
from textmon.plans.log_views import aggregate_hourly_volumes
from textmon.sources.log_store import LogStore
from textmon.sources.upserts import UpsertTable
from textmon.sources.workspace import checkpoint, resolve_output_folder
from textmon.streaming.copies import run_deduplicated_stream
from textmon.streaming.runner import StreamOptions, append_rows, read_stream, run_stream

RATES_SCHEMA = (
    "service string, window_end timestamp, n_events bigint, rate_5m double, rate_1m double, "
    "mean_probability double, n_last_minute bigint, n_values bigint, total double"
)
SESSIONS_SCHEMA = "window_end timestamp, n_sessions bigint"
OPERATIONS_SCHEMA = "metric string, source string, window_end timestamp, n_lines bigint"
RULE_COUNTS_SCHEMA = "rule string, container string, window_end timestamp, n bigint"
EPISODES_SCHEMA = (
    "rule string, container string, started_at timestamp, resolved_at timestamp, severity string, "
    "peak_entries bigint"
)


def log_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Ingest each log line exactly once into the ``events`` store, with event fields as columns.

    The store also keeps the raw ``line``, and any log job can query it by time range. The stream
    is stateless: each line is deduplicated against the stored hourly partition for its timestamp.
    """
    folder = resolve_output_folder(spark, out_dir, "log-ingest")
    store = LogStore(spark, f"{folder}/events")
    run_stream(
        _read_log_stream(spark, data_dir, options),
        lambda logs, _: store.load(logs),
        folder,
        options,
    )
    return store.read().drop("line", "is_event")


def log_retention_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    retention_hours: float = 24,
) -> DataFrame:
    """Ingest logs into ``events`` with a retention limit and return hourly volumes per container.

    An hourly partition expires once it ends at least ``retention_hours`` before the latest line
    seen. Until then, late lines are deduplicated and added to it; afterwards they are dropped.
    See ``LogStore.expire``.
    """
    retention_micros = round(retention_hours * MICROS_PER_HOUR)
    if retention_micros <= 0:
        raise ValueError("the retention must be positive")
    folder = resolve_output_folder(spark, out_dir, "log-retention")
    store = LogStore(spark, f"{folder}/events")

    def process_batch(logs: DataFrame, batch_id: int) -> None:
        (max_ts_micros,) = logs.agg(F.unix_micros(F.max("ts"))).first()
        if max_ts_micros is not None:
            store.expire(max_ts_micros - retention_micros)
            store.load(logs)

    run_stream(
        _read_log_stream(spark, data_dir, options), process_batch, folder, options
    )
    return aggregate_hourly_volumes(store.read())


def prediction_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Track each service's prediction rate and mean probability over a five-minute sliding window.

    The ``series`` table also stores the underlying sums so that late lines can be merged in.
    """
    folder = resolve_output_folder(spark, out_dir, "prediction-rates")
    keys = ["service", "window_end"]
    table = UpsertTable(
        spark, f"{folder}/series", RATES_SCHEMA, keys, by_day="window_end"
    )
    measures = {
        "n_events": F.lit(1),
        "n_values": F.col("probability").isNotNull().cast("int"),
        "total": F.col("probability"),
    }
    derived_metrics = {
        "rate_5m": F.col("n_events") / 300,
        "rate_1m": F.col("n_last_minute") / 60,
        "mean_probability": F.try_divide("total", "n_values"),
    }

    def process_batch(events: DataFrame, batch_id: int) -> None:
        windows = series.group_by_sliding_window(
            series.sum_by_tumbling_window(events, ["service"], measures), ["service"], 5
        )
        batch_totals = windows.agg(
            *[F.sum(name).alias(name) for name in measures],
            F.sum(F.expr("if(age = 0, n_events, 0)")).alias("n_last_minute"),
        )
        table.upsert(
            _add_stored_totals(table, checkpoint(batch_totals), keys).withColumns(
                derived_metrics
            ),
            batch_id,
        )

    fields = ["service", "probability"]
    prediction_events = select_entries(
        _read_log_stream(spark, data_dir, options), PREDICTION_EVENTS, fields
    )
    stream = prediction_events.filter("service is not null").select(
        "entry_id", "ts", *fields
    )
    run_deduplicated_stream(stream, ["entry_id"], process_batch, folder, options)
    return table.read().select(*keys, "n_events", *derived_metrics)


def ui_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally count new front-end user sessions per minute."""
    folder = resolve_output_folder(spark, out_dir, "ui-sessions")
    keys = ["window_end"]
    table = UpsertTable(
        spark, f"{folder}/series", SESSIONS_SCHEMA, keys, by_day="window_end"
    )

    def process_batch(sessions: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(
            series.sum_by_tumbling_window(sessions, [], {"n_sessions": F.lit(1)})
        )
        table.upsert(_add_stored_totals(table, batch_totals, keys), batch_id)

    session_starts = select_entries(
        _read_log_stream(spark, data_dir, options), NEW_SESSIONS
    ).select("entry_id", "ts")
    run_deduplicated_stream(
        session_starts, ["entry_id"], process_batch, folder, options
    )
    return table.read()


def alert_episodes_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    rules: Sequence[AlertRule] = MONITORING_RULES,
) -> DataFrame:
    """Group consecutive firing minutes into one episode row, so that each alert notifies once.

    A late line may extend or merge episodes. Counts and episodes are partitioned by day, and each
    batch recomputes only the affected days and series, regardless of how much history is stored.
    """
    folder = resolve_output_folder(spark, out_dir, "alert-episodes")
    keys = [*SERIES_KEYS, "window_end"]
    counts_table = UpsertTable(
        spark, f"{folder}/counts", RULE_COUNTS_SCHEMA, keys, by_day="window_end"
    )
    episodes_table = _get_daily_episodes_table(spark, folder)
    lookback_minutes = max(rule.minutes for rule in rules) - 1

    def process_batch(entries: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(alert_rules.count_per_minute(entries))
        counts_table.upsert(
            _add_stored_totals(counts_table, batch_totals, keys), batch_id
        )
        epoch_days = F.sequence(
            epoch_day("window_end"),
            epoch_day(add_minutes("window_end", lookback_minutes)),
        )
        affected_keys = batch_totals.select(
            *SERIES_KEYS, F.explode(epoch_days).alias("number")
        ).distinct()
        day_start = F.timestamp_seconds(
            F.col("number").cast("long") * MINUTES_PER_DAY * 60
        )
        affected_keys = checkpoint(affected_keys.withColumn("day", day_start))
        day_offsets = range(math.ceil(lookback_minutes / MINUTES_PER_DAY) + 1)
        stored_counts = counts_table.read(
            {
                day - offset
                for day in episodes_table.days_of(affected_keys)
                for offset in day_offsets
            }
        )
        evaluations = alert_rules.evaluate_rules(
            stored_counts.join(affected_keys, list(SERIES_KEYS), "semi"), rules
        )
        affected_evaluations = evaluations.withColumn(
            "number", epoch_day("evaluated_at")
        )
        affected_evaluations = affected_evaluations.join(
            affected_keys, [*SERIES_KEYS, "number"]
        )
        episodes_table.upsert(
            alert_rules.find_firing_episodes(
                affected_evaluations, [*SERIES_KEYS, "day"]
            ),
            batch_id,
        )

    matched_entries = alert_rules.match_rule_entries(
        _read_log_stream(spark, data_dir, options), rules
    )
    run_deduplicated_stream(
        matched_entries, ["entry_id", "rule"], process_batch, folder, options
    )
    return read_episodes(spark, folder)


def read_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the episodes that ``alert_episodes_stream`` has committed under ``folder``."""
    return alert_rules.merge_adjacent_episodes(
        _get_daily_episodes_table(spark, folder).read()
    )


def operations_dashboard_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    updater_minutes: int = 10,
    above: float = 0.8,
) -> DataFrame:
    """Incrementally count calls, errors, updater activity and high-probability predictions.

    All metrics in ``series`` are computed in a single pass over the logs. Predictions whose
    probability exceeds ``above`` are also appended to ``high_probability`` as they arrive.
    """
    folder = resolve_output_folder(spark, out_dir, "operations-dashboard")
    keys = ["metric", "source", "window_end"]
    table = UpsertTable(
        spark, f"{folder}/series", OPERATIONS_SCHEMA, keys, by_day="window_end"
    )

    def process_batch(new_entries: DataFrame, batch_id: int) -> None:
        high_probability_entries = new_entries.filter(
            F.col("metric") == HIGH_PROBABILITY
        ).selectExpr("entry_id", "ts", "source AS container", "service", "probability")
        append_rows(high_probability_entries, f"{folder}/{HIGH_PROBABILITY}", batch_id)
        batch_totals = checkpoint(
            new_entries.groupBy(*keys).agg(F.count("*").alias("n_lines"))
        )
        table.upsert(_add_stored_totals(table, batch_totals, keys), batch_id)

    entries = select_operations_entries(
        _read_log_stream(spark, data_dir, options), updater_minutes, above
    )
    run_deduplicated_stream(
        entries, ["entry_id", "metric"], process_batch, folder, options
    )
    return table.read()


def _get_daily_episodes_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table of alert episodes split at day boundaries."""
    schema = f"{EPISODES_SCHEMA}, day timestamp"
    return UpsertTable(
        spark, f"{folder}/episodes", schema, [*SERIES_KEYS, "day"], by_day="day"
    )


def _read_log_stream(
    spark: SparkSession, data_dir: str, options: StreamOptions
) -> DataFrame:
    return normalize_container_names(
        read_stream(spark, data_dir, "container_logs", options)
    )


def _add_stored_totals(
    table: UpsertTable, batch_totals: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the totals stored in ``table`` to the checkpointed ``batch_totals``, matching on ``keys``."""
    stored_totals = table.read(table.days_of(batch_totals)).join(
        batch_totals, keys, "semi"
    )
    sum_exprs = [F.sum(name).alias(name) for name in batch_totals.drop(*keys).columns]
    return union_by_name([stored_totals, batch_totals]).groupBy(*keys).agg(*sum_exprs)
