"""DuckDB SQL equivalents of the dashboard panel jobs."""


def _json_field_sql(name: str, sql_type: str, *json_types: str) -> str:
    return (
        f"CASE WHEN json_type(document, '$.{name}') IN {list(json_types)} "
        f"THEN TRY_CAST(document ->> '$.{name}' AS {sql_type}) END AS {name}"
    )


_STRING_FIELDS = (
    "service event status level message metric detector detector_type".split()
)
_NUMERIC_FIELDS = "p_value threshold value probability avg_confidence".split()
_FIELDS_SQL = ",\n           ".join(
    [
        *[_json_field_sql(name, "VARCHAR", "VARCHAR") for name in _STRING_FIELDS],
        *[
            _json_field_sql(name, "DOUBLE", "DOUBLE", "BIGINT", "UBIGINT")
            for name in _NUMERIC_FIELDS
        ],
        _json_field_sql("sample_size", "BIGINT", "BIGINT", "UBIGINT"),
    ]
)

# Deduplicated log entries with their one-minute window end and parsed event fields. DuckDB accepts
# trailing commas and NaN in JSON, so a separate regex check rejects them outside string literals.
LOG_ENTRIES_CTE = rf"""documents AS (
    SELECT entry_id, make_timestamp(epoch_us(ts)) AS ts,
           make_timestamp((epoch_us(ts) + 59999999) // 60000000 * 60000000) AS minute_end,
           regexp_replace(container, '^/', '') AS container, log_stream, line,
           CASE WHEN regexp_full_match(line, '\{{.*"event".*\}}') AND json_valid(line)
                 AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i),\s*[]}}]|nan|inf')
                THEN line END AS document
    FROM (SELECT DISTINCT * FROM container_logs)
),
lifted AS (
    SELECT *,
           {_FIELDS_SQL}
    FROM documents
),
entries AS (
    SELECT *,
           CASE WHEN contains(container, 'spam-api') THEN 'spam-api'
                WHEN contains(container, 'sentiment-api') THEN 'sentiment-api' END AS app,
           CASE WHEN contains(line, '/predict')
                THEN if(regexp_extract(line, 'HTTP/1\.1" ([245])\d\d', 1) = '2', 'ok', 'error')
                END AS status_type,
           event = 'drift_report' AND contains(service, 'sentiment-api') AS is_drift_report,
           event = 'monitoring_alert' AND contains(line, 'Low confidence')
               AND regexp_matches(service, '(spam|sentiment)-api') AS is_low_confidence,
           contains(container, 'sentiment-api') AND contains(line, 'Predicted sentiment')
               OR contains(container, 'spam-api') AND contains(line, 'Predicted spam') AS is_scoring
    FROM lifted
)"""


def window_ends_sql(minutes: int | str) -> str:
    """Return SQL that unnests the ends of all ``minutes``-long sliding windows containing an entry."""
    return f"minute_end + to_minutes(unnest(range({minutes})))"


DRIFT_EVENT_RATES = f"""
WITH {LOG_ENTRIES_CTE}
SELECT container, status, window_end, count(*) AS n_events, count(*) / 300 AS per_second
FROM (SELECT *, {window_ends_sql(5)} AS window_end FROM entries)
WHERE is_drift_report AND status IN ('drift_detected', 'no_drift') GROUP BY ALL
"""

PREDICTION_VOLUME_SERIES = f"""
WITH {LOG_ENTRIES_CTE}
SELECT container, window_end, count(*) AS n_last_hour,
       nullif(count(*) FILTER (ts > window_end - INTERVAL 5 MINUTE), 0) / 300 AS per_second
FROM (SELECT container, ts, {window_ends_sql(60)} AS window_end FROM entries WHERE is_scoring)
GROUP BY container, window_end
"""

MEAN_VALUE_SERIES = f"""
WITH {LOG_ENTRIES_CTE},
measured AS (
    SELECT service, if(event = 'prediction', 'probability', 'avg_confidence') AS metric,
           if(event = 'prediction', probability, avg_confidence) AS value,
           {window_ends_sql(5)} AS window_end
    FROM entries WHERE event IN ('prediction', 'prediction_stats') AND service IS NOT NULL
)
SELECT service, metric, window_end, count(*) AS n_values, avg(value) AS mean_value
FROM measured WHERE value IS NOT NULL GROUP BY ALL
"""

API_CALLS_BY_STATUS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT app, status_type, minute_end AS window_end, count(*) AS n_calls
FROM entries WHERE app IS NOT NULL AND status_type IS NOT NULL GROUP BY ALL
"""

MODEL_UPDATER_ACTIVITY = f"""
WITH {LOG_ENTRIES_CTE}
SELECT task, container,
       time_bucket(INTERVAL 10 MINUTE, minute_end + INTERVAL 9 MINUTE) AS window_end,
       count(*) FILTER (contains(line, 'Local ' || task || '_model is up to date')) AS n_up_to_date,
       count(*) FILTER (contains(line, task || '-api reloaded successfully')) AS n_reloads
FROM (SELECT *, unnest(['sentiment', 'spam']) AS task FROM entries)
WHERE contains(container, task || '-model-updater')
GROUP BY task, container, window_end HAVING n_up_to_date + n_reloads > 0
"""

UI_SESSIONS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT minute_end AS window_end, count(*) AS n_sessions
FROM entries WHERE contains(container, 'ui') AND contains(line, 'New user session started')
GROUP BY ALL
"""

HIGH_PROBABILITY_EVENTS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT entry_id, ts, container, service, probability
FROM entries WHERE event = 'prediction' AND probability > 0.8
"""

DRIFT_REPORT_LISTING = f"""
WITH {LOG_ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY ts DESC, entry_id DESC) AS position,
       entry_id, ts, container, status, p_value, sample_size
FROM entries WHERE is_drift_report
"""

LOW_CONFIDENCE_LISTING = f"""
WITH {LOG_ENTRIES_CTE},
alerts AS (
    SELECT if(contains(service, 'spam-api'), 'spam-api', 'sentiment-api') AS app,
           entry_id, ts, container, line
    FROM entries WHERE is_low_confidence
)
SELECT app, row_number() OVER (PARTITION BY app ORDER BY ts DESC, entry_id DESC) AS position,
       entry_id, ts, container, line
FROM alerts
"""

DASHBOARD_STATUS_TILES = f"""
WITH {LOG_ENTRIES_CTE},
covered AS (
    SELECT 'drift' AS tile, container, {window_ends_sql(5)} AS window_end
    FROM entries WHERE is_drift_report AND status = 'drift_detected'
    UNION ALL
    SELECT 'predictions', container, {window_ends_sql(60)} FROM entries WHERE is_scoring
    UNION ALL
    SELECT 'low_confidence', container, {window_ends_sql(60)} FROM entries WHERE is_low_confidence
),
counts AS (
    SELECT tile, container, window_end, count(*) AS n_entries
    FROM covered WHERE window_end <= (SELECT max(minute_end) FROM entries) GROUP BY ALL
)
SELECT *, CASE tile WHEN 'drift' THEN 'red'
                    WHEN 'predictions' THEN if(n_entries >= 80, 'red', 'green')
                    ELSE if(n_entries >= 10, 'red', 'yellow') END AS colour
FROM counts QUALIFY window_end = max(window_end) OVER (PARTITION BY tile, container)
"""
