"""DuckDB SQL reference implementations of the alert rules."""

from textmon.plans.dashboards_sql import LOG_ENTRIES_CTE, window_ends_sql

MONITORING_ALERT_RULES = f"""
WITH {LOG_ENTRIES_CTE},
rules (rule, source, minutes, allowed, severity) AS (
    VALUES ('drift_detected', 'drift', 5, 0, 'warning'),
           ('very_low_p_value', 'drift', 5, 0, 'critical'),
           ('multiple_drift_events', 'drift', 10, 3, 'critical'),
           ('low_confidence_sentiment', 'sentiment-api', 5, 0, 'warning'),
           ('low_confidence_spam', 'spam-api', 5, 0, 'warning')
),
sources AS (
    SELECT 'drift' AS source, container, minute_end
    FROM entries WHERE is_drift_report AND status = 'drift_detected'
    UNION ALL
    SELECT source, container, minute_end
    FROM (SELECT *, unnest(['sentiment-api', 'spam-api']) AS source FROM entries)
    WHERE event = 'monitoring_alert' AND contains(service, source)
      AND contains(line, 'Low confidence prediction detected')
)
SELECT rule, container, evaluated_at, severity, count(*) AS n_entries,
       if(count(*) > max(allowed), 'firing', 'ok') AS state
FROM (SELECT *, {window_ends_sql("minutes")} AS evaluated_at FROM sources JOIN rules USING (source))
GROUP BY rule, container, evaluated_at, severity
"""

MODEL_UPDATE_ALERT_STATES = f"""
WITH {LOG_ENTRIES_CTE},
minutes AS (
    SELECT unnest(generate_series(min(minute_end), max(minute_end), INTERVAL 1 MINUTE))
           AS evaluated_at
    FROM entries
)
SELECT task || '_model_updated' AS rule, evaluated_at, nullif(count(entry_id), 0) AS n_lines,
       if(count(entry_id) > 0, 'firing', 'no_data') AS state
FROM (SELECT *, unnest(['sentiment', 'spam']) AS task FROM minutes) LEFT JOIN entries
  ON minute_end = evaluated_at AND container = 'deployment-' || task || '-model-updater-1'
 AND contains(line, task || '-api reloaded successfully')
GROUP BY task, evaluated_at
"""

VALUE_ALERT_EPISODES = f"""
WITH {LOG_ENTRIES_CTE},
selected AS (
    SELECT 'broad_drift' AS rule, 'critical' AS severity, container, minute_end
    FROM entries WHERE is_drift_report AND status = 'drift_detected' AND p_value < 0.5
    UNION ALL
    SELECT 'low_mean_confidence', 'warning', container, minute_end
    FROM entries WHERE event = 'prediction_stats' AND avg_confidence > 0 AND avg_confidence < 0.6
),
firing AS (
    SELECT rule, severity, container, minute_end + to_minutes(age) AS evaluated_at, count(*) AS n
    FROM (SELECT *, unnest(range(5)) AS age FROM selected) GROUP BY ALL
),
runs AS (
    SELECT *, evaluated_at - to_minutes(row_number() OVER in_order) AS run
    FROM firing WINDOW in_order AS (PARTITION BY rule, container ORDER BY evaluated_at)
)
SELECT rule, container, min(evaluated_at) AS started_at,
       max(evaluated_at) + to_minutes(1) AS resolved_at, severity, max(n) AS peak_entries
FROM runs GROUP BY rule, container, severity, run
"""
