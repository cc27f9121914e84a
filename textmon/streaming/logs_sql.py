"""DuckDB SQL for the expected output of the log streams once all input is processed."""

from textmon.plans.alerts_sql import MONITORING_ALERT_RULES
from textmon.plans.dashboards_sql import LOG_ENTRIES_CTE, window_ends_sql
from textmon.plans.log_views_sql import LOG_STORE_LOAD

INGESTED_EVENTS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT entry_id, ts, container, log_stream, service, event, status, level, metric,
       coalesce(detector, detector_type) AS detector, sample_size, p_value, threshold
FROM entries
"""

PREDICTION_RATES = f"""
WITH {LOG_ENTRIES_CTE}
SELECT service, window_end, count(*) AS n_events, count(*) / 300 AS rate_5m,
       count(*) FILTER (minute_end = window_end) / 60 AS rate_1m,
       avg(probability) AS mean_probability
FROM (SELECT *, {window_ends_sql(5)} AS window_end FROM entries)
WHERE event = 'prediction' AND service IS NOT NULL GROUP BY service, window_end
"""

RETAINED_VOLUMES = f"""
SELECT * FROM ({LOG_STORE_LOAD}) QUALIFY hour_end > max(last_ts) OVER () - INTERVAL 24 HOUR
"""

ALERT_EPISODES = f"""
WITH evaluations AS ({MONITORING_ALERT_RULES}),
firing AS (
    SELECT *, lag(evaluated_at) OVER (PARTITION BY rule, container ORDER BY evaluated_at)
              IS DISTINCT FROM evaluated_at - INTERVAL 1 MINUTE AS is_start
    FROM evaluations WHERE state = 'firing'
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY rule, container ORDER BY evaluated_at)
              AS episode
    FROM firing
)
SELECT rule, container, min(evaluated_at) AS started_at,
       max(evaluated_at) + INTERVAL 1 MINUTE AS resolved_at, severity,
       max(n_entries) AS peak_entries
FROM numbered GROUP BY rule, container, severity, episode
"""
