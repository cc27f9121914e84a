"""Log store volumes and dashboard views in DuckDB SQL, computed with a full scan."""

from textmon.plans import dashboards_sql as panels

LOG_STORE_LOAD = f"""
WITH {panels.LOG_ENTRIES_CTE}
SELECT container, date_trunc('hour', minute_end + INTERVAL 59 MINUTE) AS hour_end,
       count(*) AS n_lines, count(document) AS n_events,
       coalesce(sum(strlen(line)), 0)::BIGINT AS n_bytes, min(ts) AS first_ts, max(ts) AS last_ts
FROM entries GROUP BY ALL
"""

DASHBOARD_RANGE_REFRESH = f"""
WITH views AS (
    SELECT make_timestamp((max(epoch_us(ts)) + 59999999) // 60000000 * 60000000)
           - to_hours(unnest([0, 12])) AS viewed_at
    FROM container_logs
),
volumes AS ({panels.PREDICTION_VOLUME_SERIES}),
updaters AS ({panels.MODEL_UPDATER_ACTIVITY}),
points (hours, metric, source, window_end, value) AS (
    SELECT 1, status, container, window_end, per_second FROM ({panels.DRIFT_EVENT_RATES})
    UNION ALL
    SELECT 1, 'predictions_last_hour', container, window_end, n_last_hour FROM volumes
    UNION ALL
    SELECT 1, 'prediction_rate', container, window_end, per_second FROM volumes WHERE per_second > 0
    UNION ALL
    SELECT 1, metric, service, window_end, mean_value FROM ({panels.MEAN_VALUE_SERIES})
    UNION ALL
    SELECT 6, 'calls_' || status_type, app, window_end, n_calls FROM ({panels.API_CALLS_BY_STATUS})
    UNION ALL
    SELECT 6, task || '_up_to_date', container, window_end, n_up_to_date
    FROM updaters WHERE n_up_to_date > 0
    UNION ALL
    SELECT 6, task || '_reloads', container, window_end, n_reloads FROM updaters WHERE n_reloads > 0
    UNION ALL
    SELECT 6, 'sessions', 'ui', window_end, n_sessions FROM ({panels.UI_SESSIONS})
)
SELECT viewed_at, metric, source, window_end, value::DOUBLE AS value
FROM views JOIN points ON window_end > viewed_at - to_hours(hours) AND window_end <= viewed_at
"""
