"""The hourly health table in DuckDB SQL, computed over all logs as a single batch."""

from textmon.plans.dashboards_sql import LOG_ENTRIES_CTE

SERVICE_HOURLY_ROLLUP = f"""
WITH {LOG_ENTRIES_CTE}
SELECT app, time_bucket(INTERVAL 1 HOUR, minute_end + INTERVAL 59 MINUTE) AS hour_end,
       count(status_type) AS n_calls, count(*) FILTER (status_type = 'error') AS n_errors,
       count(*) FILTER (event = 'prediction') AS n_predictions,
       avg(probability) FILTER (event = 'prediction') AS mean_probability,
       count(*) FILTER (event = 'monitoring_alert') AS n_alerts,
       count(*) FILTER (event = 'drift_report' AND status = 'drift_detected') AS n_drift
FROM entries WHERE app IS NOT NULL GROUP BY ALL
"""
