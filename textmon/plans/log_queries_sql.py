"""The ad-hoc log queries with their default settings, in DuckDB SQL."""

from textmon.plans.dashboards_sql import LOG_ENTRIES_CTE, window_ends_sql

LOG_SEARCH = f"""
WITH {LOG_ENTRIES_CTE}
SELECT entry_id, ts, container, service, level, message, metric, value, threshold
FROM entries WHERE event = 'monitoring_alert'
"""

SERVICE_EVENT_RATES = f"""
WITH {LOG_ENTRIES_CTE}
SELECT service, event, window_end, count(*) AS n_events, count(*) / 300 AS per_second
FROM (SELECT *, {window_ends_sql(5)} AS window_end FROM entries)
WHERE service IS NOT NULL AND event IS NOT NULL GROUP BY ALL
"""

EVENT_FIELD_MEANS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT container, window_end, count(*) AS n_values, avg(probability) AS mean_value
FROM (SELECT *, {window_ends_sql(5)} AS window_end FROM entries)
WHERE event = 'prediction' AND probability IS NOT NULL GROUP BY ALL
"""

EVENT_LABEL_SETS = f"""
WITH {LOG_ENTRIES_CTE}
SELECT container, log_stream, service, event, status, metric,
       coalesce(detector, detector_type) AS detector,
       count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts
FROM entries WHERE event IS NOT NULL GROUP BY ALL
"""
