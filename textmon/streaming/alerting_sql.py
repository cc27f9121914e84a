"""DuckDB SQL for alert notifications under the default rules and the scheduled rule edit."""

from textmon.plans.alerts_sql import MONITORING_ALERT_RULES
from textmon.plans.dashboards_sql import LOG_ENTRIES_CTE

_RULE_EDIT_TIMESTAMP = "TIMESTAMP '2025-03-04 09:10:00'"

ALERT_NOTIFICATIONS = f"""
WITH evaluations AS ({MONITORING_ALERT_RULES}),
{LOG_ENTRIES_CTE},
firing AS (
    SELECT rule, container, evaluated_at, n_entries FROM evaluations
    WHERE CASE WHEN evaluated_at < {_RULE_EDIT_TIMESTAMP} THEN state = 'firing'
               WHEN rule = 'multiple_drift_events' THEN n_entries > 1
               ELSE state = 'firing' AND rule != 'very_low_p_value' END
    UNION ALL
    SELECT task || '_model_updated', container, minute_end, count(*)
    FROM (SELECT *, unnest(['sentiment', 'spam']) AS task FROM entries)
    WHERE contains(container, task || '-model-updater') AND minute_end >= {_RULE_EDIT_TIMESTAMP}
      AND contains(line, task || '-api reloaded successfully')
    GROUP BY ALL
),
fired AS (SELECT rule, container, evaluated_at + INTERVAL 1 MINUTE AS evaluated_at FROM firing)
SELECT rule, container, evaluated_at AS notified_at, 'firing' AS state, n_entries
FROM firing ANTI JOIN fired USING (rule, container, evaluated_at)
UNION ALL
SELECT rule, container, evaluated_at, 'resolved', NULL
FROM fired ANTI JOIN firing USING (rule, container, evaluated_at)
"""
