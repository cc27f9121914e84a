"""DuckDB SQL equivalents of the prediction monitoring jobs."""

_FEED_CTE = """records AS (
    SELECT record_id, make_timestamp(epoch_us(ts)) AS ts, service, replica_id, kind,
           CASE WHEN valid THEN label END AS label,
           CASE WHEN valid THEN 2 * abs(probability - 0.5) END AS confidence
    FROM (
        SELECT DISTINCT *,
               kind = 'prediction' AND probability BETWEEN 0 AND 1 AND label IN (0, 1) AS valid
        FROM monitor_feed
    )
),
lives AS (
    SELECT *, count(*) FILTER (kind = 'reset')
              OVER (PARTITION BY service, replica_id ORDER BY ts, record_id) AS life
    FROM records
),
feed AS (
    SELECT *, life = max(life) OVER (PARTITION BY service, replica_id) AS is_current,
           count(label) OVER (PARTITION BY service, replica_id, life) AS n_in_life,
           count(label) OVER (PARTITION BY service, replica_id, life ORDER BY ts, record_id)
               AS ordinal
    FROM lives
),
alerts AS (FROM feed WHERE ordinal % 100 = 0 AND confidence < 0.6)"""

_STATISTICS_SQL = """count(p.label) AS n_predictions,
       count(*) FILTER (p.label = 1) AS n_positive, count(*) FILTER (p.label = 0) AS n_negative,
       coalesce(avg(p.label), 0) AS positive_ratio,
       coalesce(avg(p.confidence), 0) AS avg_confidence,
       coalesce(stddev_pop(p.confidence), 0) AS confidence_std,
       count(*) FILTER (p.confidence < 0.6) AS n_low_confidence"""

PREDICTION_WINDOW_STATS = f"""
WITH {_FEED_CTE}
SELECT service, replica_id, {_STATISTICS_SQL}
FROM (SELECT DISTINCT service, replica_id FROM feed)
LEFT JOIN (FROM feed WHERE is_current AND ordinal > n_in_life - 1000) p USING (service, replica_id)
GROUP BY service, replica_id
"""

PREDICTION_STATS_HISTORY = f"""
WITH {_FEED_CTE}
SELECT c.record_id, c.ts, c.service, c.replica_id, {_STATISTICS_SQL}
FROM (FROM feed WHERE kind = 'check') c LEFT JOIN feed p
  ON p.service = c.service AND p.replica_id = c.replica_id AND p.life = c.life
 AND p.ordinal BETWEEN c.ordinal - 999 AND c.ordinal
GROUP BY c.record_id, c.ts, c.service, c.replica_id
"""

LOW_CONFIDENCE_ALERTS = f"""
WITH {_FEED_CTE}
SELECT record_id, ts, service, replica_id, ordinal, confidence FROM alerts
"""

RECENT_ALERTS = f"""
WITH {_FEED_CTE},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY service, replica_id ORDER BY ordinal DESC) AS age
    FROM alerts WHERE is_current
)
SELECT service, replica_id,
       (row_number() OVER (PARTITION BY service, replica_id ORDER BY ordinal))::INTEGER AS position,
       record_id, ts, confidence, age <= 10 AS in_stats
FROM aged WHERE age <= 50
"""

POSITIVE_RATIO_ALERTS = f"""
WITH windows AS ({PREDICTION_WINDOW_STATS}),
expected AS (
    SELECT 'sentiment-api' AS service, avg((probability >= 0.5)::INTEGER) AS share
    FROM holdout_scores
    WHERE task = 'sentiment' AND model_name = 'production' AND probability BETWEEN 0 AND 1
)
SELECT service, replica_id, n_predictions, positive_ratio, coalesce(share, 0.5) AS reference_ratio,
       CASE WHEN n_predictions < 50 THEN 'insufficient_data'
            WHEN abs(positive_ratio - reference_ratio) >= 0.2 THEN 'critical' ELSE 'ok' END AS level
FROM windows LEFT JOIN expected USING (service)
"""
