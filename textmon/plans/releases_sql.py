"""DuckDB SQL equivalents of the run and deployment reports."""

_RELEASES_CTE = """ranked AS (
    SELECT experiment_id, tags['stage'] AS stage, run_id, start_ms,
           contains(lower(concat(array_to_string(map_keys(tags), ' '), ' ', tags['labels'])),
                    'production') AS released,
           row_number() OVER (PARTITION BY experiment_id, tags['stage']
                              ORDER BY start_ms DESC, run_id) AS recency_rank
    FROM tracking_runs WHERE start_ms IS NOT NULL AND tags['stage'] IN ('eval', 'spam_eval')
),
releases AS (
    SELECT experiment_id, stage, run_id, start_ms, make_timestamp(start_ms * 1000) AS started_at,
           recency_rank, recency_rank <= 200 AS in_reach
    FROM ranked WHERE released
    QUALIFY recency_rank = min(recency_rank) OVER (PARTITION BY experiment_id, stage)
)"""

_ACTIONS_CTE = f"""{_RELEASES_CTE},
actions AS (
    SELECT d.*, r.run_id AS target_run_id, r.start_ms, r.started_at,
           CASE WHEN r.run_id IS NULL THEN 'no_run'
                WHEN d.run_start_ms = r.start_ms THEN 'up_to_date' ELSE 'updated' END AS action
    FROM deployments d LEFT JOIN (FROM releases WHERE in_reach) r
      ON r.experiment_id = d.experiment_id
     AND r.stage = CASE service WHEN 'sentiment-api' THEN 'eval'
                                WHEN 'spam-api' THEN 'spam_eval' END
)"""

_EPOCHS_CTE = """epochs AS (
    SELECT run_id, b.epoch AS epoch, count(*) AS n_batches, sum(b.n_rows)::BIGINT AS n_rows,
           sum(b.loss * b.n_rows) / sum(b.n_rows) AS loss,
           sum(b.n_correct) / sum(b.n_rows) AS accuracy
    FROM (SELECT run_id, unnest(batches) AS b FROM tracking_runs)
    WHERE b.epoch IS NOT NULL AND b.n_correct IS NOT NULL AND isfinite(b.loss) AND b.n_rows > 0
    GROUP BY ALL
)"""

LATEST_PRODUCTION_RUNS = f"WITH {_RELEASES_CTE} SELECT * FROM releases"

MODEL_REFRESH = f"""
WITH {_ACTIONS_CTE}
SELECT deployment_id, action, if(action = 'updated', target_run_id, run_id) AS run_id,
       if(action = 'updated', start_ms, run_start_ms) AS run_start_ms
FROM actions
"""

STALE_DEPLOYMENTS = rf"""
WITH {_ACTIONS_CTE},
stale AS (
    SELECT *, CASE WHEN regexp_matches(downloaded_at, '^[0-9-]+T[0-9:.]+(Z|[+-]\d\d:\d\d)$')
                   THEN make_timestamp(epoch_us(TRY_CAST(downloaded_at AS TIMESTAMPTZ)))
                   END AS fetched
    FROM actions WHERE action = 'updated'
)
SELECT deployment_id, target_run_id,
       strftime(started_at, '%Y-%m-%d %H:%M:%S UTC') AS target_started,
       CASE WHEN run_start_ms < start_ms THEN 'behind'
            WHEN run_start_ms > start_ms THEN 'ahead' ELSE 'no_metadata' END AS reason,
       coalesce(strftime(fetched, '%Y-%m-%d %H:%M:%S UTC'), 'unknown') AS downloaded
FROM stale
"""

EPOCH_HISTORY = f"WITH {_EPOCHS_CTE} SELECT * FROM epochs"

BEST_EPOCHS = f"""
WITH {_EPOCHS_CTE}
SELECT run_id, count(*) AS n_epochs,
       first(epoch ORDER BY accuracy DESC, epoch) FILTER (accuracy > 0) AS best_epoch,
       max(accuracy) FILTER (accuracy > 0) AS best_accuracy
FROM epochs GROUP BY run_id
"""
