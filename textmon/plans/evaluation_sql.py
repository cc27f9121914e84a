"""The evaluation reports in DuckDB SQL."""

_EXAMPLES_CTE = """inputs AS (
    SELECT 'sentiment' AS task, review_id AS example_id, split,
           CASE WHEN label IN (0, 1) THEN label END AS truth
    FROM reviews WHERE text IS NOT NULL
    UNION ALL
    SELECT 'spam', message_id, split, CASE label WHEN 'spam' THEN 1 WHEN 'not_spam' THEN 0 END
    FROM messages WHERE text IS NOT NULL
),
test_inputs AS (FROM inputs WHERE split = 'test'),
examples AS (FROM test_inputs WHERE truth IS NOT NULL)"""

_SCORED_EXAMPLES_CTE = f"""{_EXAMPLES_CTE},
latest AS (
    FROM holdout_scores
    QUALIFY row_number() OVER (PARTITION BY task, model_name, example_id ORDER BY score_id DESC) = 1
),
pairs AS (
    SELECT task, model_name, truth, probability, (probability > 0.5)::INTEGER AS predicted
    FROM latest JOIN examples USING (task, example_id) WHERE probability BETWEEN 0 AND 1
)"""

MAJORITY_BASELINE = f"""
WITH {_EXAMPLES_CTE},
majorities AS (
    SELECT task, (avg(truth) > 0.5)::INTEGER AS majority_label
    FROM inputs WHERE split = 'train' AND truth IS NOT NULL GROUP BY task
)
SELECT task, majority_label, count(truth) AS n_test,
       coalesce(avg((truth = majority_label)::INTEGER), 0) AS accuracy,
       coalesce(2 * sum(truth * majority_label) / nullif(sum(truth + majority_label), 0), 0) AS f1
FROM majorities LEFT JOIN examples USING (task) GROUP BY task, majority_label
"""

CONFUSION_MATRICES = f"""
WITH {_SCORED_EXAMPLES_CTE},
cells AS (
    SELECT task, model_name, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT task, model_name FROM pairs)
)
SELECT task, model_name, truth, predicted, count(probability) AS n_examples
FROM cells LEFT JOIN pairs USING (task, model_name, truth, predicted) GROUP BY ALL
"""

CLASS_REPORT = f"""
WITH {_SCORED_EXAMPLES_CTE},
counts AS (
    SELECT task, model_name, c, count(*) FILTER (truth = c AND predicted = c) AS hits,
           count(*) FILTER (predicted = c) AS chosen, count(*) FILTER (truth = c) AS support,
           avg((truth = predicted)::INTEGER) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS c FROM pairs) GROUP BY ALL
),
classes AS (
    SELECT task, model_name, c::VARCHAR AS class_name, hits / greatest(chosen, 1) AS "precision",
           hits / greatest(support, 1) AS recall, 2 * hits / greatest(chosen + support, 1) AS f1,
           support, accuracy
    FROM counts
)
FROM classes
UNION ALL
SELECT task, model_name, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY task, model_name
UNION ALL
SELECT task, model_name, 'weighted', sum("precision" * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY task, model_name
"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED_EXAMPLES_CTE},
decisions AS (
    SELECT *, probability >= threshold_percent / 100 AS says_one
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_percent FROM pairs)
),
cells AS (
    SELECT task, model_name, threshold_percent,
           count(*) FILTER (truth = 1 AND says_one) AS tp,
           count(*) FILTER (truth = 0 AND says_one) AS fp,
           count(*) FILTER (truth = 1 AND NOT says_one) AS fn,
           count(*) FILTER (truth = 0 AND NOT says_one) AS tn
    FROM decisions GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM cells
"""

QUALITY_GATE = f"""
WITH {_SCORED_EXAMPLES_CTE},
outputs AS (
    SELECT task, model_name, count(*) AS n_outputs,
           count(*) FILTER ((probability BETWEEN 0 AND 1) IS NOT TRUE) AS n_invalid,
           count(DISTINCT example_id) FILTER (split = 'test') AS n_covered
    FROM holdout_scores LEFT JOIN test_inputs USING (task, example_id) GROUP BY ALL
),
quality AS (
    SELECT task, model_name, avg((truth = predicted)::INTEGER) AS accuracy,
           2 * sum(truth * predicted) / greatest(sum(truth + predicted), 1) AS f1
    FROM pairs GROUP BY ALL
),
gate AS (
    SELECT task, model_name, coalesce(n, 0) AS n_inputs, n_outputs, n_invalid,
           coalesce(n, 0) - n_covered AS n_missing, coalesce(accuracy, 0) AS accuracy,
           coalesce(f1, 0) AS f1
    FROM outputs LEFT JOIN quality USING (task, model_name)
    LEFT JOIN (SELECT task, count(*) AS n FROM test_inputs GROUP BY task) USING (task)
)
SELECT *, least(accuracy, f1) >= 0.85 AND n_invalid + n_missing = 0 AND n_outputs = n_inputs
          AS passed
FROM gate
"""
