"""DuckDB SQL equivalents of the corpus data quality checks and profiling jobs."""

_CORPORA_CTE = """corpora AS (
    SELECT 'reviews' AS corpus, split, text, label::VARCHAR AS label, label IN (0, 1) AS known
    FROM reviews
    UNION ALL
    SELECT 'messages', split, text, label, label IN ('spam', 'not_spam') FROM messages
)"""

_TRAIN_LENGTHS_CTE = """lengths AS (
    SELECT review_id, label, length(text) AS n_chars
    FROM reviews WHERE split = 'train' AND text IS NOT NULL
)"""

CORPUS_DATA_CHECKS = f"""
WITH {_CORPORA_CTE}
SELECT corpus, split, count(*) AS n_rows,
       count(*) - count(text) AS null_texts,
       count(*) - count(label) AS null_labels,
       count(*) FILTER (NOT known) AS bad_labels,
       count(*) FILTER (text IS NULL OR known IS NOT TRUE) AS bad_rows,
       bad_rows = 0 AS passed
FROM corpora GROUP BY corpus, split
"""

CORPUS_NULL_COUNTS = f"""
WITH {_CORPORA_CTE},
wide AS (
    SELECT corpus, split, count(*) AS n_rows, count(text) AS n_texts, count(label) AS n_labels
    FROM corpora GROUP BY corpus, split
)
SELECT corpus, split, n_rows,
       unnest([rtrim(corpus, 's') || '_id', 'text', 'label']) AS column_name,
       unnest([0, n_rows - n_texts, n_rows - n_labels]) AS n_null
FROM wide
"""

UNKNOWN_SPAM_LABELS = """
SELECT label, count(*) AS n_rows, min(message_id) AS first_message_id
FROM messages WHERE label IS NULL OR label NOT IN ('spam', 'not_spam') GROUP BY label
"""

DUPLICATE_COUNTS = f"""
WITH {_CORPORA_CTE},
marked AS (
    SELECT *, count(DISTINCT label) OVER (PARTITION BY corpus, split, text) AS n_labels FROM corpora
)
SELECT corpus, split, count(*) AS n_rows,
       count(*) - count(DISTINCT [text, label]) AS duplicate_rows,
       count(*) - count(DISTINCT [text]) AS duplicate_texts,
       count(DISTINCT text) FILTER (n_labels > 1) AS conflicting_texts
FROM marked GROUP BY corpus, split
"""

LABEL_DISTRIBUTION = f"""
WITH {_CORPORA_CTE}
SELECT corpus, split, label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY corpus, split) AS share
FROM corpora WHERE label IS NOT NULL GROUP BY corpus, split, label
"""

SPLIT_PROFILE = """
SELECT count(*) FILTER (split = 'train') AS train_size,
       count(*) FILTER (split = 'test') AS test_size,
       count(*) FILTER (split = 'train' AND label = 1) AS train_positive,
       count(*) FILTER (split = 'train' AND label = 0) AS train_negative,
       count(*) FILTER (split = 'test' AND label = 1) AS test_positive,
       count(*) FILTER (split = 'test' AND label = 0) AS test_negative,
       42 AS random_seed
FROM reviews
"""

LABEL_PREVIEWS = """
SELECT label, review_id, left(text, 300) AS preview
FROM reviews WHERE split = 'train' AND text IS NOT NULL AND label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY review_id) = 1
"""

LENGTH_SUMMARY = f"""
WITH {_CORPORA_CTE},
lengths AS (SELECT corpus, split, length(text) AS n FROM corpora WHERE text IS NOT NULL)
SELECT corpus, split, count(*) AS n_texts, avg(n) AS mean_length, stddev_samp(n) AS std_length,
       min(n) AS min_length, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
       quantile_cont(n, 0.75) AS q3, max(n) AS max_length
FROM lengths GROUP BY corpus, split
"""

LENGTH_BOX_BY_LABEL = f"""
WITH {_TRAIN_LENGTHS_CTE},
quartiles AS (
    SELECT label, quantile_cont(n_chars, 0.25) AS q1, quantile_cont(n_chars, 0.5) AS median,
           quantile_cont(n_chars, 0.75) AS q3
    FROM lengths GROUP BY label
)
SELECT label, count(*) AS n_texts, avg(n_chars) AS mean_length, min(n_chars) AS min_length,
       least(q1, min(n_chars) FILTER (n_chars >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       q1, median, q3,
       greatest(q3, max(n_chars) FILTER (n_chars <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       max(n_chars) AS max_length
FROM lengths JOIN quartiles USING (label) GROUP BY label, q1, median, q3
"""

LENGTH_HISTOGRAM = f"""
WITH {_TRAIN_LENGTHS_CTE},
ranged AS (SELECT n_chars, min(n_chars) OVER () AS low, max(n_chars) OVER () AS high FROM lengths),
binned AS (
    SELECT if(low = high, 25, least(50 * (n_chars - low) // greatest(high - low, 1), 49)) AS bin,
           count(*) AS n_texts
    FROM ranged GROUP BY bin
),
edges AS (
    SELECT DISTINCT low - if(low = high, 0.5, 0)::DOUBLE AS lo,
                    high + if(low = high, 0.5, 0)::DOUBLE AS hi
    FROM ranged
),
bins AS (SELECT lo, hi, unnest(range(50)) AS bin FROM edges)
SELECT bin::INTEGER AS bin, lo + bin * (hi - lo) / 50 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_end, coalesce(n_texts, 0) AS n_texts
FROM bins LEFT JOIN binned USING (bin)
"""

LENGTH_OUTLIERS = f"""
WITH {_TRAIN_LENGTHS_CTE},
quartiles AS (
    SELECT *, quantile_cont(n_chars, 0.25) OVER () AS q1, quantile_cont(n_chars, 0.75) OVER () AS q3
    FROM lengths
),
fenced AS (
    SELECT review_id, n_chars, q1 - 1.5 * (q3 - q1) AS lower_bound,
           q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM quartiles
)
SELECT *, 100 * count(*) OVER () / (SELECT count(*) FROM lengths) AS outlier_percent
FROM fenced WHERE n_chars NOT BETWEEN lower_bound AND upper_bound
"""
