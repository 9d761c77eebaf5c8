"""DuckDB reference SQL for ``vocabulary_refresh`` that recomputes every month from scratch."""

from tonemill.plans.shared_sql import TERMS

INCREMENTAL_VOCABULARY_REFRESH = f"""
WITH {TERMS},
    months AS (
        SELECT month, sum(count(*)) OVER (ORDER BY month) AS covered
        FROM (SELECT date_trunc('month', posted_at)::DATE AS month
              FROM reviews WHERE split = 'train' AND posted_at IS NOT NULL)
        GROUP BY month),
    counts AS (
        SELECT month, covered, term, count(*) AS n, count(DISTINCT review_id) AS df
        FROM months JOIN train_terms ON posted_at < month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT month, term, (row_number() OVER (PARTITION BY month ORDER BY n DESC, term) - 1)::INT AS pos,
       n, df, ln((covered + 1) / (df + 1)) AS idf
FROM counts WHERE df >= 5 QUALIFY pos < 1024
"""
