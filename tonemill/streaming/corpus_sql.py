"""Batch DuckDB SQL equivalents of the streaming jobs in ``corpus``."""

from tonemill.plans.shared_sql import CSV_RECORDS, TERMS

STREAM_CORPUS_UPSERT = f"""
WITH {CSV_RECORDS}
SELECT split, review_index, record_id, text, label FROM records WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY split, review_index ORDER BY record_id DESC) = 1
"""

STREAM_TERM_COUNTS = f"""
WITH {TERMS}
SELECT label, term, count(*) AS n, count(DISTINCT review_id) AS df
FROM train_terms WHERE label IN (0, 1) GROUP BY ALL
"""

STREAM_LABEL_BALANCE = """
SELECT posted_at::DATE AS day, split,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       count(*) - n_positive - n_negative AS n_other,
       n_positive / nullif(n_positive + n_negative, 0) AS positive_share
FROM reviews WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""
