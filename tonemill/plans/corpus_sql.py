"""DuckDB reference queries for ``corpus``."""

LABEL_COUNTS = "SELECT split, label, count(*) AS n FROM reviews GROUP BY ALL"

FILTER_BY_LABEL = (
    "SELECT review_id, text, label FROM reviews WHERE split = 'train' AND label = 1"
)

ATTACH_LABELS = """
SELECT seq_id, split, ids, label
FROM review_sequences JOIN (SELECT DISTINCT * FROM sequence_labels) USING (seq_id)
"""

CORPUS_COUNTS = """
SELECT coalesce(s.split, '(none)') AS split, count(s.seq_id) AS n_sequences,
       count(label) AS n_labels, count(s.seq_id) FILTER (label IS NULL) AS n_unlabelled
FROM review_sequences s FULL JOIN (SELECT DISTINCT * FROM sequence_labels) l ON s.seq_id = l.seq_id
GROUP BY 1
"""

HOLDOUT_HEAD = """
SELECT seq_id,
       CASE WHEN row_number() OVER (ORDER BY seq_id) <= least(10000, 2 * count(*) OVER () // 5)
            THEN 'validation' ELSE 'fit' END AS role
FROM review_sequences WHERE split = 'train'
"""

HOLDOUT_TAIL = """
SELECT seq_id, row_number() OVER (ORDER BY seq_id) - 1 AS pos,
       CASE WHEN pos < 3 * count(*) OVER () // 5 THEN 'fit' ELSE 'validation' END AS role
FROM review_sequences WHERE split = 'train'
"""

LOOKUP_ROWS = """
SELECT split, row_number() OVER (PARTITION BY split ORDER BY review_id) - 1 AS pos,
       review_id, text, label
FROM reviews QUALIFY pos IN (0, 1, 2)
"""
