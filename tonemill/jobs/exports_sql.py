"""DuckDB reference queries for the ``exports`` jobs."""

from tonemill.plans.shared_sql import (
    DECODED,
    PREPARED_REVIEWS,
    RANKS,
    L2_NORMALIZED_TFIDF,
    last_n,
    padded,
)

CORPUS_EXPORT_JOB = f"""
WITH {DECODED}
SELECT seq_id, split, replace(text, '<START> ', '') AS text, label
FROM decoded JOIN (SELECT DISTINCT * FROM sequence_labels) USING (seq_id)
"""

WRITE_LABELED_CSV = "SELECT review_id, split, text, label FROM reviews"

LABEL_LINES_EXPORT = f"""
WITH {PREPARED_REVIEWS}
SELECT split, array_to_string(['__label__' || label] || tokens, ' ') AS line
FROM prepared WHERE label IN (0, 1)
"""

FEATURE_CSV_EXPORT = f"""
WITH {L2_NORMALIZED_TFIDF},
    sizes AS (SELECT split, label, count(*) AS n_lines
              FROM reviews WHERE label IN (0, 1) GROUP BY ALL),
    sums AS (SELECT split, label, pos, count(*) AS filled, sum(value::FLOAT) AS amount
             FROM unit_tfidf JOIN reviews USING (review_id) GROUP BY ALL)
SELECT split, label, pos, n_lines, coalesce(filled, 0) AS n_nonzero, coalesce(amount, 0) AS total
FROM (SELECT *, unnest(range(500))::INT AS pos FROM sizes) LEFT JOIN sums USING (split, label, pos)
"""

TEXT_TO_PADDED_SEQUENCES = f"""
WITH {RANKS},
    words AS (
        SELECT review_id,
               list(CASE WHEN rank + 3 < 10000 THEN rank + 3 ELSE 2 END ORDER BY place) AS known
        FROM raw_terms LEFT JOIN ranks USING (term) GROUP BY review_id),
    encoded AS (SELECT *, [1] || coalesce(known, []) AS whole
                FROM reviews LEFT JOIN words USING (review_id))
SELECT review_id, split, label, {padded(last_n("whole", 256), 256)} AS ids FROM encoded
"""
