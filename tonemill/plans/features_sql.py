"""DuckDB SQL equivalents of the ``features`` queries."""

from tonemill.plans.shared_sql import L2_NORMALIZED_TFIDF, VOCABULARY

FIT_VOCABULARY = f"WITH {VOCABULARY} SELECT term, pos, n, df FROM vocabulary"

COUNT_VECTORS = f"""
WITH {VOCABULARY}
SELECT review_id, pos, term, count(*)::INT AS n FROM terms JOIN vocabulary USING (term) GROUP BY ALL
"""

TFIDF = f"""
WITH {VOCABULARY}
SELECT review_id, term, sum(idf) AS value FROM terms JOIN vocabulary USING (term) GROUP BY ALL
"""

TFIDF_L2 = f"WITH {L2_NORMALIZED_TFIDF} SELECT review_id, term, value FROM unit_tfidf"

DENSE_FEATURES = f"""
WITH {L2_NORMALIZED_TFIDF}
SELECT review_id, split, label, list(coalesce(value, 0)::FLOAT ORDER BY pos) AS features
FROM (SELECT review_id, split, label, unnest(range(500)) AS pos FROM reviews)
LEFT JOIN unit_tfidf USING (review_id, pos) GROUP BY ALL
"""

CLASS_TERM_CONTRAST = f"""
WITH {VOCABULARY}
SELECT term, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       ln((n_positive + 1) / (n_negative + 1)) AS log_ratio
FROM train_terms SEMI JOIN vocabulary USING (term) GROUP BY term
"""

FEATURE_MATRIX_SPARSITY = f"""
WITH {VOCABULARY},
    per_review AS (
        SELECT review_id, count(*) AS uses, count(pos) AS covered, count(DISTINCT pos) AS filled
        FROM terms LEFT JOIN vocabulary USING (term) GROUP BY review_id)
SELECT split, count(*) AS n_reviews, count(*) FILTER (coalesce(filled, 0) = 0) AS n_empty,
       coalesce(sum(filled), 0)::BIGINT AS n_nonzero, sum(covered) / sum(uses) AS coverage,
       n_nonzero / (n_reviews * nullif((SELECT count(*) FROM vocabulary), 0)) AS density
FROM reviews LEFT JOIN per_review USING (review_id) GROUP BY split
"""
