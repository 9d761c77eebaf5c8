"""DuckDB reference queries for ``evaluation``."""

from tonemill.plans.shared_sql import LABELLED_REPLIES, TOKENS

COMPARE_PREDICTIONS = f"""
WITH {LABELLED_REPLIES}
SELECT reply_id, endpoint, review_id, label, prediction, score, prediction = label AS correct
FROM judged
"""

ENDPOINT_ACCURACY = f"""
WITH {LABELLED_REPLIES}
SELECT endpoint,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       (tp + tn) / count(*) AS accuracy,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_label_auc
FROM judged GROUP BY endpoint
"""

ENDPOINT_LOSS = f"""
WITH {LABELLED_REPLIES}
SELECT endpoint, count(*) AS n,
       avg(-ln(CASE WHEN label = 1 THEN p ELSE 1 - p END)) AS cross_entropy,
       avg(pow(score - label, 2)) AS squared_error,
       avg(((score > 0.5) = (label = 1))::INT) AS accuracy
FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM judged) GROUP BY endpoint
"""

SCORE_ROC_AREA = f"""
WITH {LABELLED_REPLIES},
    ranked AS (
        SELECT endpoint, label,
               rank() OVER (PARTITION BY endpoint ORDER BY score)
                 + (count(*) OVER (PARTITION BY endpoint, score) - 1) / 2 AS mid_rank
        FROM judged)
SELECT endpoint,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
         / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY endpoint
"""

SCORE_THRESHOLD_SWEEP = f"""
WITH {LABELLED_REPLIES},
    calls AS (SELECT *, score > threshold_pct / 100 AS called
              FROM (SELECT endpoint, label, score, unnest(range(101))::INT AS threshold_pct
                    FROM judged))
SELECT endpoint, threshold_pct,
       count(*) FILTER (called AND label = 1) AS tp, count(*) FILTER (called AND label = 0) AS fp,
       avg(called::INT) FILTER (label = 1) AS tpr, avg(called::INT) FILTER (label = 0) AS fpr,
       avg((called = (label = 1))::INT) AS accuracy
FROM calls GROUP BY ALL
"""

ACCURACY_BY_LENGTH = f"""
WITH {LABELLED_REPLIES}
SELECT endpoint, least(len({TOKENS}) // 50 * 50, 250)::INT AS length_from, count(*) AS n,
       avg((prediction = label)::INT) AS accuracy
FROM judged GROUP BY ALL
"""

ENDPOINT_AGREEMENT = f"""
WITH {LABELLED_REPLIES},
    latest AS (
        SELECT endpoint, review_id, prediction, prediction = label AS good FROM judged
        QUALIFY row_number() OVER (PARTITION BY endpoint, review_id
                                   ORDER BY answered_at DESC, reply_id DESC) = 1)
SELECT a.endpoint AS endpoint_a, b.endpoint AS endpoint_b,
       count(*) FILTER (a.good AND b.good) AS both_right,
       count(*) FILTER (a.good AND NOT b.good) AS only_a_right,
       count(*) FILTER (NOT a.good AND b.good) AS only_b_right,
       count(*) FILTER (NOT a.good AND NOT b.good) AS both_wrong,
       avg((a.prediction = b.prediction)::INT) AS agreement
FROM latest a JOIN latest b ON a.review_id = b.review_id AND a.endpoint < b.endpoint GROUP BY ALL
"""
