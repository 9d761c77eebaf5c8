"""DuckDB SQL equivalents of the ``scoring`` queries."""

from tonemill.plans.shared_sql import (
    RAW_TERMS,
    REPLY_ENTRIES,
    TEXT_INSTANCES,
    all_numeric,
    scored_cte,
)

SCORING_REQUESTS_DECODE = f"""
WITH {TEXT_INSTANCES},
    requests AS (SELECT DISTINCT * FROM scoring_requests),
    vector_rows AS (
        SELECT request_id, (generate_subscripts(lines, 1) - 1)::INT AS pos, unnest(lines) AS line
        FROM (SELECT *, list_filter(string_split(body, chr(10)), lambda l: l <> '') AS lines
              FROM requests WHERE content_type = 'text/csv')),
    instances AS (
        SELECT request_id, pos, text AS instance FROM text_instances
        UNION ALL
        SELECT request_id, pos, line
        FROM (SELECT *, string_split(line, ',') AS cells FROM vector_rows)
        QUALIFY bool_and(len(cells) = 500 AND {all_numeric("cells")})
                  OVER (PARTITION BY request_id))
SELECT request_id, coalesce(pos, -1) AS pos,
       CASE WHEN instance IS NOT NULL THEN 'ok'
            WHEN content_type IN ('application/json', 'text/csv') THEN 'bad_body'
            ELSE 'bad_type' END AS status,
       instance
FROM requests LEFT JOIN instances USING (request_id)
"""

ENDPOINT_REPLIES_DECODE = f"""
WITH {REPLY_ENTRIES}
SELECT reply_id, coalesce(pos, -1) AS pos, endpoint, prediction, score
FROM replies LEFT JOIN reply_entries USING (reply_id, endpoint)
"""

TOP_WEIGHTED_TERMS = """
WITH weights AS (SELECT *, count(*) FILTER (weight = 0) OVER () AS n_zero
                 FROM saved_model WHERE term <> '<INTERCEPT>')
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sign * weight, term)::INT AS rank,
       term, weight, n_zero
FROM (SELECT *, unnest(['negative', 'positive']) AS side, unnest([1, -1]) AS sign FROM weights)
QUALIFY rank <= 10
"""

EXPLAIN_REVIEW_SCORES = f"""
WITH {RAW_TERMS},
    effects AS (
        SELECT review_id, term, count(*)::INT AS n, count(*) * weight AS contribution
        FROM raw_terms JOIN saved_model USING (term) WHERE weight <> 0
        GROUP BY review_id, term, weight)
SELECT review_id,
       row_number() OVER (PARTITION BY review_id
                          ORDER BY abs(contribution) DESC, term)::INT AS rank,
       term, n, contribution
FROM effects QUALIFY rank <= 10
"""

FILM_SCORE_SUMMARY = f"""
WITH {scored_cte("reviews", "review_id")}
SELECT film_id, count(*) AS n_reviews, sum(prediction)::BIGINT AS n_predicted_positive,
       avg(score) AS mean_score, count(*) FILTER (label IN (0, 1)) AS n_labelled,
       avg((prediction = label)::INT) FILTER (label IN (0, 1)) AS accuracy
FROM scored WHERE film_id IS NOT NULL GROUP BY film_id
"""
