"""DuckDB reference queries for the ``scoring`` jobs."""

from tonemill.plans.shared_sql import TEXT_INSTANCES, TOKENS, VOCABULARY, scored_cte

SCORE_REVIEWS = f"""
WITH {scored_cte("reviews", "review_id")} SELECT review_id, margin, score, prediction FROM scored
"""

ANSWER_TEXT_REQUESTS = f"""
WITH {TEXT_INSTANCES}, {scored_cte("text_instances", "request_id, pos")}
SELECT request_id, pos, prediction, score FROM scored
"""

SAVED_FEATURES_ON_REQUESTS = f"""
WITH {VOCABULARY}, {TEXT_INSTANCES}
SELECT request_id, uses.pos, term, count(*)::INT AS n, sum(idf) AS value
FROM (SELECT request_id, pos, unnest({TOKENS}) AS term FROM text_instances) uses
JOIN vocabulary USING (term) GROUP BY ALL
"""
