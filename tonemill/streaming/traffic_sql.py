"""Batch DuckDB SQL equivalents of the streaming jobs in ``traffic``."""

from tonemill.plans.shared_sql import LABELLED_REPLIES, TEXT_INSTANCES, scored_cte

STREAM_SCORE_REQUESTS = f"""
WITH {TEXT_INSTANCES}, {scored_cte("text_instances", "request_id, pos")}
SELECT request_id, pos, margin, score, prediction FROM scored
"""

STREAM_DAILY_ACCURACY = f"""
WITH {LABELLED_REPLIES}
SELECT answered_at::DATE AS day, endpoint, count(*) AS n,
       count(*) FILTER (prediction = label) AS n_correct, n_correct / n AS accuracy
FROM judged GROUP BY 1, 2
"""
