"""DuckDB SQL equivalents of the ``text`` queries."""

from tonemill.plans.shared_sql import TERMS, TOKENS, TREEBANK, WORDS, pieces

_LINES = f"""
    lines AS (
        SELECT line_id, channel, fields[2:] AS tokens
        FROM (SELECT *, {pieces("line")} AS fields FROM label_lines)
        WHERE fields[1] IN ('__label__0', '__label__1'))"""

TOKENIZE_WHITESPACE = f"SELECT review_id, {TOKENS} AS tokens FROM reviews"

TOKENIZE_TREEBANK = f"SELECT review_id, {TREEBANK} AS tokens FROM reviews"

TOKENIZE_WORDS = f"SELECT review_id, {WORDS} AS tokens FROM reviews"

REMOVE_STOPWORDS = f"""
WITH {TERMS},
    kept AS (SELECT review_id, string_agg(term, ' ' ORDER BY place) AS joined, count(*) AS n
             FROM terms GROUP BY ALL)
SELECT review_id, coalesce(joined, '') AS clean_text, coalesce(n, 0)::INT AS n_kept,
       (len({TOKENS}) - n_kept)::INT AS n_removed
FROM reviews LEFT JOIN kept USING (review_id)
"""

WORD_NGRAMS = f"""
WITH {_LINES}
SELECT line_id,
       tokens || list_transform(list_zip(tokens, tokens[2:], true), lambda p: p[1] || ' ' || p[2])
         AS ngrams
FROM lines
"""

PRUNE_RARE_TERMS = f"""
WITH {_LINES},
    uses AS (SELECT line_id, channel, unnest(tokens) AS term,
                    generate_subscripts(tokens, 1) AS place
             FROM lines),
    common AS (SELECT term FROM uses WHERE channel = 'train' GROUP BY term HAVING count(*) >= 2),
    kept AS (SELECT line_id, list(term ORDER BY place) AS survivors
             FROM uses SEMI JOIN common USING (term) GROUP BY line_id)
SELECT line_id, coalesce(survivors, []) AS tokens,
       (len(lines.tokens) - coalesce(len(survivors), 0))::INT AS n_dropped
FROM lines LEFT JOIN kept USING (line_id)
"""
