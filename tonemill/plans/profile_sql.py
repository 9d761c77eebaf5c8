"""DuckDB SQL equivalents of the ``profile`` queries."""

from tonemill.plans.shared_sql import RAW_TERMS, STOP_WORDS, TERMS, TOKENS

_OBSERVATIONS = f"""{TERMS},
    observations AS (
        SELECT 'all' AS scope, ln(count(*)) AS x FROM train_terms GROUP BY term
        UNION ALL
        SELECT ['negative', 'positive'][label + 1], ln(count(*))
        FROM train_terms WHERE label IN (0, 1) GROUP BY label, term)"""

_CLOUD_WORDS = rf"""{TERMS},
    runs AS (
        SELECT review_id, place, generate_subscripts(parts, 1) AS part,
               regexp_replace(ltrim(unnest(parts), ''''), '''s$', '') AS word
        FROM (SELECT *, regexp_extract_all(term, '[\p{{L}}\p{{N}}_'']+') AS parts
              FROM train_terms)),
    remaining AS (
        SELECT * FROM runs
        WHERE NOT regexp_full_match(word, '[0-9]*') AND word NOT IN (SELECT term FROM stop)),
    folded AS (
        SELECT review_id, place, part,
               CASE WHEN word LIKE '%s' AND word NOT LIKE '%ss'
                         AND word[:-2] IN (SELECT word FROM remaining)
                    THEN word[:-2] ELSE word END AS word
        FROM remaining),
    words AS (SELECT word, count(*) AS n FROM folded GROUP BY word)"""

_PHRASES = f"""{_CLOUD_WORDS},
    pairs AS (
        SELECT first_word, second_word, count(*) AS n
        FROM (SELECT word AS first_word,
                     lead(word) OVER (PARTITION BY review_id ORDER BY place, part) AS second_word
              FROM folded)
        GROUP BY ALL),
    cells AS (
        SELECT first_word, second_word, n, total,
               unnest([n, a - n, b - n, total - a - b + n]) AS observed,
               unnest([a * b, a * (total - b),
                       (total - a) * b, (total - a) * (total - b)]) AS product
        FROM (SELECT pairs.*, one.n AS a, two.n AS b, (SELECT count(*) FROM folded) AS total
              FROM pairs JOIN words one ON one.word = first_word
                         JOIN words two ON two.word = second_word)),
    phrases AS (
        SELECT first_word, second_word, n,
               2 * sum(observed * ln(observed * total / product)) AS score
        FROM cells WHERE observed > 0 GROUP BY ALL HAVING score > 30)"""

TERM_FREQ_RAW = f"""
WITH {RAW_TERMS} SELECT term, count(*) AS n FROM raw_terms WHERE split = 'train' GROUP BY term
"""

TERM_FREQ_FILTERED = (
    f"WITH {TERMS} SELECT term, count(*) AS n FROM train_terms GROUP BY term"
)

TERM_FREQ_BY_LABEL = f"""
WITH {TERMS} SELECT label, term, count(*) AS n FROM train_terms WHERE label IN (0, 1) GROUP BY ALL
"""

TOP_TERMS_RAW = f"""
SELECT row_number() OVER (ORDER BY n DESC, term)::INT AS rank, term, n
FROM ({TERM_FREQ_RAW}) QUALIFY rank <= 25
"""

TOP_TERMS = f"""
SELECT row_number() OVER (ORDER BY n DESC, term)::INT AS rank, term, n
FROM ({TERM_FREQ_FILTERED}) QUALIFY rank <= 25
"""

TOP_TERMS_BY_LABEL = f"""
WITH {STOP_WORDS},
    counts AS (
        SELECT label, term, count(*) AS n
        FROM (SELECT quality AS label, unnest({TOKENS}) AS term
              FROM documents JOIN labels USING (doc_id) WHERE quality IS NOT NULL)
        ANTI JOIN stop USING (term) GROUP BY ALL)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY n DESC, term)::INT AS rank, term, n
FROM counts QUALIFY rank <= 25
"""

TOP_TERMS_BY_FILM = f"""
WITH {TERMS},
    counts AS (SELECT film_id, term, count(*) AS n, count(DISTINCT review_id) AS n_reviews
               FROM terms WHERE film_id IS NOT NULL GROUP BY ALL)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY n DESC, term)::INT AS rank,
       term, n, n_reviews
FROM counts QUALIFY rank <= 25
"""

FREQUENCY_SPECTRUM = (
    f"SELECT n, count(*) AS n_terms FROM ({TERM_FREQ_FILTERED}) GROUP BY n"
)

LOG_FREQ_HISTOGRAM = f"""
WITH {_OBSERVATIONS},
    ranges AS (
        SELECT scope, count(*) AS m, min(x) AS lo, max(x) AS hi,
               2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) * pow(count(*), -1 / 3) AS h
        FROM observations GROUP BY scope),
    layouts AS (
        SELECT scope, m,
               CASE WHEN lo = hi THEN 1 WHEN h = 0 THEN least(50, floor(sqrt(m)))
                    ELSE least(50, ceil((hi - lo) / h)) END::INT AS bins,
               CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS start,
               CASE WHEN lo = hi THEN 1 ELSE (hi - lo) / bins END AS width
        FROM ranges),
    filled AS (
        SELECT scope, least(bins - 1, floor(round((x - start) / width, 10))) AS bin, count(*) AS n
        FROM observations JOIN layouts USING (scope) GROUP BY ALL)
SELECT scope, bin::INT AS bin, start + bin * width AS low, start + (bin + 1) * width AS high,
       coalesce(n, 0) AS n_terms, n_terms / (m * width) AS density
FROM (SELECT *, unnest(range(bins)) AS bin FROM layouts) LEFT JOIN filled USING (scope, bin)
"""

LOG_FREQ_DENSITY = f"""
WITH {_OBSERVATIONS},
    ranges AS (
        SELECT scope, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -1 / 5) AS b
        FROM observations GROUP BY scope HAVING lo < hi),
    grid AS (SELECT scope, point, b, lo - 3 * b + point * (hi - lo + 6 * b) / 199 AS spot
             FROM (SELECT *, unnest(range(200))::INT AS point FROM ranges))
SELECT scope, point, spot AS x,
       avg(exp(-pow((spot - observations.x) / b, 2) / 2) / (b * sqrt(2 * pi()))) AS density
FROM grid JOIN observations USING (scope) GROUP BY scope, point, spot
"""

CLOUD_WEIGHTS = f"""
WITH {_CLOUD_WORDS}
SELECT word, row_number() OVER (ORDER BY n DESC, word)::INT AS rank, n, n / max(n) OVER () AS weight
FROM words QUALIFY rank <= 200
"""

CLOUD_PHRASES = f"WITH {_PHRASES} SELECT * FROM phrases"

CLOUD_MERGED_ENTRIES = f"""
WITH {_PHRASES},
    taken AS (SELECT word, sum(n) AS lost
              FROM (SELECT unnest([first_word, second_word]) AS word, n FROM phrases)
              GROUP BY word),
    entries AS (
        SELECT word AS entry, 'word' AS kind, (n - coalesce(lost, 0))::BIGINT AS n
        FROM words LEFT JOIN taken USING (word)
        UNION ALL SELECT first_word || ' ' || second_word, 'phrase', n FROM phrases)
SELECT entry, kind, row_number() OVER (ORDER BY n DESC, entry)::INT AS rank, n,
       n / max(n) OVER () AS weight
FROM entries WHERE n > 0 QUALIFY rank <= 200
"""
