"""DuckDB SQL equivalents of the ``sequences`` queries."""

from tonemill.plans.shared_sql import DECODED, RANKS, RAW_TERMS, TOKENS, last_n, padded

_CAPPED = """
    capped AS (
        SELECT seq_id, split,
               list_transform(coalesce(ids, []),
                              lambda i: CASE WHEN i BETWEEN 0 AND 9999 THEN i ELSE 2 END) AS known
        FROM review_sequences)"""

_LENGTHS = (
    "lengths AS (SELECT *, coalesce(len(ids), 0) AS length FROM review_sequences)"
)

RANK_VOCABULARY = f"WITH {RANKS} SELECT term, n, rank FROM ranks"

ENCODE_SEQUENCES = f"""
WITH {RAW_TERMS},
    encoded AS (
        SELECT review_id,
               list(CASE WHEN word_rank + 3 < 100000 THEN word_rank + 3 ELSE 2 END ORDER BY place)
                 AS words
        FROM raw_terms LEFT JOIN word_index ON word = term GROUP BY review_id)
SELECT review_id, ([1] || coalesce(words, []))::INT[] AS ids,
       len(list_filter(coalesce(words, []), lambda i: i = 2))::INT AS n_unknown
FROM reviews LEFT JOIN encoded USING (review_id)
"""

DECODE_SEQUENCES = f"WITH {DECODED} SELECT seq_id, text FROM decoded"

CAP_VOCABULARY = f"WITH {_CAPPED} SELECT seq_id, known AS ids FROM capped"

PAD_KEEP_HEAD = f"""
WITH {_CAPPED}
SELECT seq_id, len(known)::INT AS length_before, {padded("known[:250]", 250)} AS ids FROM capped
"""

PAD_KEEP_TAIL = f"""
WITH {_CAPPED}
SELECT seq_id, len(known)::INT AS length_before, {padded(last_n("known", 256), 256)} AS ids
FROM capped
"""

PADDING_EFFECT_REPORT = f"""
WITH {_CAPPED},
    cut AS (SELECT *, 'head_250' AS rule, 250 AS size, known[:250] AS kept FROM capped
            UNION ALL SELECT *, 'tail_256', 256, {last_n("known", 256)} FROM capped)
SELECT split, rule, count(*) AS n_sequences, count(*) FILTER (len(known) > size) AS n_cut,
       sum(len(known) - len(kept))::BIGINT AS n_lost, sum(size - len(kept))::BIGINT AS n_padding,
       sum(len(list_filter(kept, lambda i: i = 2)))::BIGINT AS n_unknown
FROM cut GROUP BY ALL
"""

LENGTH_STATS = f"""
WITH {_LENGTHS}
SELECT split, count(*) AS n_sequences, sum(length)::BIGINT AS total_length,
       avg(length) AS mean_length, max(length)::INT AS max_length,
       first(seq_id ORDER BY length DESC, seq_id) AS longest_seq_id
FROM lengths GROUP BY split
"""

LENGTH_HISTOGRAM = f"""
WITH {_LENGTHS},
    train AS (
        SELECT length,
               (min(length) OVER () = max(length) OVER ())::INT / 2 AS margin,
               min(length) OVER () - margin AS lo, max(length) OVER () + margin AS hi,
               least(9, floor(10 * (length - lo) / (hi - lo))) AS bin
        FROM lengths WHERE split = 'train'),
    bins AS (SELECT *, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM train))
SELECT bins.bin, lo + bins.bin * (hi - lo) / 10 AS low,
       lo + (bins.bin + 1) * (hi - lo) / 10 AS high, count(length) AS n
FROM bins LEFT JOIN train USING (lo, hi, bin) GROUP BY ALL
"""

APPROX_LENGTH_QUANTILES = f"""
WITH sorted AS (SELECT split, list(length ORDER BY length) AS lengths, count(*) AS n
                FROM (SELECT split, len({TOKENS}) AS length FROM reviews) GROUP BY split)
SELECT split, pct, n, lengths[(n * pct + 99) // 100]::INT AS length
FROM (SELECT *, unnest([25, 50, 75, 90, 95, 99]) AS pct FROM sorted)
"""
