"""DuckDB SQL fragments shared by the ``_sql`` modules. Each table is a view of the same name."""

_NOT_SPACE = r"[^ \t\n\x0B\f\r]"
_WORD = r"[\p{L}\p{N}_]"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def pieces(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{_NOT_SPACE}+')"


def all_numeric(fields: str) -> str:
    return f"len(list_filter({fields}, lambda c: NOT regexp_full_match(c, '{NUMBER}'))) = 0"


def padded(ids: str, length: int) -> str:
    return f"list_resize({ids}, {length}, 0)::INT[]"


def last_n(ids: str, length: int) -> str:
    return f"{ids}[greatest(len({ids}) - {length}, 0) + 1:]"


def scored_cte(table: str, key: str) -> str:
    """Build the ``scored`` CTE, with the saved model's prediction for each row of ``table``."""
    return f"""
    hits AS (
        SELECT {key}, sum(weight) AS total
        FROM (SELECT {key}, unnest({TOKENS}) AS term FROM {table}) JOIN saved_model USING (term)
        GROUP BY ALL),
    intercept AS (SELECT sum(weight) FROM saved_model WHERE term = '<INTERCEPT>'),
    scored AS (
        SELECT *, 1 / (1 + exp(-margin)) AS score, (margin > 0)::INT AS prediction
        FROM (SELECT *, coalesce(total, 0) + coalesce((FROM intercept), 0) AS margin
              FROM {table} LEFT JOIN hits USING ({key})))"""


TOKENS = pieces("lower(text)")
WORDS = f"regexp_extract_all(coalesce(lower(text), ''), '{_WORD}{{2,}}')"

# RE2 does not support lookahead, so chr(1) marks the end of a word and chr(2) the start of a clitic.
TREEBANK = rf"""list_transform(
    regexp_extract_all(
        replace(
            regexp_replace(
                regexp_replace(coalesce(lower(text), ''), '({_WORD}+)', '\1' || chr(1), 'g'),
                '(n\x01''t|''(?:s|re|ve|ll|d|m))\x01', ' ' || chr(2) || '\1 ', 'g'),
            chr(1), ''),
        '\x02{_NOT_SPACE}+|{_WORD}+(?:-{_WORD}+)*|{_NOT_SPACE}'),
    lambda t: ltrim(t, chr(2)))"""

STOP_WORDS = """
    stop AS (SELECT lower(word) AS term FROM stop_words WHERE list_name = 'general'
             UNION SELECT 'br')"""

RAW_TERMS = f"""
    raw_terms AS (
        SELECT * EXCLUDE (tokens), unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place
        FROM (SELECT * EXCLUDE (text), {TOKENS} AS tokens FROM reviews))"""

TERMS = f"""{STOP_WORDS}, {RAW_TERMS},
    terms AS (SELECT * FROM raw_terms ANTI JOIN stop USING (term)),
    train_terms AS (SELECT * FROM terms WHERE split = 'train')"""

RANKS = f"""{RAW_TERMS},
    ranks AS (
        SELECT term, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, term) AS rank
        FROM raw_terms WHERE split = 'train' GROUP BY term)"""

_TRAIN_SIZE = "(SELECT count(*) FROM reviews WHERE split = 'train')"

VOCABULARY = f"""{TERMS},
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS pos, n, df,
               ln(({_TRAIN_SIZE} + 1) / (df + 1)) AS idf
        FROM (SELECT term, count(*) AS n, count(DISTINCT review_id) AS df
              FROM train_terms GROUP BY term)
        WHERE df >= 5 QUALIFY pos < 1024)"""

L2_NORMALIZED_TFIDF = f"""
    words AS (
        SELECT * FROM (SELECT review_id, split, unnest({WORDS}) AS term FROM reviews)
        WHERE term NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'wide')),
    kept AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS pos,
               ln(({_TRAIN_SIZE} + 1) / (df + 1)) + 1 AS idf
        FROM (SELECT term, count(DISTINCT review_id) AS df FROM words WHERE split = 'train'
              GROUP BY term ORDER BY count(*) DESC, term LIMIT 500)),
    unit_tfidf AS (
        SELECT review_id, term, pos,
               raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS value
        FROM (SELECT review_id, term, pos, sum(idf) AS raw
              FROM words JOIN kept USING (term) GROUP BY ALL))"""

PREPARED_REVIEWS = f"""{STOP_WORDS},
    prepared AS (
        SELECT review_id, split, label,
               list_filter({TREEBANK}, lambda t: NOT list_contains(stop_list, t)) AS tokens
        FROM (SELECT *, (SELECT list(term) FROM stop) AS stop_list FROM reviews))"""

DECODED = """
    entries AS (SELECT seq_id, unnest(ids) AS id, generate_subscripts(ids, 1) AS place
                FROM review_sequences),
    spelt AS (
        SELECT seq_id, string_agg(
            CASE WHEN id >= 100000 THEN '<UNK>'
                 WHEN id BETWEEN 0 AND 3 THEN ['<PAD>', '<START>', '<UNK>', '<UNUSED>'][id + 1]
                 ELSE coalesce(word, '?') END, ' ' ORDER BY place) AS text
        FROM entries LEFT JOIN word_index ON word_rank + 3 = id GROUP BY seq_id),
    decoded AS (SELECT seq_id, split, coalesce(text, '') AS text
                FROM review_sequences LEFT JOIN spelt USING (seq_id))"""

TEXT_INSTANCES = """
    text_requests AS (
        SELECT request_id, json_extract_string(document, '$.instances[*]') AS texts
        FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS document
              FROM scoring_requests WHERE content_type = 'application/json')
        WHERE list_distinct(json_type(document, '$.instances[*]')) = ['VARCHAR']),
    text_instances AS (
        SELECT request_id, (generate_subscripts(texts, 1) - 1)::INT AS pos, unnest(texts) AS text
        FROM text_requests)"""

REPLY_ENTRIES = """
    replies AS (
        SELECT DISTINCT * EXCLUDE (body),
               json_extract(CASE WHEN json_valid(body) THEN body END, '$.predictions[*]') AS list
        FROM endpoint_replies),
    reply_entries AS (
        SELECT * EXCLUDE (entry),
               CASE WHEN json_type(entry, '$.prediction') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN CASE (entry ->> '$.prediction')::DOUBLE WHEN 0 THEN 0 WHEN 1 THEN 1 END
               END AS prediction,
               CASE WHEN json_type(entry, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN (entry ->> '$.score')::DOUBLE END AS score
        FROM (SELECT * EXCLUDE (list), (generate_subscripts(list, 1) - 1)::INT AS pos,
                     unnest(list) AS entry
              FROM replies))"""

LABELLED_REPLIES = f"""{REPLY_ENTRIES},
    judged AS (
        SELECT * FROM reply_entries JOIN reviews USING (review_id)
        WHERE pos = 0 AND prediction IS NOT NULL AND score BETWEEN 0 AND 1 AND label IN (0, 1))"""

_CSV_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'

CSV_RECORDS = f"""
    cells AS (
        SELECT record_id, split, regexp_full_match(record, pattern) AS sound,
               list_transform(
                   [regexp_extract(record, '^' || pattern || '$', 1),
                    regexp_extract(record, '^' || pattern || '$', 2),
                    regexp_extract(record, '^' || pattern || '$', 3)],
                   lambda c: CASE WHEN c LIKE '"%' THEN replace(c[2:-2], '""', '"') ELSE c END) AS c
        FROM (SELECT *, '{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}' AS pattern FROM review_csv)),
    records AS (
        SELECT record_id, split,
               CASE WHEN sound IS NOT TRUE THEN 'malformed'
                    WHEN c[2] = 'reviews' AND c[3] = 'labels' THEN 'header'
                    WHEN NOT regexp_full_match(c[1], '[0-9]{{1,18}}') THEN 'bad_index'
                    WHEN c[3] NOT IN ('0', '1') THEN 'bad_label' ELSE 'ok' END AS status,
               CASE WHEN status IN ('ok', 'bad_label') THEN c[1]::BIGINT END AS review_index,
               CASE WHEN status NOT IN ('malformed', 'header') THEN nullif(c[2], '') END AS text,
               CASE WHEN sound AND c[3] IN ('0', '1') THEN c[3]::INT END AS label
        FROM cells)"""
