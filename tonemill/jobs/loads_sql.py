"""DuckDB reference queries for the ``loads`` jobs."""

from tonemill.plans.shared_sql import CSV_RECORDS, all_numeric, pieces

CORPUS_CSV_LOAD = f"WITH {CSV_RECORDS} SELECT * FROM records"

LABEL_LINES_LOAD = f"""
SELECT line_id, channel,
       CASE WHEN len(fields) = 0 THEN 'empty'
            WHEN NOT starts_with(fields[1], '__label__') THEN 'no_label'
            WHEN fields[1] NOT IN ('__label__0', '__label__1') THEN 'bad_label'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN right(fields[1], 1)::INT END AS label,
       CASE WHEN status = 'ok' THEN fields[2:] END AS tokens
FROM (SELECT *, {pieces("line")} AS fields FROM label_lines)
"""

FEATURE_ROWS_LOAD = f"""
WITH cut AS (SELECT *, string_split(line, ',') AS cells,
                    list_transform(cells[2:], lambda c: TRY_CAST(c AS FLOAT)) AS numbers
             FROM feature_rows)
SELECT row_id, channel,
       CASE WHEN line IS NULL OR len(cells) <> 501 THEN 'bad_width'
            WHEN cells[1] NOT IN ('0', '1') THEN 'bad_label'
            WHEN NOT {all_numeric("cells")}
                 OR len(list_filter(numbers, lambda x: isfinite(x))) < 500 THEN 'bad_value'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN cells[1]::INT END AS label,
       CASE WHEN status = 'ok' THEN numbers END AS features,
       CASE WHEN status = 'ok' THEN len(list_filter(numbers, lambda x: x <> 0))::INT END
         AS n_nonzero
FROM cut
"""

WORD_INDEX_JSON_LOAD = """
SELECT word, word_rank + 3 AS id FROM word_index
WHERE word NOT IN ('<PAD>', '<START>', '<UNK>', '<UNUSED>')
UNION ALL VALUES ('<PAD>', 0), ('<START>', 1), ('<UNK>', 2), ('<UNUSED>', 3)
"""
