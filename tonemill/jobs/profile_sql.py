"""DuckDB reference query for the ``profile`` job."""

from tonemill.plans.shared_sql import TERMS

CORPUS_PROFILE_JOB = f"""
WITH {TERMS},
    items AS (
        SELECT 'labels' AS section, coalesce(label::VARCHAR, 'null') AS item, 0 AS number
        FROM reviews WHERE split = 'train'
        UNION ALL SELECT 'raw', term, 0 FROM raw_terms WHERE split = 'train'
        UNION ALL SELECT 'filtered', term, 0 FROM train_terms
        UNION ALL SELECT 'positive', term, 0 FROM train_terms WHERE label = 1
        UNION ALL SELECT 'negative', term, 0 FROM train_terms WHERE label = 0
        UNION ALL SELECT 'spectrum', count(*)::VARCHAR, count(*) FROM train_terms GROUP BY term)
SELECT section, row_number() OVER (PARTITION BY section ORDER BY n DESC, number, item)::INT AS rank,
       item, n
FROM (SELECT *, count(*) AS n FROM items GROUP BY ALL)
QUALIFY section = 'labels' OR rank <= CASE section WHEN 'spectrum' THEN 5 ELSE 25 END
"""
