"""Reference SQL (DuckDB dialect) for the raw-line, training-pair and
model-output jobs; the tests compare the Spark jobs with them."""

from presswork.plans.corpus_sql import _WS

_BLANK = f"regexp_matches(line, '^[{_WS}]*$')"
_OBJECT = "coalesce(json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false)"

ARTICLE_LINE_URLS_SQL = f"""
SELECT DISTINCT shard AS category, line->>'url' AS url FROM article_lines
WHERE NOT {_BLANK} AND {_OBJECT} AND line->>'url' IS NOT NULL
"""

LENIENT_ARTICLE_LINES_SQL = f"""
SELECT line_id, shard, line->>'category' AS category, line->>'sub_category' AS sub_category,
       line->>'url' AS url, line->>'title' AS title, line->>'description' AS description,
       line->>'content' AS content, line->>'date' AS date, CAST(line->>'words' AS INT) AS words
FROM article_lines WHERE NOT {_BLANK} AND {_OBJECT}
"""

SHARD_LINES_SQL = f"""
SELECT line_id, shard AS shard_category, line->>'category' AS category, line->>'sub_category' AS sub_category,
       line->>'url' AS url, line->>'title' AS title, line->>'description' AS description,
       line->>'content' AS content, line->>'date' AS date, CAST(line->>'words' AS INT) AS words
FROM article_lines WHERE NOT {_BLANK} AND {_OBJECT}
"""

_USABLE = f"""
SELECT line_id, line->>'article' AS article, line->>'summary' AS summary FROM pair_lines
WHERE NOT {_BLANK} AND {_OBJECT} AND line->>'article' IS NOT NULL AND line->>'summary' IS NOT NULL
"""

SPLIT_COUNTS_SQL = f"""
SELECT count(*) AS usable, count(*) - CAST(ceil(count(*) / 10) AS BIGINT) AS train,
       CAST(ceil(count(*) / 10) AS BIGINT) AS validation
FROM ({_USABLE})
"""

CHECK_ROW_SQL = f"SELECT line_id, article, summary FROM ({_USABLE}) ORDER BY line_id LIMIT 1 OFFSET 50"

BAD_LINES_SQL = f"""
SELECT 'article_lines' AS source, line_id,
       CASE WHEN {_BLANK} THEN 'blank' WHEN NOT {_OBJECT} THEN 'malformed' ELSE 'incomplete' END AS reason
FROM article_lines
WHERE {_BLANK} OR NOT {_OBJECT} OR (CASE WHEN {_OBJECT} THEN line->>'url' END) IS NULL
UNION ALL
SELECT 'pair_lines', line_id,
       CASE WHEN {_BLANK} THEN 'blank' WHEN NOT {_OBJECT} THEN 'malformed' ELSE 'incomplete' END
FROM pair_lines
WHERE {_BLANK} OR NOT {_OBJECT} OR (CASE WHEN {_OBJECT} THEN line->>'article' END) IS NULL
   OR (CASE WHEN {_OBJECT} THEN line->>'summary' END) IS NULL
"""

USABLE_PAIRS_SQL = "SELECT pair_id, article, summary FROM summary_pairs WHERE article IS NOT NULL AND summary IS NOT NULL"

ARTICLE_PAIRS_SQL = """
SELECT ingest_seq AS pair_id, content AS article, description AS summary FROM news_articles
WHERE content IS NOT NULL AND description IS NOT NULL
"""

UNMASKED_LABELS_SQL = """
SELECT model_id, pair_id, list_transform(labels, lambda x: CASE WHEN x = -100 THEN 1 ELSE x END) AS labels
FROM model_outputs
"""

GENERATION_LENGTH_SQL = """
SELECT model_id, round(avg(len(list_filter(prediction_ids, lambda x: x <> 1))), 4) AS gen_len
FROM model_outputs GROUP BY model_id
"""
