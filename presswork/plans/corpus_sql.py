"""Reference SQL (DuckDB dialect) stating what the corpus jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names; the tests compare the Spark jobs with them row for row.
"""

# Rank table of the latest taxonomy version.
TAXONOMY_RANKS_CTE = r"""
body AS (SELECT arg_max(body, (published_at, tree_id)) AS body FROM section_tree),
cats AS (
  SELECT unnest(json_keys(body)) AS category,
         unnest(range(0, len(json_keys(body)))) AS cat_rank, body
  FROM body),
lists AS (
  SELECT category, cat_rank,
         CAST(json_extract(body, '$."' || replace(category, '"', '\"') || '"') AS VARCHAR[]) AS subs
  FROM cats),
subs AS (
  SELECT category, cat_rank, unnest(subs) AS sub_category,
         unnest(range(0, len(subs))) AS pos FROM lists),
ranks AS (
  SELECT category, CAST(cat_rank AS INT) AS cat_rank, sub_category, CAST(max(pos) AS INT) AS sub_rank
  FROM subs GROUP BY ALL
  UNION ALL
  SELECT category, CAST(cat_rank AS INT), NULL, NULL FROM lists WHERE len(subs) = 0),
cat_ranks AS (SELECT DISTINCT category, cat_rank FROM ranks)
"""

# Whitespace as Unicode defines it (the White_Space property), for word counts.
_WS = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def word_count_sql(col: str) -> str:
    return f"CAST(coalesce(len(regexp_extract_all({col}, '[^{_WS}]+')), 0) AS INT)"


def year_sql(col: str) -> str:
    """Year of the leftmost yyyy-mm-dd or d/M/yyyy substring that is a real date."""
    return f"""(SELECT CAST(y AS INT) FROM (
      SELECT i, y, m, d FROM (
        SELECT i, c,
          CAST(CASE WHEN c LIKE '%-%' THEN split_part(c, '-', 1) ELSE split_part(c, '/', 3) END AS INT) AS y,
          CAST(CASE WHEN c LIKE '%-%' THEN split_part(c, '-', 2) ELSE split_part(c, '/', 2) END AS INT) AS m,
          CAST(CASE WHEN c LIKE '%-%' THEN split_part(c, '-', 3) ELSE split_part(c, '/', 1) END AS INT) AS d
        FROM (SELECT i, regexp_extract(substr({col}, i), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1) AS c
              FROM range(1, coalesce(length({col}), 0) + 1) t(i)) WHERE c <> '')
      WHERE y >= 1 AND d >= 1 AND m BETWEEN 1 AND 12 AND d <= CASE
        WHEN m IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN m IN (4, 6, 9, 11) THEN 30
        WHEN (y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0 THEN 29 ELSE 28 END)
    ORDER BY i LIMIT 1)"""


def url_id_sql(col: str) -> str:
    return (f"coalesce(TRY_CAST(nullif(regexp_extract({col}, '-([0-9]+)\\.html', 1), '') AS BIGINT), 0)")


ARTICLE_COLS = "ingest_seq, category, sub_category, url, title, description, content, date, words"

SCAN_TAXONOMY_SQL = f"WITH {TAXONOMY_RANKS_CTE} SELECT category, cat_rank, sub_category, sub_rank FROM ranks"

_RANKED = f"""
ranked AS (
  SELECT a.*, coalesce(c.cat_rank, 999) AS cat_rank, coalesce(r.sub_rank, 999) AS sub_rank,
         {url_id_sql('a.url')} AS url_id
  FROM src a
  LEFT JOIN cat_ranks c ON c.category = a.category
  LEFT JOIN ranks r ON r.category = a.category AND r.sub_category = a.sub_category)
"""

CURATED_CORPUS_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
src AS (
  SELECT {ARTICLE_COLS} FROM news_articles
  WHERE url IS NOT NULL AND url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingest_seq) = 1),
{_RANKED}
SELECT row_number() OVER (ORDER BY cat_rank, sub_rank, url_id, ingest_seq) AS position,
       {ARTICLE_COLS}, CAST(cat_rank AS INT) AS cat_rank, CAST(sub_rank AS INT) AS sub_rank, url_id
FROM ranked
"""

SORTED_ARTICLES_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
src AS (SELECT ingest_seq, category, sub_category, url FROM news_articles),
{_RANKED}
SELECT row_number() OVER (ORDER BY cat_rank, sub_rank, url_id, ingest_seq) AS position,
       ingest_seq, category, sub_category, url,
       CAST(cat_rank AS INT) AS cat_rank, CAST(sub_rank AS INT) AS sub_rank, url_id
FROM ranked
"""

TAXONOMY_RANK_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
src AS (SELECT ingest_seq, category, sub_category, url FROM news_articles),
{_RANKED}
SELECT ingest_seq, category, sub_category, CAST(cat_rank AS INT) AS cat_rank, CAST(sub_rank AS INT) AS sub_rank
FROM ranked
"""

FIRST_ROW_PER_URL_SQL = f"""
SELECT {ARTICLE_COLS} FROM news_articles
WHERE url IS NOT NULL AND url <> ''
QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingest_seq) = 1
"""

DEDUP_COUNTS_SQL = """
SELECT count(*) AS rows_in, count(DISTINCT nullif(url, '')) AS kept,
       count(*) - count(DISTINCT nullif(url, '')) AS removed
FROM news_articles
"""

NON_BLANK_URL_ROWS_SQL = f"SELECT {ARTICLE_COLS} FROM news_articles WHERE url IS NOT NULL AND url <> ''"

MERGED_CATEGORIES_SQL = f"""
WITH {TAXONOMY_RANKS_CTE}
SELECT row_number() OVER (ORDER BY c.cat_rank, a.ingest_seq) AS position,
       a.ingest_seq, a.category, a.sub_category, a.url, a.title, a.description, a.content, a.date, a.words
FROM news_articles a JOIN cat_ranks c ON c.category = a.category
"""

SHARED_URLS_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
rows AS (
  SELECT a.url, a.category, a.ingest_seq, c.cat_rank FROM news_articles a
  LEFT JOIN cat_ranks c ON c.category = a.category
  WHERE a.url IS NOT NULL AND a.url <> '')
SELECT url, CAST(count(DISTINCT category) AS INT) AS n_categories, count(*) AS n_rows,
       arg_min(category, (cat_rank, ingest_seq)) FILTER (WHERE cat_rank IS NOT NULL) AS winner
FROM rows GROUP BY url HAVING count(DISTINCT category) >= 2
"""

EXPORT_COLUMNS_SQL = ("SELECT category, sub_category, url, title, description, content, date, words "
                      "FROM news_articles")

SELECTED_CATEGORIES_SQL = (f"SELECT {ARTICLE_COLS} FROM news_articles "
                           "WHERE category IN ('kinh-te', 'y-te', 'chuyen-de')")

WORD_COUNTS_SQL = f"SELECT ingest_seq, {word_count_sql('content')} AS words FROM news_articles"

PUBLISH_YEARS_SQL = f"SELECT ingest_seq, {year_sql('date')} AS year FROM news_articles"

RECENT_ARTICLES_SQL = f"""
SELECT * FROM (SELECT {ARTICLE_COLS}, {year_sql('date')} AS year FROM news_articles)
WHERE year >= 2020
"""

MID_LENGTH_ARTICLES_SQL = f"""
SELECT * FROM (
  SELECT ingest_seq, category, sub_category, url, title, description, content, date,
         {word_count_sql('content')} AS words FROM news_articles)
WHERE words BETWEEN 200 AND 1000
"""

CORPUS_PROFILE_SQL = f"""
WITH c AS (
  SELECT category, sub_category, {year_sql('date')} AS year, {word_count_sql('content')} AS w
  FROM news_articles WHERE url IS NOT NULL AND url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingest_seq) = 1)
SELECT category, sub_category, count(*) AS articles, count(year) AS dated,
       min(year) AS min_year, max(year) AS max_year, avg(w) AS mean_words,
       count(*) FILTER (WHERE year >= 2020 AND w BETWEEN 200 AND 1000) AS in_range
FROM c GROUP BY ALL
"""

ALL_ARTICLES_SQL = f"SELECT {ARTICLE_COLS} FROM news_articles"

ARTICLES_TWICE_SQL = f"SELECT {ARTICLE_COLS} FROM news_articles UNION ALL SELECT {ARTICLE_COLS} FROM news_articles"

FIRST_ROW_PER_CATEGORY_URL_SQL = f"""
SELECT {ARTICLE_COLS} FROM news_articles
WHERE url IS NOT NULL AND url <> ''
QUALIFY row_number() OVER (PARTITION BY category, url ORDER BY ingest_seq) = 1
"""

FINAL_CORPUS_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
src AS (
  SELECT a.* FROM news_articles a JOIN cat_ranks c USING (category)
  WHERE a.url IS NOT NULL AND a.url <> ''
  QUALIFY row_number() OVER (PARTITION BY a.url ORDER BY c.cat_rank, a.ingest_seq) = 1),
{_RANKED}
SELECT row_number() OVER (ORDER BY cat_rank, sub_rank, url_id, ingest_seq) AS position,
       {ARTICLE_COLS}, CAST(cat_rank AS INT) AS cat_rank, CAST(sub_rank AS INT) AS sub_rank, url_id
FROM ranked
"""

COMPACTED_CORPUS_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
src AS (
  SELECT {ARTICLE_COLS} FROM news_articles
  WHERE url IS NOT NULL AND url <> ''
  QUALIFY row_number() OVER (PARTITION BY category, url ORDER BY ingest_seq) = 1),
{_RANKED}
SELECT row_number() OVER (PARTITION BY category ORDER BY cat_rank, sub_rank, url_id, ingest_seq) AS position,
       {ARTICLE_COLS}, CAST(cat_rank AS INT) AS cat_rank, CAST(sub_rank AS INT) AS sub_rank, url_id
FROM ranked
"""
