"""Reference SQL (DuckDB dialect) stating what the frontier, crawl-log and
section jobs return; the tests compare the Spark jobs with them."""

from presswork.plans.corpus_sql import TAXONOMY_RANKS_CTE, _WS, url_id_sql, word_count_sql, year_sql


def first_segment_sql(col: str) -> str:
    pat = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^/?#]*)"
    return f"CASE WHEN regexp_matches({col}, '{pat}') THEN regexp_extract({col}, '{pat}', 1) END"


QUEUED_URLS_SQL = "SELECT DISTINCT category, url FROM url_queue WHERE url IS NOT NULL"

KNOWN_URLS_SQL = """
SELECT category, url FROM url_queue WHERE url IS NOT NULL
UNION
SELECT category, url FROM news_articles WHERE url IS NOT NULL
"""

CRAWL_PROGRESS_SQL = """
WITH q AS (SELECT DISTINCT category, url FROM url_queue WHERE url IS NOT NULL),
s AS (SELECT DISTINCT category, url FROM news_articles WHERE url IS NOT NULL AND url <> ''),
k AS (SELECT category, url FROM url_queue WHERE url IS NOT NULL
      UNION SELECT category, url FROM news_articles WHERE url IS NOT NULL),
cats AS (SELECT category FROM url_queue UNION SELECT category FROM news_articles)
SELECT c.category,
  (SELECT count(*) FROM q WHERE q.category = c.category) AS queued,
  (SELECT count(*) FROM s WHERE s.category = c.category) AS stored,
  (SELECT count(*) FROM k WHERE k.category = c.category) AS known,
  (SELECT count(*) FROM q WHERE q.category = c.category
     AND NOT EXISTS (SELECT 1 FROM s WHERE s.category = q.category AND s.url = q.url)) AS pending
FROM cats c
"""

PENDING_URLS_SQL = """
SELECT q.entry_id, q.category, q.sub, q.url FROM url_queue q
WHERE q.url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM news_articles a WHERE a.category = q.category AND a.url = q.url)
"""

DRAINED_QUEUE_SQL = f"""
WITH processed AS (
  SELECT category, url FROM news_articles
  UNION SELECT {first_segment_sql('url')}, url FROM page_fetches WHERE status = 200)
SELECT q.entry_id, q.category, q.sub, q.url, q.queued_at FROM url_queue q
WHERE NOT EXISTS (SELECT 1 FROM processed p WHERE p.category = q.category AND p.url = q.url)
"""

EXTENDED_QUEUE_SQL = f"""
WITH found AS (SELECT fetch_id, {first_segment_sql('url')} AS category, url FROM page_fetches
               WHERE kind = 'article'),
known AS ({KNOWN_URLS_SQL}),
fresh AS (SELECT * FROM found f
          WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.category = f.category AND k.url = f.url)),
allrows AS (
  SELECT 0 AS src, entry_id AS seq, category, sub, url FROM url_queue
  UNION ALL SELECT 1, fetch_id, category, NULL, url FROM fresh)
SELECT row_number() OVER (ORDER BY src, seq) AS position, category, sub, url FROM allrows
"""

SORTED_QUEUE_SQL = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY {url_id_sql('url')}, entry_id) AS position,
       entry_id, sub, url, {url_id_sql('url')} AS url_id
FROM url_queue
"""

QUEUE_URL_IDS_SQL = f"SELECT entry_id, {url_id_sql('url')} AS url_id FROM url_queue"

QUEUE_PROBLEMS_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
secs AS (SELECT DISTINCT category, sub_category FROM ranks WHERE sub_category IS NOT NULL),
q AS (
  SELECT q.*, min(entry_id) OVER (PARTITION BY category, url) AS first_entry,
         EXISTS (SELECT 1 FROM secs s WHERE s.category = q.category AND s.sub_category = q.sub) AS listed
  FROM url_queue q)
SELECT * FROM (
  SELECT entry_id, category, url,
    CASE WHEN url IS NULL THEN 'null_url'
         WHEN url = '' THEN 'empty_url'
         WHEN regexp_matches(url, '^[{_WS}]+$') THEN 'blank_url'
         WHEN regexp_matches(url, '^[{_WS}]|[{_WS}]$') THEN 'padded_url'
         WHEN NOT listed THEN 'unknown_section'
         WHEN entry_id > first_entry THEN 'repeat' END AS problem
  FROM q) WHERE problem IS NOT NULL
"""

LATEST_FETCH_SQL = """
SELECT url, fetch_id, fetched_at, kind, html FROM page_fetches
WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

PENDING_WITH_PAGES_SQL = f"""
WITH pending AS ({PENDING_URLS_SQL}),
pages AS ({LATEST_FETCH_SQL})
SELECT p.entry_id, p.category, p.url, g.fetch_id, g.html, g.html IS NULL AS failed
FROM pending p LEFT JOIN pages g ON p.url = g.url
"""

VALID_SECTION_ROWS_SQL = "SELECT cat AS category, sub AS sub_category FROM section_checks"

_FAILED = "CASE WHEN ok THEN 0 ELSE 1 END"

FAILURE_CUTOFF_SQL = f"""
WITH w AS (
  SELECT attempt_id, category, sub_category, ok,
         sum({_FAILED}) OVER (PARTITION BY category, sub_category ORDER BY attempt_id
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS run3
  FROM attempt_log),
cut AS (SELECT category, sub_category, min(attempt_id) AS cut FROM w WHERE run3 = 3 GROUP BY ALL)
SELECT w.attempt_id, w.category, w.sub_category, w.ok
FROM w LEFT JOIN cut USING (category, sub_category)
WHERE cut.cut IS NULL OR w.attempt_id <= cut.cut
"""

FETCH_OUTCOMES_SQL = f"""
WITH a AS (
  SELECT *, {_FAILED} = 1 AS f,
         row_number() OVER (PARTITION BY category, sub_category, kind ORDER BY attempt_id) AS p
  FROM attempt_log),
fa AS (
  SELECT category, sub_category, kind,
         p - row_number() OVER (PARTITION BY category, sub_category, kind ORDER BY attempt_id) AS isl
  FROM a WHERE f),
runs AS (
  SELECT category, sub_category, kind, max(n) AS longest
  FROM (SELECT category, sub_category, kind, isl, count(*) AS n FROM fa GROUP BY ALL) GROUP BY ALL)
SELECT g.category, g.sub_category, g.kind, count(*) AS attempts,
       count(*) FILTER (WHERE g.ok) AS ok, count(*) FILTER (WHERE NOT g.ok) AS failed,
       count(*) FILTER (WHERE g.ok IS NULL) AS unknown,
       CAST(coalesce(max(r.longest), 0) AS BIGINT) AS longest_run
FROM attempt_log g LEFT JOIN runs r USING (category, sub_category, kind)
GROUP BY g.category, g.sub_category, g.kind
"""

_CHECKED = f"""
checked AS (
  SELECT a.*, {year_sql('a.date')} AS year, {word_count_sql('a.content')} AS w FROM news_articles a),
checked_ok AS (SELECT *, coalesce(year >= 2020 AND w BETWEEN 200 AND 1000, false) AS ok FROM checked)
"""

SECTION_QUALITY_SQL = f"""
WITH {TAXONOMY_RANKS_CTE},
secs AS (SELECT DISTINCT category, sub_category FROM ranks WHERE sub_category IS NOT NULL),
{_CHECKED},
sample AS (
  SELECT c.* FROM checked_ok c JOIN secs USING (category, sub_category)
  QUALIFY row_number() OVER (PARTITION BY category, sub_category ORDER BY ingest_seq) <= 5)
SELECT s.category, s.sub_category,
       CAST(count(m.ingest_seq) AS INT) AS sampled,
       CAST(count(m.ingest_seq) FILTER (WHERE m.ok) AS INT) AS passed
FROM secs s LEFT JOIN sample m USING (category, sub_category)
GROUP BY s.category, s.sub_category
"""

VALID_SECTIONS_SQL = f"""
SELECT category, sub_category FROM ({SECTION_QUALITY_SQL}) WHERE sampled > 0 AND passed >= 1
"""

SECTION_QUOTA_SQL = f"""
WITH {_CHECKED}
SELECT ingest_seq, category, sub_category, url,
       CAST(row_number() OVER (PARTITION BY category, sub_category ORDER BY ingest_seq) AS INT) AS rank
FROM checked_ok WHERE url IS NOT NULL AND url <> '' AND ok
QUALIFY rank <= 5
"""

TRAINING_ARTICLES_SQL = f"""
WITH firsts AS (
  SELECT * FROM news_articles WHERE url IS NOT NULL AND url <> ''
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY ingest_seq) = 1),
checked AS (SELECT f.*, {year_sql('f.date')} AS year, {word_count_sql('f.content')} AS w FROM firsts f)
SELECT ingest_seq, category, sub_category, url, title, content, w AS words, year FROM checked
WHERE year >= 2020 AND w BETWEEN 200 AND 1000
QUALIFY row_number() OVER (PARTITION BY category, sub_category ORDER BY ingest_seq) <= 5
"""

# Per section: queued URLs, those without a later article page, and nearest-rank percentiles of the others' waits.
QUEUE_WAITING_SQL = """
WITH entries AS (
  SELECT category, sub, url, min(queued_at) AS queued_at FROM url_queue WHERE url IS NOT NULL GROUP BY ALL),
waits AS (
  SELECT e.category, e.sub, e.url, e.queued_at, min(f.fetched_at) AS fetched_at
  FROM entries e LEFT JOIN page_fetches f
    ON f.url = e.url AND f.kind = 'article' AND f.status = 200 AND f.html IS NOT NULL AND f.fetched_at >= e.queued_at
  GROUP BY ALL),
ranked AS (
  SELECT *, (epoch_us(fetched_at) - epoch_us(queued_at)) / 3600000000.0 AS hours,
         row_number() OVER (PARTITION BY category, sub ORDER BY fetched_at - queued_at NULLS LAST) AS nth,
         count(fetched_at) OVER (PARTITION BY category, sub) AS n
  FROM waits)
SELECT category, sub, count(*) AS urls, count(*) - count(fetched_at) AS waiting,
       min(queued_at) FILTER (fetched_at IS NULL) AS oldest_waiting,
       min(hours) FILTER (nth * 100 >= n * 50 AND nth <= n) AS median_hours,
       min(hours) FILTER (nth * 100 >= n * 90 AND nth <= n) AS p90_hours
FROM ranked GROUP BY category, sub
"""
