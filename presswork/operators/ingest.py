"""One ingest run: turn pending queued URLs into stored articles and drain the
queue of what was stored.

The run is a chain of joins over whole tables, no per-URL loop:

1. pending: queue rows whose (category, url) has no stored article yet;
2. each pending row gets the latest successful fetch of its exact URL (a left
   join; no page means a failed attempt that stays queued);
3. the page is parsed into an article record and checked for recency and
   length (rejected rows stay queued too);
4. per category the first queue entry of each URL wins, and per section at most
   ``quota`` accepted articles are kept, in queue order;
5. new articles get ingest sequence numbers after the store's current maximum,
   in queue order, and the queue loses every copy of each URL now stored in its
   category.

"First per key" and "first n per section" are ``row_number()`` filters that
Spark trims map-side (a partial ``WindowGroupLimit``), so a hot section or URL
never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.functions import html, text
from presswork.operators.dedup import first_per_key
from presswork.operators.frontier import drain_frontier, fetches_of, latest_fetch_per_url, pending_urls
from presswork.operators.ordering import number_rows

# Articles accepted per section in one run.
RUN_QUOTA = 5

NEW_ARTICLE_COLUMNS = ["ingest_seq", "entry_id", "fetch_id", "category", "sub_category", "url",
                       "title", "description", "content", "date", "words"]


def crawl_attempts(queue: DataFrame, articles: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every pending queue row with its parsed page: entry_id, category,
    sub_category, url, fetch_id, title, description, content, date, words,
    year, and ``outcome``: ``failed`` (no usable page), ``rejected`` (too old,
    undated or of the wrong length) or ``accepted``."""
    pending = pending_urls(queue, articles)
    pages = latest_fetch_per_url(fetches_of(fetches.where(F.col("kind") == "article"), pending))
    joined = pending.join(pages.select("url", "fetch_id", "html"), "url", "left")
    parsed = joined.select(
        "entry_id", "category", F.col("sub").alias("sub_category"), "url", "fetch_id",
        F.col("html").isNull().alias("_failed"), html.article_udf("html").alias("a"))
    words = text.word_count("a.content")
    year = text.publish_year("a.date")
    outcome = (F.when(F.col("_failed"), "failed")
               .when(text.is_recent(year) & text.in_word_range(words), "accepted")
               .otherwise("rejected"))
    return parsed.select("entry_id", "category", "sub_category", "url", "fetch_id",
                         "a.title", "a.description", "a.content", "a.date",
                         words.alias("words"), year.alias("year"), outcome.alias("outcome"))


def accepted_articles(attempts: DataFrame, quota: int = RUN_QUOTA) -> DataFrame:
    """Accepted attempts, first queue entry per (category, url), then the first
    ``quota`` per section in queue order."""
    ok = attempts.where(F.col("outcome") == "accepted")
    firsts = first_per_key(ok, ["category", "url"], ["entry_id"])
    w = Window.partitionBy("category", "sub_category").orderBy("entry_id")
    return firsts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= quota).drop("_rank")


def ingest(queue: DataFrame, articles: DataFrame, fetches: DataFrame,
           quota: int = RUN_QUOTA, after_seq: int | None = None) -> tuple[DataFrame, DataFrame]:
    """One run over the whole queue: (new articles, remaining queue).

    New articles carry ``ingest_seq`` values after ``after_seq`` (default: the
    maximum of ``articles``; pass the whole store's maximum when ``articles``
    is a subset), in queue order. The remaining queue keeps, in order, every
    row whose URL is still not stored in its category: failed, rejected and
    over-quota URLs and rows without a URL.
    """
    kept = accepted_articles(crawl_attempts(queue, articles, fetches), quota)
    top = after_seq if after_seq is not None else (articles.agg(F.max("ingest_seq")).first()[0] or 0)
    numbered = number_rows(kept, ["entry_id"], name="_n")
    new = (numbered.withColumn("ingest_seq", (F.lit(top) + F.col("_n")).cast("bigint"))
           .select(*NEW_ARTICLE_COLUMNS))
    stored = (articles.select("category", "url")
              .unionByName(new.select("category", "url"))
              .where(F.col("url").isNotNull()).distinct())
    remaining = drain_frontier(queue, stored)
    return new, remaining
