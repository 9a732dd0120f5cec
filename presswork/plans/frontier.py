"""Frontier and crawl jobs over a folder of tables: each takes
``(spark, tables_dir)``. They read ``url_queue`` (the URL frontier),
``news_articles`` (stored articles), ``page_fetches`` (HTTP fetches) and
``section_checks`` (validated sections)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import html, text
from presswork.functions.urls import url_id as url_id_expr
from presswork.operators import frontier, ingest
from presswork.operators.corpus import select_categories
from presswork.operators.ordering import number_rows
from presswork.operators.waiting import waiting_times
from presswork.session import Tables, new_work_dir, ship_package
from presswork.sources import queues, sinks
from presswork.sources.keys import stored_keys
from presswork.sources.taxonomy import scan_taxonomy, taxonomy_sections
from presswork.sources.taxonomy import scan_valid_sections as scan_valid_sections_table


def frontier_url_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct queued (category, url) pairs."""
    return frontier.queued_urls(Tables(spark, tables_dir).url_queue)


def known_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (category, url) pairs queued or stored."""
    t = Tables(spark, tables_dir)
    return frontier.known_urls(t.url_queue, t.news_articles)


def crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: queued, stored, known and pending URL counts."""
    t = Tables(spark, tables_dir)
    return frontier.crawl_progress(t.url_queue, t.news_articles)


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct known URLs per category."""
    t = Tables(spark, tables_dir)
    return frontier.approx_known_urls(t.url_queue, t.news_articles)


def new_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links found on validated listing pages, neither queued nor stored for the page's category."""
    ship_package(spark)
    t = Tables(spark, tables_dir)
    found = frontier.collect_urls(t.page_fetches, scan_valid_sections_table(t.section_checks))
    return frontier.new_urls(found, t.url_queue, t.news_articles).select("category", "url")


def pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued URLs without a stored article in their category."""
    t = Tables(spark, tables_dir)
    return frontier.pending_urls(t.url_queue, t.news_articles).select("entry_id", "category", "sub", "url")


def drain_frontier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The queue without URLs stored or fetched for their category.

    It becomes the next snapshot of ``{out_dir}/queue``, which later runs there go on from.
    """
    t = Tables(spark, tables_dir)
    store = f"{out_dir.rstrip('/') if out_dir else new_work_dir(spark, 'drain')}/queue"
    processed = frontier.processed_urls(t.news_articles, t.page_fetches)
    return queues.publish(frontier.drain_frontier(queues.current(spark, store, t.url_queue), processed), store)


def extend_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue followed by newly discovered URLs, numbered."""
    t = Tables(spark, tables_dir)
    found = frontier.article_fetch_urls(t.page_fetches)
    fresh = frontier.new_urls(found, t.url_queue, t.news_articles)
    return frontier.extend_frontier(t.url_queue, fresh)


def sort_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's queue numbered by article id."""
    q = Tables(spark, tables_dir).url_queue
    return frontier.sort_frontier(q).select("category", "position", "entry_id", "sub", "url", "url_id")


def url_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric article id of every queued URL."""
    q = Tables(spark, tables_dir).url_queue
    return q.select("entry_id", url_id_expr("url").alias("url_id"))


def queue_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue entries that cannot be crawled or sit outside the taxonomy."""
    t = Tables(spark, tables_dir)
    sections = taxonomy_sections(scan_taxonomy(t.section_tree))
    return frontier.queue_problems(t.url_queue, sections)


def queue_waiting_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section: how long queued URLs wait for their first article page, and how many still wait."""
    t = Tables(spark, tables_dir)
    return waiting_times(t.url_queue, t.page_fetches)


def latest_fetch_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest successful fetch of every URL."""
    return frontier.latest_fetch_per_url(Tables(spark, tables_dir).page_fetches)


def attach_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending queue rows with the HTML of their latest successful fetch."""
    t = Tables(spark, tables_dir)
    pending = frontier.pending_urls(t.url_queue, t.news_articles)
    pages = frontier.latest_fetch_per_url(frontier.fetches_of(t.page_fetches, pending))
    return frontier.attach_pages(pending, pages)


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every link of every fetched page, in document order."""
    ship_package(spark)
    pages = Tables(spark, tables_dir).page_fetches.where(F.col("html").isNotNull())
    return frontier.page_links(pages).select("fetch_id", "pos", "href", "n_links")


def collect_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-host links of validated listing pages, with their section."""
    ship_package(spark)
    t = Tables(spark, tables_dir)
    return frontier.collect_urls(t.page_fetches, scan_valid_sections_table(t.section_checks))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article records extracted from successful article fetches."""
    ship_package(spark)
    f = Tables(spark, tables_dir).page_fetches
    pages = frontier.successful_pages(f).where(F.col("kind") == "article")
    rec = pages.select("fetch_id", "url", html.article_udf("html").alias("a"))
    return rec.select("fetch_id", "url", "a.title", "a.description", "a.content", "a.date",
                      text.word_count("a.content").alias("words"))


NEW_ARTICLE_SCHEMA = ("ingest_seq bigint, entry_id bigint, fetch_id bigint, category string, "
                      "sub_category string, url string, title string, description string, content string, "
                      "date string, words int")


def ingest_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    categories: list[str] | None = None) -> DataFrame:
    """One ingest run over the whole queue: pending URLs are matched to their
    latest fetched article page, parsed, checked for recency and length, and at
    most five per section are stored, in queue order, with ingest_seq values
    after the store's maximum. Returns the new articles.

    With ``out_dir``, the run starts from the queue and the articles that earlier runs
    left there. It appends the new articles to the JSON-lines store ``{out_dir}/articles``,
    and then publishes the queue without every URL now stored in its category (failed,
    rejected and over-quota URLs stay) as the next snapshot of ``{out_dir}/queue``, and
    its counts per category under ``{out_dir}/counts``. ``categories`` restricts
    the run to those categories; the others' queue rows stay as they are.
    """
    ship_package(spark)
    t = Tables(spark, tables_dir)
    if out_dir is None:
        queue, articles = t.url_queue, t.news_articles
        top = articles.agg(F.max("ingest_seq")).first()[0] or 0
        if categories is not None:
            queue, articles = select_categories(queue, categories), select_categories(articles, categories)
        return ingest.ingest(queue, articles, t.page_fetches, after_seq=top)[0]
    out = out_dir.rstrip("/")
    queue = queues.current(spark, f"{out}/queue", t.url_queue)
    keys = ["category", "url", "ingest_seq"]
    earlier = stored_keys(spark, f"{out}/articles", NEW_ARTICLE_SCHEMA, keys)
    known = t.news_articles.select(*keys).unionByName(earlier)
    top = known.agg(F.max("ingest_seq")).first()[0] or 0
    asked = queue if categories is None else select_categories(queue, categories)
    new, _ = ingest.ingest(asked, known, t.page_fetches, after_seq=top)
    batch = sinks.append_jsonl(new, f"{out}/articles", ["ingest_seq"])
    written = spark.read.schema(NEW_ARTICLE_SCHEMA).json(batch)
    now = t.news_articles.select(*keys).unionByName(stored_keys(spark, f"{out}/articles", NEW_ARTICLE_SCHEMA, keys))
    stored = frontier.stored_urls(now.select("category", "url"))
    if categories is not None:
        stored = select_categories(stored, categories)
    left = queues.publish(frontier.drain_frontier(queue, stored), f"{out}/queue")
    counts = frontier.run_counts(asked, written, left if categories is None else select_categories(left, categories))
    counts.write.json(f"{out}/counts/{batch.rsplit('/', 1)[-1]}")
    return written


def refresh_frontier(spark: SparkSession, tables_dir: str, categories: list[str] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Links found on validated listing pages that their category has neither
    queued nor stored, with entry ids after the queue's maximum.

    The next snapshot of ``{out_dir}/queue`` holds the queue as it was, and these after it.
    ``categories`` restricts the run to those categories' sections.
    """
    ship_package(spark)
    t = Tables(spark, tables_dir)
    store = f"{out_dir.rstrip('/') if out_dir else new_work_dir(spark, 'refresh')}/queue"
    queue, sections = queues.current(spark, store, t.url_queue), scan_valid_sections_table(t.section_checks)
    if categories is not None:
        sections = select_categories(sections, categories)
    fresh = frontier.new_urls(frontier.collect_urls(t.page_fetches, sections), queue, t.news_articles)
    top = queue.agg(F.max("entry_id")).first()[0] or 0
    rows = number_rows(fresh, ["fetch_id", "pos"], name="_n").select(
        (F.col("_n") + F.lit(top)).alias("entry_id"), "category", "sub", "url",
        F.current_timestamp().cast("timestamp_ntz").alias("queued_at"))
    extended = queues.publish(queue.unionByName(rows), store)
    return extended.where(F.col("entry_id") > top).select("category", "sub", "url", "entry_id")


def scan_valid_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated-section list with the corpus' column names."""
    return scan_valid_sections_table(Tables(spark, tables_dir).section_checks)
