"""Crawl runs that hand the URL queue and the article store on to the next run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import html, text
from presswork.operators import frontier
from presswork.operators.dedup import first_per_key
from presswork.session import Tables, new_work_dir, ship_package
from presswork.sources import queues
from presswork.sources.taxonomy import scan_valid_sections
from presswork.streaming import batches

PAIR = ["category", "url"]
RECORD = "title string, description string, content string, date string, words int"
STORED = f"fetch_id bigint, category string, url string, {RECORD}"
FOUND = "fetch_id bigint, pos int, category string, sub string, url string"
QUEUED = "run int, seq bigint, pos int, category string, sub string, url string"
COUNTS = "category string, known bigint, added bigint, saved bigint, remaining bigint"


def article_records(pages: DataFrame, *carry: str) -> DataFrame:
    """``pages`` (fetch_id, url, html) -> their article records with the ``carry`` columns."""
    rec = pages.select(*carry, "fetch_id", "url", html.article_udf("html").alias("a"))
    return rec.select(*carry, "fetch_id", "url", "a.title", "a.description", "a.content", "a.date",
                      text.word_count("a.content").cast("int").alias("words"))


def article_pages(fetches: DataFrame) -> DataFrame:
    return frontier.successful_pages(fetches).where(F.col("kind") == "article")


def distinct_pairs(*tables: DataFrame) -> DataFrame:
    """Distinct (category, url) with a URL in any of the tables."""
    rows = reduce(DataFrame.unionByName, [t.select(*PAIR) for t in tables])
    return rows.where(F.col("url").isNotNull()).distinct()


def frontier_snapshot_publish(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every queued article that has a page, then publish the queue without stored URLs.

    The articles are committed to ``{out_dir}/articles`` first; if that fails, the queue's
    snapshot stays the one before. A later run there starts from the newest snapshot and
    stores nothing twice. Returns the current snapshot, read back.
    """
    ship_package(spark)
    t = Tables(spark, tables_dir)
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "publish")
    queue = queues.current(spark, f"{out}/queue", t.url_queue)
    earlier = batches.read_batches(spark, f"{out}/articles", STORED)
    pending = distinct_pairs(queue).join(distinct_pairs(t.news_articles, earlier), PAIR, "left_anti")
    pages = frontier.latest_fetch_per_url(frontier.fetches_of(article_pages(t.page_fetches), pending))
    run = max(batches.published(spark, f"{out}/articles"), default=0) + 1
    batches.publish(pending.join(article_records(pages), "url"), f"{out}/articles", run)
    stored = distinct_pairs(t.news_articles, batches.read_batches(spark, f"{out}/articles", STORED))
    return queues.publish(frontier.drain_frontier(queue, stored), f"{out}/queue")


def _accepted_pages(fetches: DataFrame) -> DataFrame:
    """Per run and URL, the record of the latest article page, if it is recent and of acceptable length."""
    latest = first_per_key(article_pages(fetches), ["run", "url"], [F.desc("fetched_at"), F.desc("fetch_id")])
    return article_records(latest, "run").where(
        text.is_recent(text.publish_year("date")) & text.in_word_range(F.col("words")))


def _crawl_run(spark: SparkSession, out: str, run: int, first_queue: DataFrame, first_store: DataFrame,
               links: DataFrame, pages: DataFrame) -> None:
    """One run from the state that the runs before it published. A step that is already published stays as it is."""
    before = batches.published(spark, f"{out}/queue", before=run)[-1:]
    queue = spark.read.schema(QUEUED).parquet(batches.batch_path(f"{out}/queue", before[0])) if before else first_queue
    stored = distinct_pairs(first_store, batches.read_batches(spark, f"{out}/articles", STORED, before=run))
    known = distinct_pairs(queue, stored)
    batches.publish(links.join(known, PAIR, "left_anti"), f"{out}/found", run)
    added = spark.read.schema(FOUND).parquet(batches.batch_path(f"{out}/found", run))
    queue = queue.unionByName(added.select(F.lit(run).alias("run"), F.col("fetch_id").alias("seq"), "pos", "category", "sub", "url"))
    pending = distinct_pairs(queue).join(stored, PAIR, "left_anti")
    batches.publish(pending.join(pages, "url"), f"{out}/articles", run)
    saved = spark.read.schema(STORED).parquet(batches.batch_path(f"{out}/articles", run))
    batches.publish(frontier.drain_frontier(queue, distinct_pairs(stored, saved)), f"{out}/queue", run)
    left = spark.read.schema(QUEUED).parquet(batches.batch_path(f"{out}/queue", run))
    steps = {"known": known, "added": added, "saved": saved, "remaining": left}
    marked = reduce(DataFrame.unionByName, [df.select("category", F.lit(s).alias("step")) for s, df in steps.items()])
    counts = marked.groupBy("category").agg(*[F.count_if(F.col("step") == s).alias(s) for s in steps])
    batches.publish(counts, f"{out}/counts", run)


def replay_crawl_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the crawl as one run for each year of fetches, and count what each run did per category.

    A run queues the links that it finds and does not know, stores the queued articles whose page is
    recent and of acceptable length, and then takes stored URLs off the queue. Each run writes its
    queue, articles and counts to ``out_dir``, and the next one reads them. Repeating the job
    there goes on after the last complete step and stores no article twice.
    """
    ship_package(spark)
    t = Tables(spark, tables_dir)
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "replay")
    fetches = t.page_fetches.withColumn("run", F.year("fetched_at"))
    runs = sorted(r["run"] for r in fetches.select("run").distinct().collect())
    work = new_work_dir(spark, "replay-pages")
    found = frontier.collect_urls(fetches, scan_valid_sections(t.section_checks))
    # Every page is parsed once, for all runs.
    (found.join(fetches.select("fetch_id", "run"), "fetch_id").write.partitionBy("run").parquet(f"{work}/links"))
    _accepted_pages(fetches).write.partitionBy("run").parquet(f"{work}/pages")
    links = spark.read.schema(f"{FOUND}, run int").parquet(f"{work}/links")
    pages = spark.read.schema(f"fetch_id bigint, url string, {RECORD}, run int").parquet(f"{work}/pages")
    queue = t.url_queue.select(F.lit(0).alias("run"), F.col("entry_id").alias("seq"), F.lit(0).alias("pos"), "category", "sub", "url")
    for run in runs:
        if not batches.is_published(spark, f"{out}/counts", run):
            _crawl_run(spark, out, run, queue, t.news_articles,
                       links.where(F.col("run") == run).drop("run"), pages.where(F.col("run") == run).drop("run"))
    counts = batches.read_batches(spark, f"{out}/counts", COUNTS).withColumn("run_year", F.col("batch").cast("int")).drop("batch")
    names = queue.select("category").union(t.news_articles.select("category")).union(counts.select("category")).distinct()
    grid = names.select(F.explode(F.array(*map(F.lit, runs)).cast("array<int>")).alias("run_year"), "category")
    return (grid.join(counts, ["run_year", "category"], "left").na.fill(0, ["known", "added", "saved", "remaining"])
            .select("run_year", "category", "known", "added", "saved", "remaining"))
