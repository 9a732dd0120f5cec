"""The whole project from its files: links found, articles stored, the queue shortened, the master corpus published."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import text
from presswork.operators import corpus, frontier
from presswork.operators.corpus import EXPORT_COLUMNS
from presswork.operators.dedup import first_per_key
from presswork.operators.ordering import number_rows
from presswork.operators.ranks import MAX_BROADCAST_SECTIONS
from presswork.plans.exports import publish_master
from presswork.plans.runs import PAIR, article_pages, article_records, distinct_pairs
from presswork.session import broadcast_bounded, ship_package
from presswork.sources import commits, jsonl, sinks
from presswork.sources.json_array import read_json_array
from presswork.sources.taxonomy import read_taxonomy_file, read_valid_sections_file

# Where a queue entry stands: files hold (shard, pos); links that join the queue's end have (fetch_id, pos).
QUEUE_ORDER = ["late", "seq", "pos"]
STORED = f"fetch_id bigint, {jsonl.ARTICLE_FIELDS}"


@dataclass(frozen=True)
class ProjectFiles:
    """Where a project keeps its files: the taxonomy (an object, category -> sub-categories), the valid sections (an
    array of {cat, sub}), and the stores of queue files (arrays of {url, sub}) and article files (JSON lines), both with
    one ``category=...`` folder for each category."""

    taxonomy: str
    sections: str
    queue: str
    articles: str


def read_queue(spark: SparkSession, store: str) -> DataFrame:
    """The store's current queue files as rows, with their place."""
    files = commits.folders(spark, store)
    if not files:
        return spark.createDataFrame([], "late boolean, seq bigint, pos int, category string, sub string, url string")
    rows = read_json_array(spark, files[-1], "url string, sub string")
    return rows.select(F.lit(False).alias("late"), F.col("shard").cast("bigint").alias("seq"), "pos",
                       F.col("category").cast("string").alias("category"), "sub", "url")


def write_queue(queue: DataFrame, store: str) -> None:
    """Replace the queue files with the rows of ``queue``, in their order."""
    placed = number_rows(queue, QUEUE_ORDER, within=["category"], name="place")
    sinks.write_json_arrays(placed.select("category", "place", "url", "sub"), store, QUEUE_ORDER,
                            within=["category"], position="place")


def read_articles(spark: SparkSession, files: ProjectFiles, running: DataFrame, out: str) -> DataFrame:
    """The readable lines of the running categories' article files. Others are kept in ``{out}/lines``, under
    ``_bad=true``, with their category (``shard``), line_id and text; their number is logged."""
    lines = jsonl.read_lines(spark, commits.folders(spark, files.articles), r"/category=([^/]+)/")
    asked = lines.join(running.select(F.col("category").alias("shard")), "shard", "left_semi")
    folder = sinks.new_snapshot(f"{out}/lines")
    read = jsonl.store_lenient(asked.select(lines.columns), folder)
    commits.commit(spark, folder)
    level = logging.WARNING if read.counts["rejected"] else logging.INFO
    logging.getLogger(__name__).log(level, "%(good)d lines read, %(rejected)d rejected, %(blank)d blank", read.counts)
    return read.rows.withColumn("category", F.col("shard"))


def _store_fetched(pending: DataFrame, fetches: DataFrame, store: str) -> DataFrame:
    """Add the articles of pending URLs, if recent and of acceptable length, to their categories' files."""
    spark = pending.sparkSession
    pages = frontier.latest_fetch_per_url(frontier.fetches_of(article_pages(fetches), pending))
    good = article_records(pages).where(text.is_recent(text.publish_year("date")) & text.in_word_range(F.col("words")))
    folder = sinks.new_batch(store)
    (pending.join(good, "url").select("fetch_id", *EXPORT_COLUMNS)
     .write.partitionBy("category").json(folder, ignoreNullFields=False))
    commits.commit(spark, folder)
    return spark.read.schema(STORED).json(folder)


def corpus_from_files(spark: SparkSession, files: ProjectFiles, fetches: DataFrame, out_dir: str) -> DataFrame:
    """Run every step of the project once, for the categories that the taxonomy lists.

    1. Links on valid sections' listing pages that are neither queued nor stored join the queue.
    2. Queued URLs whose latest page is a recent article of acceptable length are stored in their category's file.
    3. Only then are the queue files rewritten, without stored URLs. Other categories' files keep their rows.
    4. The master corpus in ``out_dir`` is replaced: each URL once, under its first category and there from the
       files read (``source`` file, ``row_id`` the line) before the pages just stored (page, the fetch).

    A run that fails before its third step leaves the queue as it was; the next one stores only what is missing.
    """
    ship_package(spark)
    out = out_dir.rstrip("/")
    ranks = read_taxonomy_file(spark, files.taxonomy)
    running = broadcast_bounded(ranks.select("category").distinct(), MAX_BROADCAST_SECTIONS)
    sections = read_valid_sections_file(spark, files.sections).join(running, "category", "left_semi")
    articles = read_articles(spark, files, running, out)
    queue = read_queue(spark, files.queue)

    found = first_per_key(frontier.collect_urls(fetches, sections), PAIR, ["fetch_id", "pos"])
    fresh = found.join(distinct_pairs(queue, articles), PAIR, "left_anti")
    queue = queue.unionByName(fresh.select(F.lit(True).alias("late"), F.col("fetch_id").alias("seq"), "pos", "category", "sub", "url"))
    entries = queue.where(F.col("url").isNotNull()).join(running, "category", "left_semi")
    firsts = entries.groupBy(*PAIR).agg(F.min(F.struct(*QUEUE_ORDER, "sub"))["sub"].alias("sub_category"))
    stored = _store_fetched(firsts.join(distinct_pairs(articles), PAIR, "left_anti"), fetches, files.articles)
    write_queue(frontier.drain_frontier(queue, distinct_pairs(articles, stored)), files.queue)

    read = articles.select(F.struct(F.lit("file").alias("source"), F.col("line_id").alias("row_id")).alias("ingest_seq"), *EXPORT_COLUMNS)
    new = stored.select(F.struct(F.lit("page").alias("source"), F.col("fetch_id").alias("row_id")).alias("ingest_seq"), *EXPORT_COLUMNS)
    final = corpus.finalize(read.unionByName(new), ranks)
    return publish_master(final.select("position", "ingest_seq.source", "ingest_seq.row_id", *EXPORT_COLUMNS), out)
