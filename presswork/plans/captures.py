"""Jobs over ``page_captures``: pages as they were found, with redirects and templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import html
from presswork.operators.backfill import backfill
from presswork.operators.components import components
from presswork.operators.corpus import ARTICLE_COLUMNS
from presswork.operators.dedup import drop_blank_urls
from presswork.session import Tables, new_work_dir, ship_package
from presswork.sources import commits, jsonl, sinks

FILLED = f"ingest_seq bigint, {jsonl.ARTICLE_FIELDS}, filled array<string>"


def same_page_links(captures: DataFrame) -> DataFrame:
    """(a, b): URLs that a redirect or a canonical link names as one page."""
    base = F.coalesce("final_url", "url")
    targets = captures.select("url", "final_url", html.canonical_udf("html", base).alias("canonical"))
    links = targets.select(F.col("url").alias("a"), F.explode(F.array("final_url", "canonical")).alias("b"))
    return links.where("a <> '' AND b <> ''")


def merge_moved_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page with stored articles, under whichever URLs: its first stored row, and its URLs and rows."""
    ship_package(spark)
    t = Tables(spark, tables_dir)
    roots = components(same_page_links(t.page_captures))
    # Per URL first, so that a URL stored very often reaches the join as one row.
    stored = (drop_blank_urls(t.news_articles).groupBy("url")
              .agg(F.min(F.struct("ingest_seq", "category", "url")).alias("first"), F.count("*").alias("n")))
    return (stored.join(roots, F.col("url") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "url").alias("page"))
            .agg(F.min("first").alias("first"), F.count("*").alias("n_urls"), F.sum("n").alias("n_rows"))
            .select("first.ingest_seq", "first.category", "first.url", "n_urls", "n_rows"))


def stored_article_extraction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page template: stored articles' pages, and the share on which title, description and date are found."""
    ship_package(spark)
    t = Tables(spark, tables_dir)
    pages = (t.page_captures.where(F.col("html").isNotNull())
             .join(t.news_articles.select("url").distinct(), "url", "left_semi"))
    found = pages.select(html.found_udf("html").alias("f")).select("f.*")
    return found.groupBy("template").agg(
        F.count("*").alias("pages"), *[F.avg(F.col(c).cast("double")).alias(f"{c}_found") for c in ("title", "description", "date")])


def backfill_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill what stored articles lack from their archived pages, and rewrite the store in ``ingest_seq`` order.

    ``{out_dir}/articles`` is replaced. A later run there starts from it, and fills only what new pages offer.
    """
    ship_package(spark)
    t = Tables(spark, tables_dir)
    store = f"{out_dir.rstrip('/') if out_dir else new_work_dir(spark, 'backfill')}/articles"
    stored = sinks.scan_jsonl_store(spark, store, FILLED) if commits.folders(spark, store) else t.news_articles
    written = sinks.write_jsonl(backfill(stored.select(*ARTICLE_COLUMNS), t.page_captures), store, ["ingest_seq"])
    return spark.read.schema(FILLED).json(written)
