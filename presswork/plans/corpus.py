"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and
returns the result DataFrame. They read ``news_articles`` (stored article
records) and ``section_tree`` (the editorial taxonomy)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions import text
from presswork.operators import corpus, dedup, revisions
from presswork.operators.corpus import ARTICLE_COLUMNS
from presswork.operators.ranks import attach_ranks
from presswork.session import Tables, ship_package
from presswork.sources.taxonomy import scan_taxonomy

# Categories of a restricted run.
SELECTED_CATEGORIES = ["kinh-te", "y-te", "chuyen-de"]

CURATED_COLUMNS = ["position", *ARTICLE_COLUMNS, "cat_rank", "sub_rank", "url_id"]


def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t.news_articles.select(*ARTICLE_COLUMNS), scan_taxonomy(t.section_tree)


def curate_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated corpus in editorial order, numbered from 1."""
    articles, ranks = _inputs(spark, tables_dir)
    return corpus.curate(articles, ranks).select(*CURATED_COLUMNS)


def dedup_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First stored row per non-blank URL."""
    articles, _ = _inputs(spark, tables_dir)
    return dedup.dedup_by_url(articles)


def dedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, kept and removed by URL deduplication."""
    return dedup.dedup_stats(Tables(spark, tables_dir).news_articles)


def drop_blank_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles whose URL is neither null nor empty."""
    articles, _ = _inputs(spark, tables_dir)
    return dedup.drop_blank_urls(articles)


def scan_taxonomy_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category ranks and per-category sub-category ranks of the taxonomy."""
    return scan_taxonomy(Tables(spark, tables_dir).section_tree)


def taxonomy_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article with its cat_rank and sub_rank (999 when unknown)."""
    articles, ranks = _inputs(spark, tables_dir)
    return attach_ranks(articles.select("ingest_seq", "category", "sub_category"), ranks)


def sort_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored rows in editorial order, without deduplication."""
    articles, ranks = _inputs(spark, tables_dir)
    slim = articles.select("ingest_seq", "category", "sub_category", "url")
    return corpus.sort_articles(slim, ranks).select(
        "position", "ingest_seq", "category", "sub_category", "url", "cat_rank", "sub_rank", "url_id")


def merge_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of taxonomy categories concatenated in taxonomy order."""
    articles, ranks = _inputs(spark, tables_dir)
    return corpus.merge_categories(articles, ranks).select("position", *ARTICLE_COLUMNS)


def shared_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs stored under several categories and the category that wins."""
    articles, ranks = _inputs(spark, tables_dir)
    return corpus.shared_urls(articles, ranks)


def export_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article rows projected onto the export columns."""
    return corpus.export_columns(Tables(spark, tables_dir).news_articles)


def select_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of the categories of a restricted run."""
    articles, _ = _inputs(spark, tables_dir)
    return corpus.select_categories(articles, SELECTED_CATEGORIES)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of every article computed from its content."""
    a = Tables(spark, tables_dir).news_articles
    return a.select("ingest_seq", text.word_count("content").alias("words"))


def publish_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year of every article's date string, or null."""
    a = Tables(spark, tables_dir).news_articles
    return a.select("ingest_seq", text.publish_year("date").alias("year"))


def filter_min_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles published in or after the minimum year, with the year."""
    articles, _ = _inputs(spark, tables_dir)
    with_year = articles.withColumn("year", text.publish_year("date"))
    return with_year.where(text.is_recent(F.col("year")))


def filter_word_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles of 200 to 1000 words, with ``words`` recomputed from content."""
    articles, _ = _inputs(spark, tables_dir)
    counted = articles.withColumn("words", text.word_count("content"))
    return counted.where(text.in_word_range(F.col("words")))


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section of the curated corpus: articles, dated rows, year span, mean
    words and rows that pass the recency and length filters."""
    articles, _ = _inputs(spark, tables_dir)
    rows = corpus.curated_rows(articles).select(
        "category", "sub_category",
        text.publish_year("date").alias("year"), text.word_count("content").alias("w"))
    return (rows.groupBy("category", "sub_category")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.count("year").alias("dated"),
                 F.min("year").alias("min_year"),
                 F.max("year").alias("max_year"),
                 F.avg("w").alias("mean_words"),
                 F.count_if(text.is_recent(F.col("year")) & text.in_word_range(F.col("w"))).alias("in_range")))


def article_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of every article that was stored repeatedly, as live coverage is."""
    ship_package(spark)
    return revisions.article_revisions(Tables(spark, tables_dir).news_articles)
