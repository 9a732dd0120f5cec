"""Corpus curation: deduplicate stored articles and put them in editorial order.

Order is (cat_rank, sub_rank, url_id, ingest_seq): taxonomy position, then the
numeric article id, with the ingestion sequence as the stable tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators.dedup import drop_blank_urls, first_per_key
from presswork.operators.ordering import number_rows, order_rows
from presswork.operators.ranks import MAX_BROADCAST_SECTIONS, with_sort_key
from presswork.session import broadcast_bounded

ARTICLE_COLUMNS = ["ingest_seq", "category", "sub_category", "url", "title",
                   "description", "content", "date", "words"]
# Export order of article fields in every interchange format.
EXPORT_COLUMNS = ["category", "sub_category", "url", "title", "description",
                  "content", "date", "words"]
EDITORIAL_ORDER = ["cat_rank", "sub_rank", "url_id", "ingest_seq"]
# Keys whose first rows are broadcast, so that their repeated rows need no shuffle.
MAX_FREQUENT = 1000


def export_columns(df: DataFrame) -> DataFrame:
    """Keep the export columns that exist, in export order."""
    present = set(df.columns)
    return df.select(*[c for c in EXPORT_COLUMNS if c in present])


def select_categories(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Rows whose category is one of ``categories`` (exact); prunes partitions of a
    category-partitioned store."""
    return df.where(F.col("category").isin(list(categories)))


def sort_articles(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """Every row, repeats and blank URLs included, numbered in editorial order.
    Partitions don't follow the order: sort by ``position`` to write it."""
    return order_rows(with_sort_key(articles, ranks), EDITORIAL_ORDER, in_order=False)


def _firsts_in_order(articles: DataFrame, ranks: DataFrame, keys: list[str], prefer: list[str],
                     within: Sequence[str] = (), in_order: bool = True) -> DataFrame:
    """The row of each value of ``keys`` that is first in ``prefer``, numbered in editorial order.

    Which rows these are, and their positions, follows from narrow columns alone;
    article texts are shuffled once, to their place in the order. The repeated rows of
    the ``MAX_FREQUENT`` most frequent keys are dropped before that.
    """
    keyed = with_sort_key(drop_blank_urls(articles), ranks)
    known = list(dict.fromkeys([*prefer, *EDITORIAL_ORDER, "category"]))
    firsts = (keyed.groupBy(*keys)
              .agg(F.min(F.struct(*[F.col(c).alias(f"_{c}") for c in known])).alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("url", "_n", *[F.col(f"_first._{c}").alias(c) for c in known]))
    order = [*EDITORIAL_ORDER, "url"]
    places = number_rows(firsts, order, within, name="_place")
    frequent = places.where("_n > 1").orderBy(F.desc("_n")).limit(MAX_FREQUENT).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*known).alias("_keep"))
    same = [F.col(k) == F.col(f"_k_{k}") for k in keys]
    rest = (keyed.join(F.broadcast(frequent), same, "left")
            .where(F.col("_keep").isNull() | (F.col("_keep") == F.struct(*known)))
            .drop("_keep", *[f"_k_{k}" for k in keys]))
    return order_rows(rest, order, within, places=places, in_order=in_order)


def curate(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """Drop blank URLs, keep the first stored row per exact URL and number the
    rest in editorial order. Idempotent on its own output. Partitions don't follow the
    order: sort by ``position`` to write it."""
    return _firsts_in_order(articles, ranks, ["url"], ["ingest_seq"], in_order=False)


def curated_rows(articles: DataFrame) -> DataFrame:
    """The curated corpus without ordering: first row per non-blank URL."""
    return first_per_key(drop_blank_urls(articles), ["url"], ["ingest_seq"])


def merge_categories(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rows of categories listed in the taxonomy, numbered by (cat_rank,
    ingest_seq); other categories are dropped by a broadcast semi join."""
    cats = ranks.select("category", "cat_rank").distinct()
    merged = articles.join(broadcast_bounded(cats, MAX_BROADCAST_SECTIONS), "category", "inner")
    return order_rows(merged, ["cat_rank", "ingest_seq"]).drop("cat_rank")


def finalize(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """Global merge: only taxonomy categories, blank URLs dropped, and per URL the
    row with the smallest (cat_rank, ingest_seq) kept, so the earliest taxonomy
    category wins a shared URL; numbered in editorial order."""
    cats = broadcast_bounded(ranks.select("category").distinct(), MAX_BROADCAST_SECTIONS)
    listed = articles.join(cats, "category", "left_semi")
    return _firsts_in_order(listed, ranks, ["url"], ["cat_rank", "ingest_seq"])


def compact(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per category: first row per (category, url), numbered within the category
    in editorial order. A URL stored under two categories stays in both."""
    return _firsts_in_order(articles, ranks, ["category", "url"], ["ingest_seq"], within=["category"])


def shared_urls(articles: DataFrame, ranks: DataFrame) -> DataFrame:
    """URLs stored under two or more categories, with the category that wins the
    global merge (smallest cat_rank, then ingest_seq; null when none of its
    categories is in the taxonomy).

    Aggregated per (url, category) first, so a hot URL is combined map-side.
    """
    rows = drop_blank_urls(articles)
    cats = ranks.select("category", "cat_rank").distinct()
    per_cat = (rows.groupBy("url", "category")
                   .agg(F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("first_seq"))
                   .join(broadcast_bounded(cats, MAX_BROADCAST_SECTIONS), "category", "left"))
    return (per_cat.groupBy("url")
            .agg(F.count_distinct("category").cast("int").alias("n_categories"),
                 F.sum("n").cast("bigint").alias("n_rows"),
                 F.min(F.when(F.col("cat_rank").isNotNull(),
                              F.struct("cat_rank", "first_seq", "category"))).alias("w"))
            .where(F.col("n_categories") >= 2)
            .select("url", "n_categories", "n_rows", F.col("w.category").alias("winner")))
