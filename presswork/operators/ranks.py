"""Taxonomy ranks attached to rows by two small broadcast lookups.

Category rank and sub-rank default to 999 independently: a known category with
an unknown sub-category keeps its category rank, which a single join on the pair
would lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.urls import url_id

UNKNOWN_RANK = 999
# A taxonomy is one JSON document; beyond this many sections it is joined by shuffle.
MAX_BROADCAST_SECTIONS = 200_000


def attach_ranks(df: DataFrame, ranks: DataFrame, category: str = "category",
                 sub_category: str = "sub_category", unknown: int = UNKNOWN_RANK) -> DataFrame:
    """Add ``cat_rank`` and ``sub_rank`` (ints) from a rank table; exact matching."""
    cats = ranks.select(F.col("category").alias("_rc"), "cat_rank").distinct()
    subs = (ranks.where(F.col("sub_category").isNotNull())
                 .select(F.col("category").alias("_rc2"), F.col("sub_category").alias("_rs"), "sub_rank"))
    if ranks.limit(MAX_BROADCAST_SECTIONS + 1).count() <= MAX_BROADCAST_SECTIONS:
        cats, subs = F.broadcast(cats), F.broadcast(subs)
    out = (df.join(cats, F.col(category) == F.col("_rc"), "left")
             .join(subs, (F.col(category) == F.col("_rc2")) & (F.col(sub_category) == F.col("_rs")), "left"))
    return (out.withColumn("cat_rank", F.coalesce("cat_rank", F.lit(unknown)).cast("int"))
               .withColumn("sub_rank", F.coalesce("sub_rank", F.lit(unknown)).cast("int"))
               .drop("_rc", "_rc2", "_rs"))


def with_sort_key(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Ranks plus ``url_id``: the editorial sort key (cat_rank, sub_rank, url_id)."""
    return attach_ranks(df, ranks).withColumn("url_id", url_id("url"))
