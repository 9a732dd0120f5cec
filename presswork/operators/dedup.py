"""First-row-per-key deduplication and its statistics.

``first_per_key`` is written as ``row_number() == 1`` over a window partitioned by
the key. Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so
a key holding a third of all rows leaves each map task as one row: the hot key
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep, for each value of ``keys``, the row that comes first in ``order_by``
    (which should end with a unique column); values stay unchanged."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def drop_blank_urls(df: DataFrame, url: str = "url") -> DataFrame:
    """Drop rows whose URL is null or the empty string; whitespace-only URLs stay."""
    return df.where(F.col(url).isNotNull() & (F.col(url) != ""))


def dedup_by_url(articles: DataFrame) -> DataFrame:
    """Drop blank URLs, then keep the earliest stored row (smallest ingest_seq) of
    each exact URL."""
    return first_per_key(drop_blank_urls(articles), ["url"], ["ingest_seq"])


def dedup_stats(articles: DataFrame) -> DataFrame:
    """One row: rows in, distinct non-blank URLs kept, and the rest removed.

    The distinct count is a two-level aggregation (per URL, then a global sum), so
    the hot URL is combined map-side and no task sees all rows of one URL.
    """
    per_url = (articles
               .groupBy(F.nullif(F.col("url"), F.lit("")).alias("_u"))
               .agg(F.count(F.lit(1)).alias("_n")))
    return (per_url.agg(F.sum("_n").cast("bigint").alias("rows_in"),
                        F.count("_u").cast("bigint").alias("kept"))
            .select("rows_in", "kept", (F.col("rows_in") - F.col("kept")).alias("removed"))
            .na.fill(0))
