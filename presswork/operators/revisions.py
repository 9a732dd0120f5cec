"""The versions that an article went through, from its repeatedly stored rows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.operators.dedup import drop_blank_urls
from presswork.operators.ordering import number_rows
from presswork.session import checkpoint_dir

TEXTS = ["title", "description", "content"]
# Unicode white space other than the plain space.
_OTHER_SPACE = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Runs of white space that are not one plain space already.
_LOOSE_SPACE = f"[{_OTHER_SPACE}][ {_OTHER_SPACE}]*| [ {_OTHER_SPACE}]+"


def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


composed_udf = F.pandas_udf(_composed, T.StringType()).asNondeterministic()


def _plain(text: Column) -> Column:
    """The text with each run of white space as one space and none at its ends; null as ''."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _LOOSE_SPACE, " "))


def _digests(articles: DataFrame) -> DataFrame:
    """Each row's key with digests of its texts and of the distinct paragraphs of its content."""
    texts = drop_blank_urls(articles).select("url", "ingest_seq", *[composed_udf(c).alias(c) for c in TEXTS])
    paragraphs = F.filter(F.transform(F.split("content", "\n"), _plain), lambda p: p != "")
    return texts.select("url", "ingest_seq", *[F.md5(_plain(F.col(c))).alias(c) for c in TEXTS],
                        F.array_distinct(F.transform(paragraphs, F.md5)).alias("paragraphs"))


def article_revisions(articles: DataFrame) -> DataFrame:
    """One row per version of each URL's article: the stored rows it spans, what changed, and its new paragraphs.

    A row is compared with the one before it by place in (url, ingest_seq) order, so that no task gathers
    the rows of a URL that is stored very often. Only digests of the texts are moved.
    """
    checkpoint_dir(articles.sparkSession)
    rows = number_rows(_digests(articles).checkpoint(), ["url", "ingest_seq"], name="place")
    before = rows.select((F.col("place") + 1).alias("place"), F.col("url").alias("_url"),
                         F.col("ingest_seq").alias("_seq"), *[F.col(c).alias(f"_{c}") for c in TEXTS])
    # The last row's successor has no row of its own. It stays as a version that only marks the end of the last one.
    pairs = rows.drop("paragraphs").join(before, "place", "full")
    first = ~F.col("url").eqNullSafe(F.col("_url"))
    changed = F.array_compact(F.array(*[F.when(~first & (F.col(c) != F.col(f"_{c}")), F.lit(c)) for c in TEXTS]))
    starts = (pairs.select("url", "ingest_seq", "place", "_seq", first.alias("first"), changed.alias("changed"))
              .where(F.col("first") | (F.size("changed") > 0)))
    starts = number_rows(starts, ["place"], name="nth")
    ends = starts.select((F.col("nth") - 1).alias("nth"), F.col("place").alias("end"), F.col("_seq").alias("last_seq"))
    firsts = starts.where(F.col("first")).select("url", F.col("nth").alias("first_nth"))
    fresh = (rows.select("url", "ingest_seq", F.explode("paragraphs").alias("paragraph"))
             .groupBy("url", "paragraph").agg(F.min("ingest_seq").alias("ingest_seq"))
             .groupBy("ingest_seq").agg(F.count("*").alias("new_paragraphs")))
    return (starts.join(ends, "nth").join(firsts, "url").join(fresh, "ingest_seq", "left")
            .select("url", (F.col("nth") - F.col("first_nth") + 1).alias("version"),
                    F.col("ingest_seq").alias("first_seq"), "last_seq", (F.col("end") - F.col("place")).alias("copies"),
                    "changed", F.coalesce("new_paragraphs", F.lit(0).cast("bigint")).alias("new_paragraphs")))
