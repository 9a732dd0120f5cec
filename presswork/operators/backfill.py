"""Missing fields of stored articles, taken from archived pages of the same articles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.functions import html, text
from presswork.sources.jsonl import is_blank

FIELDS = ["title", "description", "content", "date"]


def is_missing(name: str) -> Column:
    """A date is missing when no year can be read from it, other fields when they are null or white space."""
    return text.publish_year(name).isNull() if name == "date" else F.coalesce(is_blank(F.col(name)), F.lit(True))


def archived_fields(captures: DataFrame) -> DataFrame:
    """Per URL, each field's value on the latest of its pages that has one. Redirected pages show other articles."""
    own = captures.where(F.col("html").isNotNull() & (F.col("url") == F.col("final_url")))
    pages = own.select("capture_id", "url", html.article_udf("html").alias("a")).select("capture_id", "url", "a.*")
    latest = [F.max(F.when(~is_missing(c), F.struct("capture_id", c)))[c].alias(f"_{c}") for c in FIELDS]
    return pages.groupBy("url").agg(*latest)


def backfill(articles: DataFrame, captures: DataFrame) -> DataFrame:
    """All articles, with missing fields filled where an archived page has them, ``filled`` naming those, and words
    counted anew. Only articles that lack something, and pages of these, are moved to meet each other."""
    lacking = F.coalesce(F.col("url") != "", F.lit(False)) & reduce(or_, map(is_missing, FIELDS))
    short = articles.where(lacking)
    found = archived_fields(captures.join(short.select("url").distinct(), "url", "left_semi"))
    fills = {c: is_missing(c) & F.col(f"_{c}").isNotNull() for c in FIELDS}
    filled = F.array_compact(F.array(*[F.when(test, F.lit(c)) for c, test in fills.items()]))
    mended = (short.join(found, "url", "left").withColumn("filled", filled)
              .withColumns({c: F.when(test, F.col(f"_{c}")).otherwise(F.col(c)) for c, test in fills.items()}))
    whole = articles.where(~lacking).withColumn("filled", F.array().cast("array<string>"))
    return whole.unionByName(mended.select(whole.columns)).withColumn("words", text.word_count())
