"""Exact copies of texts, found by digest without ever shuffling the frequent ones.

A Misra-Gries summary of all digests names every digest that may hold more than
``share`` of the rows. Exact counts drop the false ones; the rest, at most
``1 / share`` digests, are broadcast, and their rows are settled where they stand.
All other digests are too rare to crowd a partition and are grouped by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.columns import unused_name
from presswork.session import broadcast_bounded, checkpoint_dir

#: Digests with more than this share of all rows never go through a shuffle.
SHARE = 1e-3


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def frequent_digests(marked: DataFrame, share: float = SHARE) -> DataFrame:
    """``marked`` (digest, own) -> digest, ``best`` (its largest ``own``) and ``group_size``
    of every digest in more than ``share`` of the rows."""
    size = marked.count()
    suspects = marked.stat.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    counted = (marked.join(broadcast_bounded(suspects), "digest", "left_semi")
               .groupBy("digest").agg(F.max("own").alias("best"), F.count("*").alias("group_size")))
    return counted.where(F.col("group_size") > size * share)


def mark_copies(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, keep_id, group_size, kept and digest, one row for each row.

    Rows with one text, null counting as empty, are a group. Its row with the largest
    id is kept and names ``keep_id``; null ids come last, and of rows that repeat both
    id and text one is kept. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    own = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    marked = docs.select(_digest(F.col("text")).alias("digest"), own.alias("own")).checkpoint(eager=True)
    frequent = F.broadcast(frequent_digests(marked, share).checkpoint(eager=True))
    group = Window.partitionBy("digest")
    rest = marked.join(frequent, "digest", "left_anti").select(
        "digest", "own", F.max("own").over(group).alias("best"), F.count("*").over(group).alias("group_size"))
    settled = marked.join(frequent, "digest").select(rest.columns).unionByName(rest)
    return settled.select(F.col("own.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"), "group_size",
                          (F.col("own") == F.col("best")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that :func:`mark_copies` keeps.

    Columns stay as they are. Of rows that repeat both id and text any one stays.
    """
    digest, id_key = unused_name(docs, "digest"), unused_name(docs, "id_key")
    marked = mark_copies(docs, share).checkpoint(eager=True)
    keys = [F.col("keep_id").alias(id_key), F.col("digest").alias(digest)]
    same = [F.col(f"d.{id_key}").eqNullSafe(F.col(f"k.{id_key}")), F.col(f"d.{digest}") == F.col(f"k.{digest}")]
    keyed = docs.withColumns({id_key: F.col("doc_id"), digest: _digest(F.col("text"))})
    kept = keyed.alias("d").join(marked.where("kept").select(keys).alias("k"), same, "left_semi")
    repeated = marked.where("NOT kept AND doc_id <=> keep_id").select(keys).distinct()
    if not repeated.isEmpty():
        once = kept.alias("d").join(repeated.alias("k"), same, "left_semi").dropDuplicates([id_key, digest])
        kept = kept.alias("d").join(repeated.alias("k"), same, "left_anti").unionByName(once)
    return kept.drop(id_key, digest)
