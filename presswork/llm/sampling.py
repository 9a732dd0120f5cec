"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_class(labels: DataFrame, per_class: int) -> DataFrame:
    """``labels`` (doc_id, label) -> at most ``per_class`` documents of each label.

    Documents are taken in the order of a hash of their ids, so the choice neither
    depends on the files' layout nor on other documents of the table. Rows without
    an id or a label are left out; an id with several labels keeps the largest.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    place, sizes = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), known.groupBy("label").agg(F.count("*").alias("size"))
    # Twice the share that is needed, so that each label's window stays small.
    near = known.join(sizes, "label").where(place * F.col("size") <= F.lit(2 * per_class * (1 << 30)))
    order = Window.partitionBy("label").orderBy(place, "doc_id")
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class).select("doc_id", "label")
