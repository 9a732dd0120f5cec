"""Connected components of a link table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import checkpoint_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("root"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of these.

    Minima are partial aggregates joined back, so a node with a great many links is
    never gathered in one task.
    """
    lowest = links.groupBy("a").agg(F.min("b").alias("root"))
    nearer = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return nearer.unionByName(lowest.withColumnRenamed("root", "b"))


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct links as (larger, smaller), cut from their lineage, and a checksum of them."""
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint(eager=True))
    sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return links, tuple(sums)


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: any type that sorts) -> (node, root): the smallest node that each linked node reaches.

    Nodes without a link to another node have no row. Each pass hangs all larger
    neighbours of a node on its smallest neighbour, then all smaller ones; it ends
    when a pass changes nothing, however long the chains are.
    """
    checkpoint_dir(links.sparkSession)
    links, seen = _stored(links)
    while seen[0]:
        larger, _ = _stored(_hang_larger(links))
        links, now = _stored(_hang_smaller(larger))
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
