"""How long queued URLs wait for their first fetched article page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators.frontier import successful_pages
from presswork.operators.ordering import number_rows
from presswork.session import broadcast_summary, checkpoint_dir

SECTION = ["category", "sub"]
ENTRY = [*SECTION, "url"]


def first_pages(queue: DataFrame, fetches: DataFrame) -> DataFrame:
    """Distinct (category, sub, url) of the queue with ``queued_at``, its earliest time there, and ``fetched_at``, that
    of the first article page not older than that; null while there is none.

    Entries and pages meet in an inner join, whose sides Spark can split where one URL was fetched very often.
    """
    entries = queue.where(F.col("url").isNotNull()).groupBy(*ENTRY).agg(F.min("queued_at").alias("queued_at"))
    pages = successful_pages(fetches).where(F.col("kind") == "article").select("url", "fetched_at")
    met = entries.join(pages, "url").where("fetched_at >= queued_at")
    waiting = entries.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    return (waiting.unionByName(met).groupBy(*ENTRY)
            .agg(F.min("queued_at").alias("queued_at"), F.min("fetched_at").alias("fetched_at")))


def waiting_times(queue: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per section: its URLs, those that still wait and since when, and the median and 90th percentile of the others'
    waits in hours, each a wait that occurred.

    Waits are ranked across tasks, so that no task holds all of a large section.
    """
    checkpoint_dir(queue.sparkSession)
    entries = first_pages(queue, fetches).checkpoint()
    waits = F.col("fetched_at").isNull()
    sections = broadcast_summary(entries.groupBy(*SECTION).agg(
        F.count("*").alias("urls"), F.count_if(waits).alias("waiting"),
        F.min(F.when(waits, F.col("queued_at"))).alias("oldest_waiting")))
    seconds = F.expr("CAST(CAST(fetched_at - queued_at AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    ranked = number_rows(entries.where(~waits).select(*SECTION, seconds.alias("wait")), ["wait"], SECTION, "nth")
    totals = sections.select(F.col("category").alias("_c"), F.col("sub").alias("_s"),
                             (F.col("urls") - F.col("waiting")).alias("n"))
    same = F.col("category").eqNullSafe(F.col("_c")) & F.col("sub").eqNullSafe(F.col("_s"))
    hours = {name: (F.min(F.when(F.col("nth") * 100 >= F.col("n") * percent, F.col("wait"))).cast("double") / 3600).alias(name)
             for name, percent in (("median_hours", 50), ("p90_hours", 90))}
    shares = ranked.join(F.broadcast(totals), same).groupBy("_c", "_s").agg(*hours.values())
    return sections.join(shares, same, "left").select(*SECTION, "urls", "waiting", "oldest_waiting", *hours)
