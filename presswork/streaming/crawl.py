"""The crawl as a stream of page fetches: links join the queue, fetched articles are stored and leave it.

What a batch adds is published under its id: first records of pages to ``pages``, queue entries to ``added``, and
articles to ``articles``. The queue is its first rows and all added ones, without those that are stored, so a URL
leaves it in the same step that stores its article. A batch reads narrow columns of what is kept, against its own
broadcast keys, and never rewrites or shuffles it. After each run the queue is published as a snapshot, from which
batch jobs go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import frontier
from presswork.operators.dedup import first_per_key
from presswork.operators.ordering import number_rows
from presswork.plans.runs import PAIR, RECORD, article_pages, article_records, distinct_pairs
from presswork.session import broadcast_bounded, ship_package
from presswork.sources import queues
from presswork.streaming import batches

PAGES = f"fetch_id bigint, url string, {RECORD}"
ADDED = "category string, url string, sub string, fetch_id bigint, pos int"
STORED = f"category string, url string, sub_category string, fetch_id bigint, {RECORD}"
# Keys of one batch that are broadcast to what is kept; more of them are joined by a shuffle.
MAX_BATCH_KEYS = 200_000


def _batch_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct keys of a batch's rows, broadcast if there are not too many."""
    return broadcast_bounded(rows.select(*keys).distinct(), MAX_BATCH_KEYS)


def _entries(queue: DataFrame, added: DataFrame) -> DataFrame:
    """One row per pair ever queued, with the ``sub`` of its first entry."""
    first = queue.select(*PAIR, F.struct(F.lit(False).alias("late"), F.col("entry_id").alias("seq"), F.lit(0).alias("pos"), "sub").alias("e"))
    later = added.select(*PAIR, F.struct(F.lit(True).alias("late"), F.col("fetch_id").alias("seq"), "pos", "sub").alias("e"))
    rows = first.unionByName(later).where(F.col("url").isNotNull())
    return rows.groupBy(*PAIR).agg(F.min("e")["sub"].alias("sub"))


def _publish_queue(queue: DataFrame, added: DataFrame, stored: DataFrame, store: str) -> None:
    """The queue as it stands: its first rows, then the added ones, without those whose article is stored."""
    top = queue.agg(F.max("entry_id")).first()[0] or 0
    ends = number_rows(added, ["fetch_id", "pos", *PAIR], name="_n").select(
        (F.col("_n") + top).alias("entry_id"), "category", "sub", "url", F.current_timestamp().cast("timestamp_ntz").alias("queued_at"))
    queues.publish(frontier.drain_frontier(queue.select(*queues.QUEUE_COLUMNS).unionByName(ends), stored), store)


def live_crawl(spark: SparkSession, source_dir: str, out: str, checkpoint: str, queue: DataFrame, articles: DataFrame,
               valid_sections: DataFrame, files_per_batch: int = 1000) -> DataFrame:
    """Process the fetches that arrived in ``source_dir`` since the last run, and return every queued pair with its article.

    Fetches arrive in ``fetch_id`` order. ``queue`` and ``articles`` are the state before the first run. A link joins the
    queue once, unless its category has queued or stored it. A queued URL is stored with the first usable page,
    whether the page or the link came first. Pairs that still wait have a null ``fetch_id``. A batch that is repeated
    after a restart finds its finished steps published, and leaves them as they are.
    """
    ship_package(spark)
    out = out.rstrip("/")

    def kept(name: str, schema: str, before: int | None = None) -> DataFrame:
        return batches.read_batches(spark, f"{out}/{name}", schema, before).drop("batch")

    def publish(rows: DataFrame, name: str, schema: str, batch_id: int) -> DataFrame:
        batches.publish(rows, f"{out}/{name}", batch_id)
        return spark.read.schema(schema).parquet(batches.batch_path(f"{out}/{name}", batch_id))

    def crawl(batch: DataFrame, batch_id: int) -> None:
        if batches.is_published(spark, f"{out}/articles", batch_id):
            return
        firsts = first_per_key(article_pages(batch).select("fetch_id", "url", "html"), ["url"], ["fetch_id"])
        seen = kept("pages", PAGES, batch_id).select("url").join(_batch_keys(firsts, ["url"]), "url", "left_semi")
        pages = publish(article_records(firsts.join(seen, "url", "left_anti")), "pages", PAGES, batch_id)

        before, stored = kept("added", ADDED, batch_id), kept("articles", STORED, batch_id).select(*PAIR)
        found = first_per_key(frontier.collect_urls(batch, valid_sections), PAIR, ["fetch_id", "pos"]).persist()
        asked = _batch_keys(found, PAIR)
        known = distinct_pairs(*[rows.join(asked, PAIR, "left_semi") for rows in (queue, articles, before)])
        added = publish(found.join(known, PAIR, "left_anti").select(*PAIR, "sub", "fetch_id", "pos"), "added", ADDED, batch_id)
        found.unpersist()

        # Either the page is new, or the link is and its page may have come before.
        new_pages = _batch_keys(pages, ["url"])
        ready = _entries(queue.join(new_pages, "url", "left_semi"), before.join(new_pages, "url", "left_semi").unionByName(added)).persist()
        asked = _batch_keys(ready, ["url"])
        done = distinct_pairs(*[rows.join(asked, "url", "left_semi") for rows in (articles, stored)])
        records = kept("pages", PAGES, batch_id + 1).join(asked, "url", "left_semi")
        publish(ready.join(done, PAIR, "left_anti").withColumnRenamed("sub", "sub_category").join(records, "url"),
                "articles", STORED, batch_id)
        ready.unpersist()

    def start():
        schema = spark.read.parquet(source_dir).schema
        fetches = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
        return fetches.writeStream.foreachBatch(crawl)

    batches.run_available(start, checkpoint)
    added, stored = kept("added", ADDED), kept("articles", STORED)
    _publish_queue(queue, added, distinct_pairs(articles, stored), f"{out}/queue")
    return (_entries(queue, added).join(distinct_pairs(articles), PAIR, "left_anti")
            .join(stored.select(*PAIR, "fetch_id", "title", "words"), PAIR, "left")
            .select(*PAIR, "sub", "fetch_id", "title", "words"))
