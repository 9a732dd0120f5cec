"""Structured Streaming jobs over folders of arriving Parquet files.

Each job reads its source with ``readStream`` and processes micro-batches in
``foreachBatch``; results go to exactly-once batch folders (see ``batches``),
so a restart from the checkpoint replays at most the last batch and that
replay changes nothing. The article store keeps its keys in Spark's keyed state
store. The other jobs read their state from the output tables: a batch looks its
keys up by scanning them against the batch's broadcast keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import attempts, frontier
from presswork.operators.dedup import drop_blank_urls, first_per_key
from presswork.session import broadcast_bounded, session_setting
from presswork.streaming import batches
from presswork.streaming.first_records import ROCKSDB, STORE_CONF, first_records, mark_new_keys

ARTICLE_SCHEMA = ("ingest_seq bigint, category string, sub_category string, url string, title string, "
                  "description string, content string, date string, words int")
ATTEMPT_SCHEMA = ("attempt_id bigint, category string, sub_category string, kind string, url string, "
                  "attempted_at timestamp_ntz, ok boolean, error string")
STATUS_SCHEMA = "category string, sub_category string, attempts bigint, abandoned_at bigint, kept bigint"
FOUND_SCHEMA = "category string, url string, sub string, fetch_id bigint"
# Keys of one micro-batch broadcast to the scan of the stored state; beyond
# this many the join is left to a shuffle.
MAX_BATCH_KEYS = 200_000


def _batch_keys(rows: DataFrame) -> DataFrame:
    """Distinct (category, url) of a micro-batch, broadcast when their count is
    within ``MAX_BATCH_KEYS``."""
    return broadcast_bounded(rows.select("category", "url").distinct(), MAX_BATCH_KEYS)


def _stored_keys(store: DataFrame, batch: DataFrame) -> DataFrame:
    """The (category, url) of ``store`` that a micro-batch asks for. The store is scanned, not shuffled."""
    return store.select("category", "url").join(_batch_keys(batch), ["category", "url"], "left_semi")


def _source(spark: SparkSession, source_dir: str, files_per_batch: int):
    schema = spark.read.parquet(source_dir).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def incremental_ingest(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Stream stored-article records into a store that keeps, per exact
    (category, url) with a non-blank URL, the earliest record; each batch adds
    only pairs not yet stored. Returns the store.

    The pairs live in the query's keyed state, so a batch neither reads the store
    nor its history. A batch that is repeated after a restart starts from the state
    before it, finds the same records, and is not published twice."""
    cols = [c.split(" ")[0] for c in ARTICLE_SCHEMA.split(", ")]

    keys = ["category", "url"]

    def keep(batch: DataFrame, batch_id: int) -> None:
        if not batches.publish(first_records(batch, keys, "ingest_seq"), store, batch_id):
            batch.write.format("noop").mode("overwrite").save()  # the state still has to learn the batch's keys

    def start():
        rows = drop_blank_urls(_source(spark, source_dir, files_per_batch).select(*cols))
        return mark_new_keys(rows, keys).writeStream.foreachBatch(keep)

    with session_setting(spark, STORE_CONF, ROCKSDB):
        batches.run_available(start, checkpoint)
    return batches.read_batches(spark, store, ARTICLE_SCHEMA).drop("batch")


def section_abandonment(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                        files_per_batch: int = 1, k: int = attempts.MAX_CONSECUTIVE_FAILURES) -> DataFrame:
    """Stream crawl attempts (in any arrival order) and keep a per-section
    status table: attempts, the attempt_id completing ``k`` failures in a row
    (by attempt_id) and the attempts kept up to it. Each batch recomputes only
    the sections it touched whose outcome can still change (a section already
    abandoned before all of the batch's attempts just adds them to its count)
    and publishes a full status version."""
    log_store = f"{out.rstrip('/')}/attempts"
    status_store = f"{out.rstrip('/')}/status"
    cols = [c.split(" ")[0] for c in ATTEMPT_SCHEMA.split(", ")]
    section = ["category", "sub_category"]

    def update(batch: DataFrame, batch_id: int) -> None:
        if batches.is_published(spark, status_store, batch_id):
            return
        batches.publish(batch.select(*cols), log_store, batch_id)
        logged = batches.read_batches(spark, log_store, ATTEMPT_SCHEMA).where(F.col("batch") <= batch_id)
        previous = _latest_status(spark, status_store, before=batch_id)
        news = batch.groupBy(*section).agg(F.count(F.lit(1)).alias("_new"), F.min("attempt_id").alias("_first"))
        # A section abandoned before every attempt of this batch only gains
        # attempts; the rest of the touched sections are recomputed from the log.
        settled = (news.join(previous, section)
                   .where(F.col("abandoned_at").isNotNull() & (F.col("_first") > F.col("abandoned_at")))
                   .select(*section, (F.col("attempts") + F.col("_new")).alias("attempts"), "abandoned_at", "kept"))
        redo = broadcast_bounded(news.select(*section).join(settled.select(*section), section, "left_anti"),
                                 MAX_BATCH_KEYS)
        fresh = attempts.section_status(logged.join(redo, section, "left_semi"), k)
        touched = broadcast_bounded(news.select(*section), MAX_BATCH_KEYS)
        kept = previous.join(touched, section, "left_anti")
        status = kept.unionByName(settled.select(*kept.columns)).unionByName(fresh.select(*kept.columns))
        batches.publish(status, status_store, batch_id)

    batches.run_available(lambda: _source(spark, source_dir, files_per_batch).writeStream.foreachBatch(update),
                          checkpoint)
    return _latest_status(spark, status_store)


def _latest_status(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    published = batches.read_batches(spark, store, STATUS_SCHEMA, before=before)
    top = published.agg(F.max("batch")).first()[0]
    if top is None:
        return spark.createDataFrame([], STATUS_SCHEMA)
    return published.where(F.col("batch") == top).drop("batch")


def frontier_discovery(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                       queue: DataFrame, articles: DataFrame, valid_sections: DataFrame,
                       files_per_batch: int = 1) -> DataFrame:
    """Stream page fetches; each batch collects same-host links of validated
    listing pages and appends the (category, url) pairs that are neither queued
    nor stored, nor already found by an earlier fetch. The result keeps, per
    pair, the sub-category of the earliest fetch (smallest fetch_id)."""
    pair = ["category", "url"]
    known = queue.select(*pair).unionByName(articles.select(*pair))

    def discover(batch: DataFrame, batch_id: int) -> None:
        if batches.is_published(spark, out, batch_id):
            return
        found = frontier.collect_urls(batch, valid_sections).select(*pair, "sub", "fetch_id")
        earliest = first_per_key(found, pair, ["fetch_id"]).persist()  # pages are parsed once
        fresh = earliest.join(_stored_keys(known, earliest), pair, "left_anti")
        found_before = batches.read_batches(spark, out, FOUND_SCHEMA, before=batch_id)
        seen = (found_before.join(_batch_keys(earliest), pair, "left_semi")
                .groupBy(*pair).agg(F.min("fetch_id").alias("_seen")))
        better = (fresh.join(seen, pair, "left")
                  .where(F.col("_seen").isNull() | (F.col("fetch_id") < F.col("_seen"))).drop("_seen"))
        batches.publish(better, out, batch_id)
        earliest.unpersist()

    batches.run_available(lambda: _source(spark, source_dir, files_per_batch).writeStream.foreachBatch(discover),
                          checkpoint)
    rows = batches.read_batches(spark, out, FOUND_SCHEMA).drop("batch")
    return first_per_key(rows, ["category", "url"], ["fetch_id"]).select("category", "url", "sub")
