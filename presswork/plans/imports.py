"""Bringing raw article files into the stored corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.urls import url_id
from presswork.operators.corpus import EXPORT_COLUMNS
from presswork.operators.dedup import drop_blank_urls
from presswork.operators.ordering import number_rows, order_rows
from presswork.operators.ranks import MAX_BROADCAST_SECTIONS, attach_ranks
from presswork.session import Tables, broadcast_bounded, new_work_dir
from presswork.sources import commits, jsonl, sinks
from presswork.sources.taxonomy import scan_taxonomy

IMPORTED = f"source string, row_id bigint, {jsonl.ARTICLE_FIELDS}"


def import_article_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join the article files' rows to the stored corpus and rebuild the master corpus in editorial order.

    A file's rows belong to the category that the file is for. Each URL is kept once: under the first
    category of the taxonomy, and there the stored row before one from a file. Rows that the files
    add are appended to ``{out_dir}/articles``, unless an earlier import did so; malformed lines go to
    ``{out_dir}/rejects``; and the master corpus in ``{out_dir}/master`` is replaced.
    """
    t = Tables(spark, tables_dir)
    out = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "import")
    parsed = jsonl.parse_lines(t.article_lines, jsonl.ARTICLE_FIELDS)
    rejects = sinks.new_snapshot(f"{out}/rejects")
    parsed.where("_bad").select("shard", "line_id", "line").write.parquet(rejects)
    commits.commit(spark, rejects)
    rows = parsed.where("NOT _blank AND NOT _bad").withColumn("category", F.col("shard"))
    files = drop_blank_urls(rows.select(F.lit("file").alias("source"), F.col("line_id").alias("row_id"), *EXPORT_COLUMNS))
    earlier = sinks.scan_jsonl_store(spark, f"{out}/articles", IMPORTED)
    fresh = files.join(earlier.select("row_id", "category", "url"), ["row_id", "category", "url"], "left_anti")
    sinks.append_jsonl(fresh.select(files.columns), f"{out}/articles", ["row_id"])
    imported = sinks.scan_jsonl_store(spark, f"{out}/articles", IMPORTED)
    stored = drop_blank_urls(t.news_articles).select(F.lit("store").alias("source"), F.col("ingest_seq").alias("row_id"), *EXPORT_COLUMNS)

    ranks = scan_taxonomy(t.section_tree)
    listed = stored.unionByName(imported).join(
        broadcast_bounded(ranks.select("category").distinct(), MAX_BROADCAST_SECTIONS), "category", "left_semi")
    keyed = attach_ranks(listed, ranks).withColumns({"url_id": url_id("url"), "_late": F.col("source") == "file"})
    order = ["cat_rank", "sub_rank", "url_id", "_late", "row_id", "url"]
    firsts = keyed.groupBy("url").agg(F.min(F.struct("cat_rank", "_late", "row_id", "sub_rank", "url_id")).alias("f"))
    places = number_rows(firsts.select("url", "f.*"), order, name="_place")
    master = order_rows(keyed, order, places=places)
    master = master.select("position", "source", "row_id", *EXPORT_COLUMNS)
    sinks.write_jsonl(master, f"{out}/master", ["position"], presorted=True)
    return master
