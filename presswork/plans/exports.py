"""Jobs that write: article stores as JSON lines, JSON arrays and spreadsheets,
the finalized master corpus, compacted category shards and queues, the valid
section list and corpus training pairs. Each takes ``(spark, tables_dir)`` and
an optional output folder (default: a fresh folder under the shared
checkpoint folder), and returns what it wrote, read back."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import corpus, frontier, quality, split
from presswork.operators.corpus import ARTICLE_COLUMNS, EXPORT_COLUMNS
from presswork.operators.ranks import with_sort_key
from presswork.plans.corpus import CURATED_COLUMNS
from presswork.session import Tables, new_work_dir, ship_package
from presswork.sources import commits, sinks, xlsx
from presswork.sources.documents import Output, write_documents
from presswork.sources.taxonomy import scan_taxonomy, taxonomy_sections

ARTICLE_SCHEMA = ("ingest_seq bigint, category string, sub_category string, url string, title string, "
                  "description string, content string, date string, words int")
EXPORT_SCHEMA = ("category string, sub_category string, url string, title string, "
                 "description string, content string, date string, words int")
PAIR_SCHEMA = "pair_id bigint, article string, summary string"
SECTION_ARRAY_SCHEMA = "cat string, sub string"


def _articles(spark, tables_dir):
    return Tables(spark, tables_dir).news_articles.select(*ARTICLE_COLUMNS)


def write_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace an article store with the articles in ingest_seq order."""
    store = out_dir or new_work_dir(spark, "jsonl-store")
    sinks.write_jsonl(_articles(spark, tables_dir), store, ["ingest_seq"])
    return sinks.scan_jsonl_store(spark, store, ARTICLE_SCHEMA)


def append_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the articles twice to a new store; both copies read back in order."""
    store = out_dir or new_work_dir(spark, "jsonl-append")
    arts = _articles(spark, tables_dir)
    sinks.append_jsonl(arts, store, ["ingest_seq"])
    sinks.append_jsonl(arts, store, ["ingest_seq"])
    return sinks.scan_jsonl_store(spark, store, ARTICLE_SCHEMA)


def write_json_array(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the articles as bounded JSON array documents and read them back."""
    out = out_dir or new_work_dir(spark, "json-arrays")
    folder = sinks.write_json_arrays(_articles(spark, tables_dir), out, ["ingest_seq"])
    return sinks.read_json_arrays(spark, folder, ARTICLE_SCHEMA)


def append_json_array(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the articles as array documents, then add them again as new
    documents beside the first; read back every document."""
    out = out_dir or new_work_dir(spark, "json-arrays-append")
    arts = _articles(spark, tables_dir)
    sinks.write_json_arrays(arts, out, ["ingest_seq"], append=True)
    sinks.write_json_arrays(arts, out, ["ingest_seq"], append=True)
    return sinks.read_json_arrays(spark, out, ARTICLE_SCHEMA)


def export_xlsx(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the articles to workbooks with the export columns, read back.
    Without a readable article table, that is logged and nothing is written."""
    ship_package(spark)
    out = out_dir or new_work_dir(spark, "xlsx")
    try:
        arts = _articles(spark, tables_dir).select("ingest_seq", *EXPORT_COLUMNS)
    except (PySparkException, Py4JJavaError) as error:
        logging.getLogger(__name__).warning("nothing to export: no articles in %s (%s)", tables_dir, str(error).split("\n")[0])
        return spark.createDataFrame([], EXPORT_SCHEMA)
    xlsx.export_xlsx(arts, out, ["ingest_seq"])
    return xlsx.read_xlsx(spark, out, EXPORT_SCHEMA).select(*EXPORT_COLUMNS)


def publish_master(final: DataFrame, out: str) -> DataFrame:
    """Replace the master corpus in ``out``, as JSON lines, JSON arrays and workbooks, with ``final``, whose partitions
    follow its ``position``. Returns the lines, read back.

    Each task turns the lines it reads, which follow each other, into arrays and workbooks in one pass."""
    lines = sinks.write_jsonl(final, f"{out}/master-jsonl", ["position"], presorted=True)
    master = final.sparkSession.read.schema(final.schema).json(lines)
    write_documents(master.select(*EXPORT_COLUMNS), [
        Output("json", sinks.new_snapshot(f"{out}/master-json"), sinks.MAX_ROWS_PER_ARRAY),
        Output("xlsx", sinks.new_snapshot(f"{out}/master-xlsx"), xlsx.ROWS_PER_WORKBOOK)])
    return master


def finalize_corpus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge category shards in taxonomy order, deduplicate globally, order and
    export the master corpus as JSON lines, JSON arrays and workbooks.

    Texts are shuffled once, for the lines."""
    out = out_dir or new_work_dir(spark, "master")
    t = Tables(spark, tables_dir)
    ranks = scan_taxonomy(t.section_tree)
    final = corpus.finalize(_articles(spark, tables_dir), ranks)
    master = publish_master(final.select(*ARTICLE_COLUMNS, "position"), out)
    return with_sort_key(master, ranks).select(*CURATED_COLUMNS)


def compact_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       categories: list[str] | None = None) -> DataFrame:
    """Per category: deduplicated, ordered article shard and the queue sorted
    by article id, both written as new snapshots partitioned by category.
    ``categories`` restricts the run to those categories."""
    out = out_dir or new_work_dir(spark, "compact")
    t = Tables(spark, tables_dir)
    articles, queue_rows = _articles(spark, tables_dir), t.url_queue
    if categories is not None:
        articles = corpus.select_categories(articles, categories)
        queue_rows = corpus.select_categories(queue_rows, categories)
    compacted = corpus.compact(articles, scan_taxonomy(t.section_tree)).select(*CURATED_COLUMNS)
    # The numbering range-partitions on (category, order): each task writes a
    # consecutive run of one or more categories, so no category lands whole in
    # one task, and part-file names follow the order.
    shards, queues = sinks.new_snapshot(f"{out}/articles"), sinks.new_snapshot(f"{out}/queue")
    (compacted.select(*ARTICLE_COLUMNS, "position")
     .sortWithinPartitions("category", "position")
     .write.partitionBy("category").json(shards, ignoreNullFields=False))
    commits.commit(spark, shards)
    queue = frontier.sort_frontier(queue_rows)
    (queue.sortWithinPartitions("category", "position")
     .write.partitionBy("category").json(queues, ignoreNullFields=False))
    commits.commit(spark, queues)
    return compacted


def section_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled and passing article counts of every taxonomy section."""
    t = Tables(spark, tables_dir)
    return quality.section_quality(_articles(spark, tables_dir), taxonomy_sections(scan_taxonomy(t.section_tree)))


def valid_sections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Taxonomy sections whose sample has a passing article, also written as a
    JSON array of {cat, sub}."""
    out = out_dir or new_work_dir(spark, "valid-sections")
    t = Tables(spark, tables_dir)
    valid = quality.valid_sections(_articles(spark, tables_dir), taxonomy_sections(scan_taxonomy(t.section_tree)))
    as_json = valid.select(F.col("category").alias("cat"), F.col("sub_category").alias("sub"))
    sinks.write_json_arrays(as_json, out, ["cat", "sub"])
    return valid


def section_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five accepted articles of each section."""
    return quality.section_quota(_articles(spark, tables_dir))


def select_training_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent mid-length first-stored articles, five per section."""
    return quality.select_training_articles(_articles(spark, tables_dir))


def corpus_to_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated corpus -> (content, description) pairs -> seeded 90/10 split,
    written as JSON lines per split and read back. Each run is the next snapshot in
    ``out_dir``."""
    out = sinks.new_snapshot(out_dir or new_work_dir(spark, "corpus-pairs"))
    rows = corpus.curated_rows(_articles(spark, tables_dir))
    pairs = (rows.where(F.col("content").isNotNull() & F.col("description").isNotNull())
             .select(F.col("ingest_seq").alias("pair_id"), F.col("content").alias("article"),
                     F.col("description").alias("summary")))
    parted = split.train_validation_split(pairs)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (parted.repartitionByRange(n, "split", "pair_id").sortWithinPartitions("split", "pair_id")
     .write.partitionBy("split").json(out, ignoreNullFields=False))
    commits.commit(spark, out)
    return spark.read.schema(f"{PAIR_SCHEMA}, split string").json(out).select("pair_id", "article", "summary", "split")
