"""Training-data jobs: raw JSONL lines (``article_lines``, ``pair_lines``), the
pair table ``summary_pairs`` and the model vocabulary ``token_vocab``."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.functions.tokens import tokenize_pairs, vocab_tokenizer_factory
from presswork.operators import split
from presswork.operators.ordering import row_at as row_at_position
from presswork.session import Tables, new_work_dir, ship_package
from presswork.sources import commits, jsonl, sinks

ARTICLE_OUT = ["category", "sub_category", "url", "title", "description", "content", "date", "words"]
# 0-based row of the raw training file picked for a by-eye check.
CHECK_ROW = 50


def _article_lines(spark, tables_dir) -> DataFrame:
    """The stored-article lines; a missing table is an empty store."""
    tables = Tables(spark, tables_dir)
    if not jsonl.path_exists(spark, tables.path("article_lines")):
        return spark.createDataFrame([], "line_id bigint, shard string, line string")
    return tables.article_lines


def _pair_lines(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).pair_lines


def article_url_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (shard category, url) of parseable stored-article lines."""
    good, _ = jsonl.lenient(_article_lines(spark, tables_dir))
    return (good.where(F.col("url").isNotNull())
            .select(F.col("shard").alias("category"), "url").distinct())


def scan_jsonl_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of each sound article shard; one ``failed`` row, with its first bad line, for any other."""
    rows = jsonl.strict(_article_lines(spark, tables_dir))
    return rows.select("line_id", "shard", "failed", *ARTICLE_OUT)


def scan_jsonl_lenient(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parseable stored-article lines; blank lines skipped, bad ones set aside.

    Rows and rejects are written to a new folder in ``out_dir``, where ``_bad=true`` holds
    the rejects with their line_id and raw line. Their number is logged.
    """
    folder = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}" if out_dir else new_work_dir(spark, "lenient")
    read = jsonl.store_lenient(Tables(spark, tables_dir).article_lines, folder)
    level = logging.WARNING if read.counts["rejected"] else logging.INFO
    logging.getLogger(__name__).log(level, "%(good)d lines read, %(rejected)d rejected, %(blank)d blank", read.counts)
    return read.rows.select("line_id", "shard", *ARTICLE_OUT)


def scan_category_shards(spark: SparkSession, tables_dir: str, categories: list[str] | None = None) -> DataFrame:
    """Parseable lines of the listed category shards (all shards by default)."""
    lines = _article_lines(spark, tables_dir)
    if categories is not None:
        lines = lines.where(F.col("shard").isin(categories))
    good, _ = jsonl.lenient(lines)
    return good.select("line_id", F.col("shard").alias("shard_category"), *ARTICLE_OUT)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every blank, malformed or incomplete raw line, with its source and reason.

    A new folder in ``out_dir`` holds the raw lines in two Parquet tables: ``passed=false``,
    the quarantine, with the reasons, and ``passed=true`` with the good lines for the
    jobs that go on with them.
    """
    a = jsonl.line_reasons(_article_lines(spark, tables_dir), jsonl.ARTICLE_FIELDS, ["url"], "article_lines")
    p = jsonl.line_reasons(_pair_lines(spark, tables_dir), jsonl.PAIR_FIELDS, ["article", "summary"], "pair_lines")
    table = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}" if out_dir else new_work_dir(spark, "quarantine")
    lines = a.unionByName(p).withColumn("passed", F.col("reason").isNull())
    lines.write.partitionBy("passed").parquet(table)
    return spark.read.schema(lines.schema).parquet(table).where("NOT passed").select("source", "line_id", "reason")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable training lines and the sizes of their train and validation parts."""
    return split.split_counts(jsonl.usable_pairs(_pair_lines(spark, tables_dir)))


def row_at(spark: SparkSession, tables_dir: str, index: int = CHECK_ROW) -> DataFrame:
    """The usable training pair at a 0-based position of the raw file."""
    usable = jsonl.usable_pairs(_pair_lines(spark, tables_dir)).select("line_id", "article", "summary")
    return row_at_position(usable, ["line_id"], index)


def training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with both article and summary present."""
    p = Tables(spark, tables_dir).summary_pairs
    return p.where(F.col("article").isNotNull() & F.col("summary").isNotNull())


def train_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 90/10 split of the usable pairs."""
    return split.train_validation_split(training_pairs(spark, tables_dir)).select("pair_id", "split")


def tokenized_pairs(spark: SparkSession, tables_dir: str, tokenizer_factory=None) -> DataFrame:
    """Usable pairs of ``summary_pairs`` encoded for the model: article ids
    (at most 1024, special tokens included) with their attention mask, and
    summary ids as labels (at most 256); no padding. The tokenizer defaults to
    the greedy subword tokenizer of ``token_vocab``."""
    ship_package(spark)
    factory = tokenizer_factory or vocab_tokenizer_factory(Tables(spark, tables_dir).token_vocab)
    return tokenize_pairs(training_pairs(spark, tables_dir), factory).select(
        "pair_id", "input_ids", "attention_mask", "labels")


def prepare_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         tokenizer_factory=None) -> DataFrame:
    """Lenient read of the raw training lines, usable pairs, seeded 90/10 split,
    tokenization and a Parquet table partitioned by split. Returns the written
    pairs; rejected lines and counts are written beside them. Each run is the next
    snapshot in ``out_dir``."""
    ship_package(spark)
    out = sinks.new_snapshot(out_dir or new_work_dir(spark, "training-set"))
    lines = _pair_lines(spark, tables_dir)
    good, rejects = jsonl.lenient(lines, jsonl.PAIR_FIELDS)
    usable = (good.where(F.col("article").isNotNull() & F.col("summary").isNotNull())
              .select(F.col("line_id").alias("pair_id"), "article", "summary"))
    parted = split.train_validation_split(usable)
    factory = tokenizer_factory or vocab_tokenizer_factory(Tables(spark, tables_dir).token_vocab)
    tokens = tokenize_pairs(parted, factory)
    tokens.write.partitionBy("split").parquet(f"{out}/pairs")
    rejects.write.parquet(f"{out}/rejects")
    written = spark.read.parquet(f"{out}/pairs")
    split.split_counts(written).write.json(f"{out}/counts")
    commits.commit(spark, out)
    return written.select("pair_id", "article", "summary", "split")


def articles_to_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles as pairs: content is the article, description the summary."""
    a = Tables(spark, tables_dir).news_articles
    return (a.where(F.col("content").isNotNull() & F.col("description").isNotNull())
            .select(F.col("ingest_seq").alias("pair_id"), F.col("content").alias("article"),
                    F.col("description").alias("summary")))
