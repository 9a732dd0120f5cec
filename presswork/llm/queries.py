"""Each training-data operator applied to the whole document table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import (collocations, copies, divergence, language, leaks, licences, pieces, private_data, quality,
                           repeats, simhash, syncmers, toxicity)
from presswork.session import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, from a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.grade_documents(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, word for word or with other values."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return private_data.report(docs, private_data.fit(docs))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of those that stay."""
    cut = repeats.drop_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or declares."""
    return licences.summarize(licences.scan(read_table(spark, tables_dir, "documents")))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return syncmers.compare_edits(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a network that never saw a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    part = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    found = language.identify(docs, language.fit(docs.where(part != 2)))
    return found.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from heuristics that vote on all of them."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.score_documents(docs, quality.fit(docs))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the texts' digests."""
    marked = copies.mark_copies(read_table(spark, tables_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than chance."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of a language differ in vocabulary, and the terms typical of each."""
    return divergence.compare_sources(read_table(spark, tables_dir, "documents"))
