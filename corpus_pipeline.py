"""From raw documents to token ids, in stages that are each written and read again.

``run(spark, tables_dir)`` drops toxic documents, keeps one document of each group
of near duplicates, drops documents that hold benchmark questions, redacts
personal data, and encodes what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.llm import leaks, pieces, private_data, simhash, toxicity
from presswork.session import new_work_dir, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the severity model finds toxic; it learns from the labelled ones among ``docs``."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.keep_first(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question, also with other values."""
    return leaks.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and secrets in the texts by their kinds."""
    return private_data.redact_documents(docs, private_data.fit(docs))


def as_piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' SentencePiece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark),
    ("personal data", without_private_data),
    ("piece ids", as_piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
