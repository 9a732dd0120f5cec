"""Scoring jobs over ``model_outputs`` (predictions of several checkpoints, with
padded label ids) and ``token_vocab`` (the model's subword pieces)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators import beam, corpus, inference, scoring, split, summarizer
from presswork.session import Tables, new_work_dir, ship_package
from presswork.sources.files import save_model


def _inputs(spark, tables_dir):
    ship_package(spark)
    t = Tables(spark, tables_dir)
    return t.model_outputs, t.token_vocab


def unmask_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels with the loss mask replaced by the pad id."""
    o = Tables(spark, tables_dir).model_outputs
    return o.select("model_id", "pair_id", scoring.unmask().alias("labels"))


def decode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction and reference texts of every model output."""
    o, v = _inputs(spark, tables_dir)
    return scoring.decode_outputs(o, v)


def pad_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of four sequences padded to the batch's longest."""
    return scoring.pad_batches(Tables(spark, tables_dir).model_outputs)


def generation_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean non-pad prediction length per checkpoint."""
    return scoring.generation_length(Tables(spark, tables_dir).model_outputs)


def rouge_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair ROUGE-1 and ROUGE-2 F1."""
    o, v = _inputs(spark, tables_dir)
    return scoring.rouge_n(scoring.tokenized(scoring.decode_outputs(o, v)))


def rouge_l(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair ROUGE-L F1."""
    o, v = _inputs(spark, tables_dir)
    return scoring.rouge_l(scoring.tokenized(scoring.decode_outputs(o, v)))


def rouge_lsum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pair ROUGE-Lsum F1."""
    o, v = _inputs(spark, tables_dir)
    return scoring.rouge_lsum(scoring.tokenized(scoring.decode_outputs(o, v)))


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus ROUGE and generation length per checkpoint."""
    o, v = _inputs(spark, tables_dir)
    return scoring.evaluation_report(o, v).select(
        "model_id", "rouge1", "rouge2", "rougeL", "rougeLsum", "gen_len")


def rouge_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bootstrap bounds of corpus ROUGE per checkpoint and metric."""
    o, v = _inputs(spark, tables_dir)
    return scoring.rouge_bootstrap(o, v)


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkpoint with the highest ROUGE-L."""
    o, v = _inputs(spark, tables_dir)
    return scoring.best_model(o, v)


def lead_baseline_report(spark: SparkSession, tables_dir: str, words: int = 50) -> DataFrame:
    """ROUGE of a lead-``words`` extractive baseline against stored descriptions,
    per category of the curated corpus: how much of each description the opening
    of the article already covers."""
    ship_package(spark)
    arts = Tables(spark, tables_dir).news_articles
    rows = corpus.curated_rows(arts).where(F.col("content").isNotNull() & F.col("description").isNotNull())
    texts = rows.select(F.col("category").alias("model_id"), F.col("ingest_seq").alias("pair_id"),
                        inference.summarize(F.col("content"), partial(inference.LeadWords, words)).alias("prediction"),
                        F.col("description").alias("reference"))
    per_pair = scoring.score_rows(scoring.tokenized(texts), lsum=False)
    return (per_pair.groupBy(F.col("model_id").alias("category"))
            .agg(F.count(F.lit(1)).alias("articles"),
                 *[F.round(100 * F.avg(m), 4).alias(m) for m in ("rouge1", "rouge2", "rougeL")]))


def summarize_articles(spark: SparkSession, tables_dir: str, model_factory=None, options: dict | None = None,
                       words: int = 50) -> DataFrame:
    """Summaries of every curated article with content (first stored row per
    URL), produced in batches on the executors by ``model_factory`` (built
    once per task; generation options pass through). Without a model, the article's
    central sentences, about ``words`` words, are its summary."""
    ship_package(spark)
    rows = corpus.curated_rows(Tables(spark, tables_dir).news_articles).where(F.col("content").isNotNull())
    model = model_factory or partial(inference.CentralSentences, words)
    return rows.select("ingest_seq", "category", "url",
                       inference.summarize(F.col("content"), model, options).alias("summary"))


def summarize_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A summary of every article of ``summary_pairs`` by beam search in the next-word model ``summary_model``.

    The model is written to the shared folder, and each task reads it from there.
    """
    ship_package(spark)
    t = Tables(spark, tables_dir)
    model = partial(beam.NextWordModel, save_model(t.summary_model, "summary-model"))
    return t.summary_pairs.where(F.col("article").isNotNull()).select(
        "pair_id", inference.summarize(F.col("article"), model).alias("summary"))


def train_summarizer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the span summarizer on nine tenths of the pairs, and summarize the held-out articles
    with the epoch that does best on them. Every epoch's model is kept in ``out_dir``."""
    ship_package(spark)
    pairs = Tables(spark, tables_dir).summary_pairs.where("article IS NOT NULL AND summary IS NOT NULL")
    parted = split.train_validation_split(pairs)
    held_out = parted.where("split = 'validation'")
    best = summarizer.fit(parted.where("split = 'train'"), held_out, out_dir or new_work_dir(spark, "summarizer"))
    place, words = summarizer.load(spark, best)
    return held_out.select("pair_id", summarizer.span_summary(F.col("article"), F.lit(place), F.lit(words)).alias("summary"))
