"""Approximate URL counts against exact ones, bootstrap bounds against the plain
mean, and the best checkpoint against the per-pair scores, on whole tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from presswork.operators import frontier, scoring


def test_approx_urls_within_tolerance(spark, sf01):
    q = spark.read.parquet(os.path.join(sf01, "url_queue.parquet"))
    a = spark.read.parquet(os.path.join(sf01, "news_articles.parquet"))
    exact = {r.category: r.n for r in
             q.select("category", "url").unionByName(a.select("category", "url"))
             .where(F.col("url").isNotNull()).groupBy("category")
             .agg(F.count_distinct("url").alias("n")).collect()}
    cats = {r.category for r in q.select("category").unionByName(a.select("category")).distinct().collect()}
    got = {r.category: r.approx_urls for r in frontier.approx_known_urls(q, a).collect()}
    assert set(got) == cats
    for cat, n in exact.items():
        if n < 100:
            assert got[cat] == n, cat
        else:
            assert abs(got[cat] - n) <= 0.05 * n, (cat, got[cat], n)


def test_approx_urls_small_and_repeated(spark):
    rows = [("c", "u1"), ("c", "u1"), ("c", None), ("d", "u1"), ("c", "U1")]
    q = spark.createDataFrame(rows, "category string, url string")
    a = spark.createDataFrame([("c", "u2"), ("e", None)], "category string, url string")
    got = {r.category: r.approx_urls for r in frontier.approx_known_urls(q, a).collect()}
    assert got == {"c": 3, "d": 1, "e": 0}


def _model_means(spark, sf01):
    o = spark.read.parquet(os.path.join(sf01, "model_outputs.parquet"))
    v = spark.read.parquet(os.path.join(sf01, "token_vocab.parquet"))
    scores = scoring.pair_scores(o, v).toPandas()
    return o, v, scores.groupby("model_id")[["rouge1", "rouge2", "rougeL", "rougeLsum"]].mean() * 100


def test_bootstrap_brackets_the_mean_and_repeats(spark, sf01):
    o, v, means = _model_means(spark, sf01)
    first = scoring.rouge_bootstrap(o, v).toPandas()
    again = scoring.rouge_bootstrap(o, v).toPandas()
    key = ["model_id", "metric"]
    assert first.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))
    assert len(first) == 4 * len(means)
    for r in first.itertuples():
        m = means.loc[r.model_id, r.metric]
        assert r.low <= r.mid <= r.high
        assert r.low <= m + 1e-9 and m - 1e-9 <= r.high
        assert abs(r.mid - m) <= 0.02 * m + 1e-9


def test_best_model_is_highest_mean_rouge_l(spark, sf01):
    o, v, means = _model_means(spark, sf01)
    top = means["rougeL"].max()
    want = min(m for m, s in means["rougeL"].items() if abs(s - top) < 1e-9)
    got = scoring.best_model(o, v).collect()
    assert [r.model_id for r in got] == [want]
    assert abs(got[0].rougeL - round(top, 4)) < 1e-6


def test_progress_has_a_row_for_every_category(spark):
    q = spark.createDataFrame([("c", "u1"), ("c", "u1"), ("c", "u2"), ("n", None)], "category string, url string")
    a = spark.createDataFrame([("c", "u1"), ("c", ""), ("s", "u9"), ("z", None)], "category string, url string")
    got = {tuple(r) for r in frontier.crawl_progress(q, a).collect()}
    assert got == {("c", 2, 1, 3, 1), ("n", 0, 0, 0, 0), ("s", 0, 1, 1, 0), ("z", 0, 0, 0, 0)}


def test_each_curated_article_is_summarized_whole(spark, sf01):
    from presswork.operators.inference import CentralSentences
    from presswork.plans import scoring as scoring_jobs

    arts = spark.read.parquet(os.path.join(sf01, "news_articles.parquet")).toPandas()
    firsts = (arts[arts.url.notna() & (arts.url != "")].sort_values("ingest_seq")
              .groupby("url").head(1))
    want = {r.ingest_seq: CentralSentences(50).summary(r.content) for r in firsts.itertuples() if r.content is not None}
    got = {r.ingest_seq: r.summary for r in scoring_jobs.summarize_articles(spark, sf01).collect()}
    assert got == want


def test_summaries_use_the_callers_model(spark):
    from presswork.operators import inference

    # A made-up model: upper-cases the text and reports the beam setting.
    def factory():
        return lambda texts, opts: [f"{t.upper()}|{opts['num_beams']}" for t in texts]
    df = spark.createDataFrame([("ab",), (None,), ("",)], "t string")
    got = [r.s for r in df.select(inference.summarize(F.col("t"), factory, {"num_beams": 2}).alias("s")).collect()]
    assert got == ["AB|2", "|2", "|2"]


def test_bootstrap_scores_texts_in_two_python_steps(spark):
    outputs = spark.createDataFrame([("m", 1, [4], [4])], "model_id string, pair_id bigint, prediction_ids array<int>, labels array<int>")
    vocab = spark.createDataFrame([(4, "a", False)], "token_id int, piece string, special boolean")
    plan = scoring.rouge_bootstrap(outputs, vocab)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("EvalPython") == 2
