import numpy as np

from presswork.llm import quality, queries
from tests.llm.helpers import documents


def test_scores_agree_with_labels_never_seen(spark, sf01):
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [r for r in queries.quality_scores(spark, sf01).collect() if truth.get(r.doc_id) is not None]
    assert sum(r.good == bool(truth[r.doc_id]) for r in rows) > 0.93 * len(rows)


def test_votes_are_weighed_by_their_accuracy():
    draw = np.random.default_rng(2)
    good = draw.random(20_000) < 0.7
    right = draw.random((20_000, 4)) < np.array([0.95, 0.9, 0.85, 0.55])
    patterns, counts = np.unique(np.where(right == good[:, None], 2, 1), axis=0, return_counts=True)
    chances = quality.weigh_votes(patterns, counts.astype(float))
    of = {tuple(p): c for p, c in zip(patterns.tolist(), chances)}
    assert of[(2, 2, 1, 1)] > 0.9 and of[(1, 1, 2, 2)] < 0.1


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (None, "a", 1), (3, "### " * 50_000, 1), (3, "### " * 50_000, 1)]
    table = documents(spark, rows, "doc_id long, text string, quality int")
    assert len(quality.score_documents(table, quality.fit(table)).collect()) == 5
    empty = documents(spark, [])
    assert quality.score_documents(empty, quality.fit(empty)).collect() == []


def test_length_alone_earns_no_vote():
    text = "the same line again and again. "
    assert quality.votes(text * 1000)[2] == quality.votes(text * 100)[2] == 1
    mixed = " ".join(f"word{i % 700}" for i in range(9000))
    assert quality.votes(mixed)[2] == 2
