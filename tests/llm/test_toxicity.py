import random

import numpy as np

from presswork.llm import queries, toxicity
from tests.llm.helpers import documents

# Invented insults: the tests must not depend on real ones.
INSULTS = ["grubnik", "slorp", "vexhead"]


def invented(n, seed=3):
    draw, rows, labels = random.Random(seed), [], []
    words = ["".join(draw.choices("abcdefghij", k=4)) for _ in range(400)]
    for i in range(n):
        text = draw.choices(words, k=60)
        toxic = int(i % 5 == 0)
        for _ in range(toxic * draw.randrange(2, 6)):
            text.insert(draw.randrange(len(text)), draw.choice(INSULTS))
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    return rows, labels


def test_held_out_documents_are_graded(spark):
    rows, labels = invented(600)
    model = toxicity.fit(documents(spark, rows), documents(spark, labels[:400], "doc_id long, toxic int"))
    assert set(model.weights) >= set(INSULTS[i].encode() for i in range(3))
    grades = {r.doc_id: r for r in toxicity.grade_documents(documents(spark, rows), model).collect()}
    wrong = [i for i, toxic in labels[400:] if grades[i].toxic != bool(toxic)]
    assert len(wrong) <= 2
    kept = {r.doc_id for r in toxicity.drop_toxic(documents(spark, rows), model).collect()}
    assert kept == {i for i, r in grades.items() if not r.toxic}


def test_real_labels(spark, sf01):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = queries.toxicity_grades(spark, sf01).collect()
    known = [(r.toxic, labels[r.doc_id]) for r in rows if labels.get(r.doc_id) is not None]
    assert sum(a == b for a, b in known) > 0.9 * len(known)


def test_cumulative_fit_orders_its_grades():
    grades = np.array([0, 0, 0, 1, 1, 2, 2] * 20)
    rows = np.flatnonzero(grades > 0)
    rows, cols = np.concatenate((rows, np.flatnonzero(grades > 1))), np.r_[np.zeros(len(rows), int), np.ones(40, int)]
    weights, cuts = toxicity.fit_cumulative(rows, cols, grades, 2)
    assert (weights > 0).all() and cuts[0] < weights[0] < cuts[1] < weights.sum()


def test_odd_rows_and_missing_labels(spark):
    model = toxicity.SeverityModel({b"slorp": 5.0}, (2.0, 9.0))
    rows = [(None, "Slorp!", "x"), (1, None, "x"), (2, "", "x"), (3, "fine " * 50_000 + "SLORP", "x"), (3, "slorp", "x")]
    table = documents(spark, rows, "doc_id long, text string, toxic string")
    got = toxicity.grade_documents(table, model).collect()
    assert [(r.doc_id, r.toxic) for r in got] == [(None, True), (1, False), (2, False), (3, True), (3, True)]
    assert toxicity.drop_toxic(table, model).columns == table.columns
    empty = documents(spark, [], "doc_id long, toxic int")
    assert toxicity.fit(documents(spark, [(1, "slorp")]), empty).weights == {}
    assert toxicity.grade_documents(documents(spark, []), model).collect() == []
