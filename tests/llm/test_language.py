import numpy as np

from presswork.llm import language, queries
from tests.llm.helpers import documents


def test_gradients_match_differences():
    draw = np.random.default_rng(0)
    net = language.new_network(["a", "b", "c"])
    net.enter, net.carry, net.read = (p.astype(np.float64) for p in net.parameters())
    codes, truth = draw.integers(0, 256, (6, 5)).astype(np.uint8), draw.integers(0, 3, 5)
    _, up = language.gradients(net, codes, truth)
    for values, slopes in zip(net.parameters(), up):
        for at in map(tuple, np.argwhere(np.abs(slopes) > 1e-5)[:5]):
            losses = []
            for step in (1e-3, -2e-3):
                values[at] += step
                losses.append(language.gradients(net, codes, truth)[0])
            values[at] += 1e-3
            assert abs((losses[0] - losses[1]) / 2e-3 - slopes[at]) < 1e-4


def test_held_out_documents(spark, sf01):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = queries.languages(spark, sf01).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len(truth) and len(held) > 150
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.9 * len(held)


def test_odd_texts(spark):
    net = language.train([("x", "abcd " * 50), ("y", "wxyz " * 50)], steps=30)
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 ... 3", "y"), (None, "abcd", "x"), (4, "wxyz " * 40_000, "x"), (4, "é", "x")]
    got = language.identify(documents(spark, rows, "doc_id long, text string, score string"), net).collect()
    assert [r.lang_pred for r in got[:5]] == ["und", "und", "und", "x", "y"] and all(0 <= r.score <= 1 for r in got)
    empty = documents(spark, [], "doc_id long, text string, lang string")
    assert language.identify(documents(spark, [(1, "abc")]), language.fit(empty)).first().lang_pred == "und"


def test_signs_are_no_letters(spark):
    net = language.train([("x", "abcd " * 50), ("y", "wxyz " * 50)], steps=5)
    rows = [(1, "½ 10²"), (2, "½ ª"), (3, "日")]
    assert [r.lang_pred == "und" for r in language.identify(documents(spark, rows), net).collect()] == [True, False, False]


def test_learns_from_the_end_of_long_texts(spark):
    rows = [(i, "0 1 2 " * 400 + word * 900, lang) for i in range(20) for word, lang in (("abcd ", "x"), ("wxyz ", "y"))]
    net = language.fit(documents(spark, [(n, t, lang) for n, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string"))
    found = language.identify(documents(spark, [(1, "abcd abcd abcd"), (2, "wxyz wxyz wxyz")]), net).collect()
    assert [r.lang_pred for r in found] == ["x", "y"]
