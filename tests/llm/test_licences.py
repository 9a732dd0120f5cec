import re

from presswork.llm import licences, queries
from tests.llm.helpers import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    named = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in named]
    return (len(words), len(named), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in named})))


def check(rows, texts):
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_whole_table_matches_plain_search(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = queries.licence_labels(spark, sf01).collect()
    check(rows, texts)
    assert {r.doc_id for r in rows if "cc-by-nc" in r.labels} == {i for i, t in texts.items() if "CC BY-NC 4.0" in t}


def test_changed_templates_are_chained(spark):
    bsd = next(t for label, t in licences.TEMPLATES if label == "bsd")
    texts = {0: f"Header. {bsd}: then more", 1: bsd.replace("binary", "compiled"), 2: bsd[:40], 3: None, 4: "",
             5: "MIT mit-license,MIT License the apache license general public license", 6: "the of and " * 40_000, 7: "é MIT License"}
    rows = licences.summarize(licences.scan(documents(spark, list(texts.items())))).collect()
    check(rows, texts)
    assert {r.doc_id for r in rows if "bsd" in r.labels} == {0, 1}
    assert licences.scan(documents(spark, [])).collect() == []


def test_spans_tell_where_notices_stand(spark):
    bsd = next(t for label, t in licences.TEMPLATES if label == "bsd")
    size = len(licences.words_of(bsd))
    text = f"Two words {bsd} " + "and then other things " * 5 + bsd.replace("binary", "compiled")
    row = licences.scan(documents(spark, [(1, text)])).first()
    whole, changed = ((s.start, s.end, s.share) for s in row.spans if s.label == "bsd")
    assert whole == (2, 2 + size, 1.0) and changed == (22 + size, 22 + 2 * size, (size - 1) / size)


def test_runs_are_the_longest_that_templates_hold():
    automaton = licences.Automaton([("a", "x y x y z"), ("b", "y z w x")], {"y z": "p", "z": "q"})
    held = [t.split() for t in ("x y x y z", "y z w x")]
    inside = lambda run: any(run == t[i:i + len(run)] for t in held for i in range(len(t)))
    for text in ("x y z w x y x", "z z y z w x y", "w x y x y z y x"):
        words = text.split()
        ends = [max(n for n in range(i + 1) if n == 0 or inside(words[i - n:i])) for i in range(len(words) + 1)]
        want = [(i, ends[i]) for i in range(len(ends)) if ends[i] >= 3 and (i == len(words) or ends[i + 1] <= ends[i])]
        named, runs = automaton.read([w.encode() for w in words])
        assert [(end, size) for end, size, _ in runs] == want
        assert sorted(named) == sorted([(i, "q") for i, w in enumerate(words) if w == "z"] + [
            (i, "p") for i in range(len(words)) if words[i:i + 2] == ["y", "z"]])
