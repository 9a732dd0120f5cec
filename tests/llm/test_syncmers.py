import hashlib

from presswork.llm import queries, syncmers
from tests.llm.helpers import documents


def check(rows, docs):
    """``docs``: distinct (doc_id, text), in the order in which they follow each other."""
    edited = {}
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        text, after = text or "", after or ""
        third = len(text) // 3
        edited[i] = (len(text), text[:len(text) - third] + after[:third])
    for r in rows:
        n, text = edited[r.doc_id]
        assert (r.n_chars, r.edited_sha256) == (n, hashlib.sha256(text.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_whole_table(spark, sf01):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").orderBy("doc_id", ascending=False).collect()]
    rows = queries.edit_fingerprints(spark, sf01).collect()
    assert len(rows) == len(docs)
    check(rows, docs)
    of = {}
    texts = dict(docs)
    for r in rows:
        assert of.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    mean = lambda name: sum(r[name] for r in rows) / len(rows)
    assert mean("near_edited") > 0.4 and mean("near_next") < 0.1


def test_odd_rows(spark):
    docs = [(9, "é😀 " * 10), (8, "one two three four five six seven"), (7, ""), (5, "short"), (3, "la " * 60_000), (None, None)]
    rows = syncmers.compare_edits(documents(spark, docs + docs[:1])).collect()
    assert len(rows) == len(docs) + 1
    check(rows, docs)
    alone = syncmers.compare_edits(documents(spark, [(1, "a b c d e f g h i")])).collect()
    assert [r.near_next for r in alone] == [1.0]
    assert syncmers.compare_edits(documents(spark, [])).collect() == []


def test_anchors_match_their_definition(spark):
    text = " ".join(f"w{i * 7919 % 101}" for i in range(120))
    table = syncmers.with_fingerprint(documents(spark, [(1, text)]), "text", "print")
    words = text.split()
    pairs = spark.createDataFrame(list(zip(range(119), words, words[1:])), "i int, a string, b string").selectExpr(
        "i", "xxhash64(xxhash64(a), xxhash64(b)) AS h").orderBy("i").collect()
    h = [r.h for r in pairs]
    places = {i for i in range(116) if min(h[i:i + 4]) in (h[i], h[i + 3])}
    got = set(table.first()["print"]["places"])
    assert got <= places and len(got) == min(len({tuple(words[i:i + 5]) for i in places}), syncmers.KEPT)


def test_repeated_phrases_take_no_places_from_other_anchors(spark):
    tail = " ".join(f"w{i}" for i in range(60))
    texts = [tail, "so it goes on and on " * 400 + tail]
    docs = documents(spark, list(enumerate(texts)))
    alone, after = (r["print"] for r in syncmers.with_fingerprint(docs, "text", "print").orderBy("doc_id").collect())
    assert len(after["hashes"]) < syncmers.KEPT and set(alone["hashes"]) < set(after["hashes"])


def test_places_in_very_long_texts(spark):
    tail, before = " ".join(f"w{i}" for i in range(60)), 1_100_000
    docs = documents(spark, [(0, tail), (1, "la " * before + tail)])
    alone, after = (dict(zip(r["print"]["hashes"], r["print"]["places"]))
                    for r in syncmers.with_fingerprint(docs, "text", "print").orderBy("doc_id").collect())
    assert len(alone) > 10 and {h: after[h] for h in alone} == {h: place + before for h, place in alone.items()}
