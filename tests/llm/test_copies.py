"""Exact copies against grouping in plain Python."""

import hashlib
from collections import Counter, defaultdict

import pytest

from presswork.llm import copies

ROWS = ([(i, f"text {i % 40}") for i in range(200)] + [(1000 + i, "everywhere") for i in range(300)]
        + [(2000, None), (2001, ""), (2002, " "), (None, "text 1"), (None, None), (2003, "Text 1"), (2003, "text 1"),
           (2003, "text 1"), (None, "alone"), (None, "alone"), (7, "x" * 300_000), (8, "x" * 300_000)])


@pytest.mark.parametrize("share", [1e-3, 0.05, 0.9])
def test_same_as_plain_grouping(spark, share):
    docs = spark.createDataFrame([(i, t, 0) for i, t in ROWS], "doc_id bigint, text string, digest int").repartition(7)
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[t or ""].append(-1 if i is None else i)
    marked = copies.mark_copies(docs, share).collect()
    size = {hashlib.sha256(t.encode()).digest(): (max(ids), len(ids)) for t, ids in groups.items()}
    assert Counter(r.doc_id for r in marked) == Counter(i for i, _ in ROWS)
    assert all((-1 if r.keep_id is None else r.keep_id, r.group_size) == size[bytes(r.digest)] for r in marked)
    kept = [r for r in marked if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)

    left = copies.drop_copies(docs, share)
    assert left.columns == docs.columns
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in left.collect()) == Counter(
        (max(ids), t) for t, ids in groups.items())


def test_only_true_winners_are_frequent(spark):
    docs = spark.createDataFrame([(i, f"t{i}" if i % 3 else "hot") for i in range(3000)], "doc_id bigint, text string")
    marked = docs.selectExpr("unhex(sha2(text, 256)) AS digest", "struct(doc_id, doc_id AS row) AS own")
    (winner,) = copies.frequent_digests(marked, 0.01).collect()
    assert bytes(winner.digest) == hashlib.sha256(b"hot").digest() and winner.group_size == 1000 and winner.best.doc_id == 2997


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert copies.mark_copies(docs).count() == 0 and copies.drop_copies(docs).count() == 0
