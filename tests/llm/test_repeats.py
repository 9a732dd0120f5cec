import hashlib
import random
import re

from presswork.llm import queries, repeats
from tests.llm.helpers import documents


def plain(rows):
    """Brute force over (doc_id, text): the removed places of every row, and its words."""
    parsed = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in parsed:
        for s in range(len(words) - 49):
            if i is not None:
                key = tuple(words[s:s + 50])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in parsed:
        gone = {p for s in range(len(words) - 49) if i is not None and first[tuple(words[s:s + 50])] < i for p in range(s, s + 50)}
        out.append((i, len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone)))
    return out


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_whole_table_matches_brute_force(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    want = [(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain(rows)]
    assert sum(w[2] > 0 for w in want) > 10
    assert order(tuple(r) for r in queries.repeated_passages(spark, sf01).collect()) == order(want)


def test_edited_copies_and_odd_rows(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    base = draw.choices(words, k=400)
    rows = [(1, None), (2, ""), (None, " ".join(base)), (9, " ".join(base)), (9, "x " + " ".join(base)), (3, "la " * 500), (4, "la " * 120),
            (5, " ".join(base[:50])), (6, "\t".join(base[:49])), (7, " ".join(base[10:60]) + " é"), (7, " ".join(base[10:60]) + " é")]
    for i in range(20, 50):
        text, cut = list(base), draw.randrange(300)
        for _ in range(draw.randrange(6)):
            text[draw.randrange(400)] = "changed"
        rows.append((i, " ".join(text[cut:] + draw.choices(words, k=30) + text[:cut])))
    got = repeats.drop_repeats(documents(spark, rows)).collect()
    assert order(tuple(r) for r in got) == order(plain(rows))
    assert repeats.drop_repeats(documents(spark, [])).collect() == []
