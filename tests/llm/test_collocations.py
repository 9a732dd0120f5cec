"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from presswork.llm import collocations


def plain(rows, top, least, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p for p, n in f.items() if n >= least and len(p) > 1}
        inside = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and f[p] >= f[p[i:j]]}
        rows = []
        for p in frequent - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def texts():
    rnd = random.Random(3)
    words = ["the", "The", "of", "é", "é", "x-1", " ", "new", "york", "a", "b", "\x00c"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!", "\r\n"]
    rows = [("".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randint(0, 60))), rnd.choice(["en", "fr", None, "und"]))
            for _ in range(400)]
    rows += [("new york city hall opens, New York City Hall opens.", "en")] * 30 + [(None, "en"), ("", None), (" .,", "de")]
    return rows + [("a b " * 30_000, "fr")]


@pytest.mark.parametrize("max_phrases", [2_000_000, 60, 5])
def test_same_as_plain_counting(spark, max_phrases):
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, rank int").repartition(5)
    found = collocations.collocations(docs, top=70, least=12, max_phrases=max_phrases)
    assert sorted(map(tuple, found.collect())) == plain(rows, 70, 12)


def test_a_phrase_is_counted_under_one_number():
    class Shared:
        builder = collocations.TrieBuilder(["en"], ["a", "b"])
        slots = builder.add(np.array([1, 1]), np.array([1, 2])).tolist()
        value = builder.build()

    batch = pa.record_batch({"text": ["a b a b. a", "c a", "", "a b"], "lang": ["en", "en", "en", "fr"]})
    found = pa.Table.from_batches(collocations._phrase_counts(Shared, 2)([batch]))
    a, b = Shared.slots
    assert found.column_names == ["states", "n"]
    counts = {divmod(x, len(Shared.value.base)): n for x, n in zip(*(c.to_pylist() for c in found.columns))}
    assert counts == {(a, b): 2, (b, a): 1}


def test_products_beyond_64_bits(spark):
    big = 3 * 10**12
    phrases = spark.createDataFrame([("en", "a b", 2, big - 1), ("en", "a", 1, big), ("en", "b", 1, big + 7)],
                                    "lang string, phrase string, size int, n bigint")
    totals = spark.createDataFrame([("en", 10**15)], "lang string, total bigint")
    assert collocations.score_phrases(phrases, totals).first().score == 1000 * (big - 1) * 10**15 // (big * (big + 7))


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
