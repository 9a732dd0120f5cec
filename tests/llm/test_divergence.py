"""Source comparison against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from presswork.llm import divergence


def plain(rows, top, least_docs):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        sources = [s for x, s in counts if x == lang]

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(every[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > every[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_same_as_plain_counting(spark):
    rnd = random.Random(5)
    words = [a + b for a in ("Ab", "né", "zu", "𝒳", "b", "日本") for b in ("", "x", "Y", "ß", "q", "rs")]
    rows = [("".join(rnd.choice(words[:rnd.randint(1, 36)]) + rnd.choice([" ", "-", "1", "_", "\n", "@"]) for _ in range(rnd.randint(0, 40))),
             rnd.choice(["en", "fr", None]), rnd.choice(["a", "a", "a", "b", "c", "é", None])) for _ in range(500)]
    rows += [(None, "en", "mute"), ("12 34", "de", "a"), ("", "de", "b"), ("unique words", "es", "only"), ("ab " * 50_000, "en", "a"), ("", "", "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, source string, value int").repartition(6)
    assert sorted(map(tuple, divergence.compare_sources(docs, top=4, least_docs=9).collect())) == plain(rows, 4, 9)


def test_skyband_keeps_what_fewer_than_k_dominate():
    rnd = np.random.default_rng(1)
    for size in (0, 1, 700):
        g, n, place = rnd.integers(0, 30, size), rnd.integers(0, 30, size), rnd.permutation(size)
        beaten = np.array([((g >= g[i]) & (n <= n[i]) & (place < place[i])).sum() for i in range(size)])
        assert sorted(divergence.skyband(g, n, place, 5)) == np.flatnonzero(beaten < 5).tolist()


def test_shares_beyond_64_bits(spark):
    row = spark.range(1).select(divergence.share((divergence.F.lit(3 * 10**13)), divergence.F.lit(7 * 10**13)).alias("p")).first()
    assert row.p == 1 + 10**9 * (3 * 10**13 + 5) // (7 * 10**13)


def test_no_rows(spark):
    assert divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
