"""Per-pair ROUGE of every model output against a plain-Python computation of
the same definitions (decode, tokenize, stem, clipped n-grams, LCS and union
LCS) over the whole table."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

from presswork.functions.stemmer import stem
from presswork.operators import scoring


def _decode(ids, pieces):
    return "".join(pieces.get(int(i), "") for i in ids).replace("▁", " ").strip(" ")


def _tokens(text):
    return [stem(t) if len(t) > 3 else t for t in re.findall(r"[a-z0-9]+", text.lower())]


def _sentences(text):
    return [_tokens(line) for line in text.split("\n") if line != ""]


def _f1(o, lp, lr):
    if o == 0 or lp == 0 or lr == 0:
        return 0.0
    p, r = o / lp, o / lr
    return 2 * p * r / (p + r)


def _grams(toks, n):
    return Counter(tuple(toks[i:i + n]) for i in range(len(toks) - n + 1))


def _table(a, b):
    t = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            t[i][j] = t[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(t[i - 1][j], t[i][j - 1])
    return t


def _lcs_idx(r, c):
    t, i, j, out = _table(r, c), len(r), len(c), []
    while i > 0 and j > 0:
        if r[i - 1] == c[j - 1]:
            out.insert(0, i - 1)
            i, j = i - 1, j - 1
        elif t[i][j - 1] > t[i - 1][j]:
            j -= 1
        else:
            i -= 1
    return out


def _lsum_hits(ref, can):
    if not sum(map(len, ref)) or not sum(map(len, can)):
        return 0
    cr = Counter(t for s in ref for t in s)
    cc = Counter(t for s in can for t in s)
    hits = 0
    for r in ref:
        for idx in sorted(set(i for c in can for i in _lcs_idx(r, c))):
            tok = r[idx]
            if cc[tok] > 0 and cr[tok] > 0:
                hits, cc[tok], cr[tok] = hits + 1, cc[tok] - 1, cr[tok] - 1
    return hits


def expected_scores(outputs: pd.DataFrame, vocab: pd.DataFrame):
    pieces = {int(r.token_id): r.piece for r in vocab.itertuples() if not r.special}
    out = {}
    for row in outputs.itertuples():
        pred = _decode(row.prediction_ids, pieces)
        ref = _decode([1 if x == -100 else x for x in row.labels], pieces)
        p, r = _tokens(pred), _tokens(ref)
        o1 = sum((_grams(p, 1) & _grams(r, 1)).values())
        o2 = sum((_grams(p, 2) & _grams(r, 2)).values())
        ps, rs = _sentences(pred), _sentences(ref)
        out[(row.model_id, row.pair_id)] = (
            _f1(o1, len(p), len(r)), _f1(o2, max(len(p) - 1, 0), max(len(r) - 1, 0)),
            _f1(_table(p, r)[-1][-1], len(p), len(r)),
            _f1(_lsum_hits(rs, ps), sum(map(len, ps)), sum(map(len, rs))))
    return out


def test_pair_scores_match_plain_python(spark, sf01):
    outputs = spark.read.parquet(os.path.join(sf01, "model_outputs.parquet"))
    vocab = spark.read.parquet(os.path.join(sf01, "token_vocab.parquet"))
    want = expected_scores(outputs.toPandas(), vocab.toPandas())
    got = {(r.model_id, r.pair_id): (r.rouge1, r.rouge2, r.rougeL, r.rougeLsum)
           for r in scoring.pair_scores(outputs, vocab).collect()}
    assert got.keys() == want.keys()
    for key, scores in want.items():
        assert got[key] == pytest.approx(scores, abs=1e-9), key


def test_lead_baseline_report_matches_plain_python(spark, sf01):
    from presswork.plans import scoring as scoring_jobs

    arts = spark.read.parquet(os.path.join(sf01, "news_articles.parquet")).toPandas()
    firsts = arts[arts.url.notna() & (arts.url != "")].sort_values("ingest_seq").groupby("url").head(1)
    firsts = firsts[firsts.content.notna() & firsts.description.notna()]
    per_cat = {}
    for r in firsts.itertuples():
        p, ref = _tokens(" ".join(r.content.split()[:50])), _tokens(r.description)
        o1 = sum((_grams(p, 1) & _grams(ref, 1)).values())
        o2 = sum((_grams(p, 2) & _grams(ref, 2)).values())
        scores = (_f1(o1, len(p), len(ref)), _f1(o2, max(len(p) - 1, 0), max(len(ref) - 1, 0)),
                  _f1(_table(p, ref)[-1][-1], len(p), len(ref)))
        per_cat.setdefault(r.category, []).append(scores)
    want = {c: (len(v), *[round(100 * sum(s[i] for s in v) / len(v), 4) for i in range(3)])
            for c, v in per_cat.items()}
    got = {r.category: (r.articles, r.rouge1, r.rouge2, r.rougeL)
           for r in scoring_jobs.lead_baseline_report(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for c, w in want.items():
        assert got[c][0] == w[0] and got[c][1:] == pytest.approx(w[1:], abs=1e-3), c


def test_decoded_texts_match_plain_python(spark, sf01):
    outputs = spark.read.parquet(os.path.join(sf01, "model_outputs.parquet"))
    vocab = spark.read.parquet(os.path.join(sf01, "token_vocab.parquet"))
    pieces = {int(r.token_id): r.piece for r in vocab.toPandas().itertuples() if not r.special}
    want = {(r.model_id, r.pair_id): (_decode(r.prediction_ids, pieces),
                                      _decode([1 if x == -100 else x for x in r.labels], pieces))
            for r in outputs.toPandas().itertuples()}
    got = {(r.model_id, r.pair_id): (r.prediction, r.reference)
           for r in scoring.decode_outputs(outputs, vocab).collect()}
    assert got == want
