"""Versions and filled gaps of stored articles against a plain reading of the same tables.
The small rows are made up for the tests."""

from __future__ import annotations

import os
import re
import unicodedata

import pytest

from presswork.functions.html import article_fields
from presswork.operators.revisions import article_revisions
from presswork.plans import captures, corpus

TEXTS = ["title", "description", "content"]
SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def plain(text):
    return SPACE.sub(" ", unicodedata.normalize("NFC", text or "")).strip(" ")


def versions(rows):
    """(url, version, first_seq, last_seq, copies, changed, new_paragraphs) by one loop over the rows."""
    out, last, seen = [], {}, {}
    for r in sorted((r for r in rows if r["url"]), key=lambda r: r["ingest_seq"]):
        url, texts = r["url"], [plain(r[c]) for c in TEXTS]
        paragraphs = {plain(p) for p in (r["content"] or "").split("\n")} - {""}
        fresh = len(paragraphs - seen.setdefault(url, set()))
        seen[url] |= paragraphs
        before = last.get(url)
        changed = [c for c, a, b in zip(TEXTS, texts, before[0]) if a != b] if before else []
        if before and not changed:
            before[1][3:5] = [r["ingest_seq"], before[1][4] + 1]
            continue
        version = [url, before[1][1] + 1 if before else 1, r["ingest_seq"], r["ingest_seq"], 1, changed, fresh]
        last[url] = (texts, version)
        out.append(version)
    return sorted(out)


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_versions_match_a_plain_loop(spark, name, request):
    folder = request.getfixturevalue(name)
    got = sorted(map(list, corpus.article_revisions(spark, folder).collect()))
    assert got == versions(table(spark, folder, "news_articles")) and any(v[1] > 1 for v in got)


def test_versions_of_odd_texts(spark):
    schema = "ingest_seq bigint, url string, title string, description string, content string"
    rows = [(1, "u", "Cà", None, "a\nb"), (2, "u", " Cà ", "", "a b"), (3, "u", "x", "d", "b\n \nc\nc"),
            (4, "v", None, None, None), (5, "u", "Cà", None, "a\nb"), (6, None, "x", "x", "x"), (7, "", "x", "x", "x")]
    got = sorted(map(list, article_revisions(spark.createDataFrame(rows, schema)).collect()))
    assert got == [["u", 1, 1, 2, 2, [], 2], ["u", 2, 3, 3, 1, TEXTS, 1], ["u", 3, 5, 5, 1, TEXTS, 0], ["v", 1, 4, 4, 1, [], 0]]
    assert article_revisions(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_gaps_are_filled_once_from_own_pages(spark, name, request, tmp_dir):
    from presswork.functions.text import publish_year

    folder = request.getfixturevalue(name)
    articles = table(spark, folder, "news_articles")
    pages = [(c.url, article_fields(c.html)) for c in sorted(table(spark, folder, "page_captures"), key=lambda c: c.capture_id)
             if c.html is not None and c.url == c.final_url]
    dates = {r.date for r in articles} | {p["date"] for _, p in pages}
    dated = {r.date for r in spark.createDataFrame([(d,) for d in dates], "date string").where(publish_year().isNotNull()).collect()}

    def missing(field, value):
        return value not in dated if field == "date" else not plain(value)

    best = {(url, f): v for url, page in pages for f, v in page.items() if not missing(f, v)}
    want = {}
    for r in articles:
        row, filled = r.asDict(), []
        for f in [*TEXTS, "date"]:
            if r.url and missing(f, row[f]) and (r.url, f) in best:
                row[f] = best[r.url, f]
                filled.append(f)
        want[r.ingest_seq] = (*[row[f] for f in [*TEXTS, "date"]], filled)
    result = captures.backfill_articles(spark, folder, tmp_dir).collect()
    assert {r.ingest_seq: (r.title, r.description, r.content, r.date, r.filled) for r in result} == want
    assert all(r.words == len([w for w in SPACE.split(r.content or "") if w]) for r in result)
    assert len(result) == len(articles) and any(r.filled for r in result)
    again = captures.backfill_articles(spark, folder, tmp_dir)
    assert again.count() == len(articles) and again.where("size(filled) > 0").count() == 0
