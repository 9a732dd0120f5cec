"""One ingest run against a brute-force reading of the same small tables, and
the JSON array source. All rows and pages are made up for the tests."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from presswork.operators import ingest
from presswork.sources import sinks
from presswork.sources.json_array import read_json_array

QUEUE = "entry_id bigint, category string, sub string, url string, queued_at timestamp_ntz"
ARTICLES = ("ingest_seq bigint, category string, sub_category string, url string, title string, "
            "description string, content string, date string, words int")
FETCHES = "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, kind string, html string"


def page(words: int, date: str | None = "2021-05-01") -> str:
    meta = f'<meta itemprop="datePublished" content="{date}">' if date else ""
    body = " ".join(["chữ"] * words)
    return (f"<html><head><title>T</title>{meta}<meta name=\"description\" content=\"D\"></head>"
            f"<body><article><p>lead</p><p>{body}</p></article></body></html>")


def ts(day: int):
    import datetime
    return datetime.datetime(2024, 1, day)


def tables(spark):
    u = "https://news.example.org/c/a-{}.html".format
    queue = [
        (1, "c", "s", u(1), ts(1)),      # accepted
        (2, "c", "s", u(2), ts(1)),      # too short: rejected
        (3, "c", "s", u(3), ts(1)),      # no page: failed
        (4, "c", "s", u(1), ts(2)),      # repeat of entry 1: one article
        (5, "c", "s", u(5), ts(2)),      # already stored
        (6, "c", "s", u(6), ts(2)),      # only a failed fetch
        (7, "c", "s", u(7), ts(3)),      # accepted, the older of two fetches is too short
        (8, "c", "t", u(8), ts(3)),      # undated: rejected
        (9, "d", None, u(1), ts(3)),     # same URL, other category: accepted
        (10, "c", "s", None, ts(3)),     # no URL: stays queued
    ] + [(100 + i, "e", "hot", u(100 + i), ts(4)) for i in range(8)]  # quota of five
    articles = [(50, "c", "s", u(5), "t", "d", "x", "2021-01-01", 1),
                (51, "c", "s", "", "t", "d", "x", "2021-01-01", 1)]
    fetches = [
        (1, u(1), ts(5), 200, "article", page(300)),
        (2, u(2), ts(5), 200, "article", page(20)),
        (3, u(6), ts(5), 500, "article", "<html>error</html>"),
        (4, u(7), ts(5), 200, "article", page(20)),
        (5, u(7), ts(6), 200, "article", page(250)),
        (6, u(8), ts(5), 200, "article", page(300, None)),
        (7, u(5), ts(5), 200, "article", page(300)),
    ] + [(200 + i, u(100 + i), ts(5), 200, "article", page(400)) for i in range(8)]
    return (spark.createDataFrame(queue, QUEUE), spark.createDataFrame(articles, ARTICLES),
            spark.createDataFrame(fetches, FETCHES))


def test_ingest_run_matches_brute_force(spark):
    queue, articles, fetches = tables(spark)
    new, remaining = ingest.ingest(queue, articles, fetches)
    got = [(r.ingest_seq, r.entry_id, r.category, r.url.rsplit("/", 1)[-1], r.words)
           for r in new.orderBy("ingest_seq").collect()]
    want = [(52, 1, "c", "a-1.html", 300), (53, 7, "c", "a-7.html", 250), (54, 9, "d", "a-1.html", 300)]
    want += [(55 + i, 100 + i, "e", f"a-{100 + i}.html", 400) for i in range(5)]
    assert got == want
    left = sorted(r.entry_id for r in remaining.collect())
    assert left == [2, 3, 6, 8, 10, 105, 106, 107]


def test_attempt_outcomes(spark):
    queue, articles, fetches = tables(spark)
    out = {r.entry_id: r.outcome for r in ingest.crawl_attempts(queue, articles, fetches).collect()}
    assert out[1] == out[4] == out[7] == out[9] == "accepted"
    assert out[2] == out[8] == "rejected"
    assert out[3] == out[6] == "failed"
    assert 5 not in out and 10 not in out


def test_json_arrays_per_group_round_trip(spark, tmp_dir):
    rows = [(i, "a" if i % 3 else "b", f"u{i}", None if i == 4 else "s") for i in range(1, 11)]
    df = spark.createDataFrame(rows, "entry_id bigint, category string, url string, sub string")
    folder = sinks.write_json_arrays(df, tmp_dir, ["entry_id"], max_rows=2, within=["category"])
    for root, _, files in os.walk(folder):
        for name in files:
            if name.endswith(".txt"):
                doc = json.load(open(os.path.join(root, name), encoding="utf-8"))
                assert 1 <= len(doc) <= 2 and "category" not in doc[0]
    back = read_json_array(spark, folder, "entry_id bigint, url string, sub string")
    got = [(r.category, r.entry_id, r.url, r.sub) for r in back.orderBy("category", "shard", "pos").collect()]
    assert got == sorted([(c, e, u, s) for e, c, u, s in rows])


def test_json_array_missing_is_empty_and_bad_fails(spark, tmp_dir):
    assert read_json_array(spark, f"{tmp_dir}/absent", "url string").count() == 0
    bad = os.path.join(tmp_dir, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "q.json"), "w", encoding="utf-8") as f:
        f.write('[{"url": "x"}, {bad')
    with pytest.raises(Exception, match="not a JSON array"):
        read_json_array(spark, bad, "url string").collect()
    with open(os.path.join(bad, "q.json"), "w", encoding="utf-8") as f:
        f.write('[{"url": "x", "extra": 1}, {}]')
    assert [r.url for r in read_json_array(spark, bad, "url string").orderBy("pos").collect()] == ["x", None]


def _year(date):
    import datetime
    import re
    for m in re.finditer(r"(?=(\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}))", date or ""):
        c = m.group(1)
        y, mo, d = (c.split("-") if "-" in c else reversed(c.split("/")))
        try:
            datetime.date(int(y), int(mo), int(d))
            return int(y)
        except ValueError:
            continue
    return None


def test_ingest_run_on_whole_tables_matches_pandas(spark, sf01):
    from presswork.functions.html import article_fields

    names = ("url_queue", "news_articles", "page_fetches")
    t = {n: spark.read.parquet(os.path.join(sf01, f"{n}.parquet")) for n in names}
    q, a, f = (t[n].toPandas() for n in names)
    stored = set(zip(a.category[a.url.notna()], a.url[a.url.notna()]))
    fresh = pd.Series([(c, u) not in stored for c, u in zip(q.category, q.url)], index=q.index)
    pending = q[q.url.notna() & fresh]
    ok = f[(f.kind == "article") & (f.status == 200) & f.html.notna()]
    page = {r.url: r.html for r in ok.sort_values(["fetched_at", "fetch_id"]).groupby("url").tail(1).itertuples()}
    accepted = []
    for r in pending.sort_values("entry_id").itertuples():
        if r.url not in page:
            continue
        rec = article_fields(page[r.url])
        words = len((rec["content"] or "").split())
        year = _year(rec["date"])
        if year is not None and year >= 2020 and 200 <= words <= 1000:
            accepted.append((r.entry_id, r.category, r.sub, r.url, words))
    seen, per_section, kept = set(), {}, []
    for entry_id, cat, sub, url, words in accepted:
        if (cat, url) in seen:
            continue
        seen.add((cat, url))
        if per_section.get((cat, sub), 0) < 5:
            per_section[(cat, sub)] = per_section.get((cat, sub), 0) + 1
            kept.append((entry_id, url, words))
    top = int(a.ingest_seq.max())
    want = [(top + i + 1, e, u, w) for i, (e, u, w) in enumerate(kept)]
    new, _ = ingest.ingest(t["url_queue"], t["news_articles"], t["page_fetches"])
    got = [(r.ingest_seq, r.entry_id, r.url, r.words) for r in new.orderBy("ingest_seq").collect()]
    assert got == want and len(want) > 0


def test_ingest_run_writes_store_and_drained_queue(spark, sf01, tmp_dir):
    import glob

    from presswork.plans import frontier as frontier_jobs

    pure = frontier_jobs.ingest_articles(spark, sf01)
    written = frontier_jobs.ingest_articles(spark, sf01, tmp_dir)
    key = ["ingest_seq", "entry_id", "url", "words"]
    assert sorted(tuple(r) for r in written.select(*key).collect()) == sorted(
        tuple(r) for r in pure.select(*key).collect())
    store = sinks.read_jsonl_store(spark, f"{tmp_dir}/articles", frontier_jobs.NEW_ARTICLE_SCHEMA)
    assert [r.ingest_seq for r in store.orderBy(sinks.ORDER_COL).collect()] == sorted(
        r.ingest_seq for r in pure.collect())
    snaps = glob.glob(f"{tmp_dir}/queue/snapshot-*")
    assert len(snaps) == 1
    queue = spark.read.parquet(os.path.join(sf01, "url_queue.parquet"))
    before = spark.read.parquet(os.path.join(sf01, "news_articles.parquet"))
    stored = {(r.category, r.url) for r in pure.collect()} | {(r.category, r.url) for r in before.collect()}
    # Rows without a URL are never drained.
    want = sorted(r.entry_id for r in queue.collect() if r.url is None or (r.category, r.url) not in stored)
    assert sorted(r.entry_id for r in spark.read.parquet(snaps[0]).collect()) == want


def test_runs_restricted_to_categories_match_the_full_runs(spark, sf01, tmp_dir):
    from presswork.plans import exports
    from presswork.plans import frontier as frontier_jobs

    cats = sorted(r.category for r in spark.read.parquet(os.path.join(sf01, "url_queue.parquet"))
                  .select("category").distinct().collect())[:2]
    full = frontier_jobs.ingest_articles(spark, sf01).where(F.col("category").isin(cats))
    part = frontier_jobs.ingest_articles(spark, sf01, categories=cats)
    key = ["entry_id", "category", "url", "words"]
    assert sorted(tuple(r) for r in part.select(*key).collect()) == sorted(
        tuple(r) for r in full.select(*key).collect())
    top = spark.read.parquet(os.path.join(sf01, "news_articles.parquet")).agg(F.max("ingest_seq")).first()[0]
    assert all(r.ingest_seq > top for r in part.collect())
    ref_full = frontier_jobs.refresh_frontier(spark, sf01).where(F.col("category").isin(cats))
    ref_part = frontier_jobs.refresh_frontier(spark, sf01, categories=cats)
    cols = ["category", "sub", "url"]
    assert ([tuple(r) for r in ref_part.orderBy("entry_id").select(*cols).collect()]
            == [tuple(r) for r in ref_full.orderBy("entry_id").select(*cols).collect()])
    comp_full = exports.compact_categories(spark, sf01, f"{tmp_dir}/a").where(F.col("category").isin(cats))
    comp_part = exports.compact_categories(spark, sf01, f"{tmp_dir}/b", categories=cats)
    cols = ["category", "position", "ingest_seq"]
    assert sorted(tuple(r) for r in comp_part.select(*cols).collect()) == sorted(
        tuple(r) for r in comp_full.select(*cols).collect())
