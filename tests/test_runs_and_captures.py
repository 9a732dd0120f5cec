"""Crawl runs, captured pages and file imports against a plain reading of the same tables.
Pages and rows in the smaller tests are made up."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from presswork.functions.html import article_fields, canonical_url, found_fields, link_targets
from presswork.plans import captures, frontier, imports, runs
from presswork.sources import queues
from presswork.streaming import batches


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def latest_pages(fetches):
    """URL -> HTML of its latest article page."""
    ok = [f for f in fetches if f.kind == "article" and f.status == 200 and f.html is not None]
    return {f.url: f.html for f in sorted(ok, key=lambda f: (f.fetched_at, f.fetch_id))}


def test_replayed_runs_match_a_plain_loop(spark, sf01, tmp_dir):
    from pyspark.sql import functions as F

    from presswork.functions import text

    fetches = table(spark, sf01, "page_fetches")
    years = {r.fetch_id: r.fetched_at.year for r in fetches}
    links = [(years[r.fetch_id], r.category, r.url) for r in frontier.collect_urls(spark, sf01).collect()]
    queue = [(r.category, r.url) for r in table(spark, sf01, "url_queue")]
    stored = {(r.category, r.url) for r in table(spark, sf01, "news_articles") if r.url is not None}
    records = [(i, u, (article_fields(h) or {}).get("date"), article_fields(h)["content"])
               for i, y in enumerate(sorted(set(years.values())))
               for u, h in latest_pages([f for f in fetches if f.fetched_at.year == y]).items()]
    rows = spark.createDataFrame(records, "run int, url string, date string, content string")
    good = {(r.run, r.url) for r in rows.where(text.is_recent(text.publish_year("date")) & text.in_word_range(
        text.word_count(F.col("content")))).select("run", "url").collect()}
    want = {}
    for i, year in enumerate(sorted(set(years.values()))):
        known = {p for p in queue if p[1] is not None} | stored
        added = [(c, u) for y, c, u in links if y == year and (c, u) not in known]
        queue += added
        saved = {p for p in queue if p not in stored and (i, p[1]) in good}
        stored |= saved
        queue = [p for p in queue if p not in stored]
        for name, pairs in (("known", known), ("added", added), ("saved", saved), ("remaining", queue)):
            for category, n in Counter(c for c, _ in pairs).items():
                want[year, category, name] = n
    got = runs.replay_crawl_runs(spark, sf01, tmp_dir).collect()
    found = {(r.run_year, r.category, n): r[n] for r in got for n in ("known", "added", "saved", "remaining") if r[n]}
    assert found == want and any(n == "saved" for *_, n in want)
    before = batches.read_batches(spark, f"{tmp_dir}/articles", runs.STORED).count()
    assert sorted(runs.replay_crawl_runs(spark, sf01, tmp_dir).collect()) == sorted(got)
    assert batches.read_batches(spark, f"{tmp_dir}/articles", runs.STORED).count() == before


def test_queue_is_published_after_its_articles(spark, sf01, tmp_dir, monkeypatch):
    queue = table(spark, sf01, "url_queue")
    pages = latest_pages(table(spark, sf01, "page_fetches"))
    stored = {(r.category, r.url) for r in table(spark, sf01, "news_articles")}
    want = sorted(r.entry_id for r in queue if r.url is None or ((r.category, r.url) not in stored and r.url not in pages))

    def failing(*args):
        raise OSError("no space")

    with monkeypatch.context() as m:
        m.setattr(runs.batches, "publish", failing)
        with pytest.raises(OSError):
            runs.frontier_snapshot_publish(spark, sf01, tmp_dir)
    first = spark.read.parquet(os.path.join(sf01, "url_queue.parquet"))
    assert queues.current(spark, f"{tmp_dir}/queue", first).count() == len(queue)
    for _ in range(2):
        assert sorted(r.entry_id for r in runs.frontier_snapshot_publish(spark, sf01, tmp_dir).collect()) == want
    articles = batches.read_batches(spark, f"{tmp_dir}/articles", runs.STORED)
    assert articles.count() == articles.select("category", "url").distinct().count() > 0


def test_discovered_links_are_queued_once(spark, sf01, tmp_dir):
    first = frontier.refresh_frontier(spark, sf01, out_dir=tmp_dir).count()
    assert first > 0 and frontier.refresh_frontier(spark, sf01, out_dir=tmp_dir).count() == 0
    queue = queues.current(spark, f"{tmp_dir}/queue", None)
    assert queue.count() == len(table(spark, sf01, "url_queue")) + first


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_moved_articles_match_plain_groups(spark, name, request):
    folder = request.getfixturevalue(name)
    page: dict[str, str] = {}

    def root(url):
        while page.setdefault(url, url) != url:
            url = page[url]
        return url

    for c in table(spark, folder, "page_captures"):
        base = c.final_url if c.final_url is not None else c.url
        for other in (c.final_url, canonical_url(c.html, base)):
            if c.url and other:
                page[root(c.url)] = root(other)
    groups: dict[str, list] = {}
    for a in table(spark, folder, "news_articles"):
        if a.url:
            groups.setdefault(root(a.url), []).append((a.ingest_seq, a.category, a.url))
    want = sorted((*min(rows), len({r[2] for r in rows}), len(rows)) for rows in groups.values())
    assert sorted(map(tuple, captures.merge_moved_articles(spark, folder).collect())) == want


def test_extraction_quality_counts_every_capture(spark, sf01):
    urls = {r.url for r in table(spark, sf01, "news_articles")}
    pages = [found_fields(c.html) for c in table(spark, sf01, "page_captures") if c.html is not None and c.url in urls]
    for r in captures.stored_article_extraction_quality(spark, sf01).collect():
        own = [p for p in pages if p["template"] == r.template]
        assert r.pages == len(own)
        for field in ("title", "description", "date"):
            assert r[f"{field}_found"] == pytest.approx(sum(p[field] for p in own) / len(own))


def test_page_details():
    page = ('<LINK Rel="Canonical" href="/a?x=1&amp;y=2"><!-- <link rel="canonical" href="/no"> -->'
            '<BODY Data-Template="Old"><h1> </h1><title>t</title><a href="#top">x</a><a href="../b">y</a>')
    assert canonical_url(page, "https://h.example/c/d") == "https://h.example/a?x=1&y=2"
    assert canonical_url('<link rel="canonical" href="">', "https://h.example/") is None
    assert found_fields(page) == {"template": "Old", "title": False, "description": False, "date": False}
    assert link_targets(page, "https://h.example/c/d/e") == [{"pos": 1, "url": "https://h.example/c/b", "host": "h.example"}]


def test_imported_files_join_the_master_once(spark, sf01, tmp_dir):
    from presswork.functions.urls import url_id

    tree = max(table(spark, sf01, "section_tree"), key=lambda r: (r.published_at, r.tree_id))
    taxonomy = json.loads(tree.body)
    ranks = {c: i for i, c in enumerate(taxonomy)}
    rows = [("store", r.ingest_seq, r.category, r.sub_category, r.url) for r in table(spark, sf01, "news_articles")]
    for line in table(spark, sf01, "article_lines"):
        try:
            record = json.loads(line.line)
        except ValueError:
            continue
        rows.append(("file", line.line_id, line.shard, record.get("sub_category"), record.get("url")))
    best = {}
    for row in sorted((r for r in rows if r[4] and r[2] in ranks), key=lambda r: (ranks[r[2]], r[0] == "file", r[1])):
        best.setdefault(row[4], row)
    ids = {r.url: r.url_id for r in spark.createDataFrame([(u,) for u in best], "url string").withColumn("url_id", url_id()).collect()}

    def place(row):
        subs = taxonomy[row[2]]
        sub = len(subs) - 1 - subs[::-1].index(row[3]) if row[3] in subs else 999
        return ranks[row[2]], sub, ids[row[4]], row[0] == "file", row[1]

    want = [(i, r[0], r[1], r[4]) for i, r in enumerate(sorted(best.values(), key=place), start=1)]
    for _ in range(2):
        got = imports.import_article_files(spark, sf01, tmp_dir).select("position", "source", "row_id", "url")
        assert sorted(map(tuple, got.collect())) == want
    assert any(source == "file" for _, source, *_ in want)
