"""The live crawl against a plain loop over the same fetches, cut into batches at different places."""

from __future__ import annotations

import os

import pytest

from presswork.functions.html import article_fields
from presswork.plans import frontier
from presswork.session import Tables
from presswork.sources import queues
from presswork.sources.taxonomy import scan_valid_sections
from presswork.streaming.crawl import live_crawl


@pytest.mark.parametrize("name,cuts", [("sf001", [7]), ("odd", [60])])
def test_live_crawl_matches_a_plain_loop(spark, name, cuts, request, tmp_dir):
    folder = request.getfixturevalue(name)
    t = Tables(spark, folder)
    fetches = t.page_fetches.orderBy("fetch_id").collect()
    stored = {(r.category, r.url) for r in t.news_articles.select("category", "url").collect()}
    want = {}
    for r in t.url_queue.orderBy("entry_id").collect():
        want.setdefault((r.category, r.url), r.sub)
    for r in sorted(frontier.collect_urls(spark, folder).collect(), key=lambda r: (r.fetch_id, r.pos)):
        want.setdefault((r.category, r.url), r.sub)
    pages = {}
    for f in fetches:
        if f.kind == "article" and f.status == 200 and f.html is not None:
            pages.setdefault(f.url, (f.fetch_id, article_fields(f.html)["title"]))
    want = sorted((c, u, str(sub), *pages.get(u, (0, ""))) for (c, u), sub in want.items() if u is not None and (c, u) not in stored)

    edges = [0, *[fetches[min(cut, len(fetches) - 1)].fetch_id for cut in cuts], fetches[-1].fetch_id + 1]
    for low, high in zip(edges[:-1], edges[1:]):
        t.page_fetches.where(f"fetch_id >= {low} AND fetch_id < {high}").write.mode("append").parquet(f"{tmp_dir}/in")
        got = live_crawl(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", t.url_queue, t.news_articles,
                         scan_valid_sections(t.section_checks))
    rows = got.collect()
    assert sorted((r.category, r.url, str(r.sub), r.fetch_id or 0, r.title or "") for r in rows) == [
        (c, u, s, i, title or "") for c, u, s, i, title in want]
    left = queues.current(spark, f"{tmp_dir}/out/queue", t.url_queue).where("url IS NOT NULL")
    assert {(r.category, r.url) for r in left.collect()} == {(r.category, r.url) for r in rows if r.fetch_id is None}
    assert any(r.fetch_id for r in rows)
