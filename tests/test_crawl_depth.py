"""Link depth of every fetched page against a plain-Python breadth-first
search over the same pages."""

from __future__ import annotations

import os
from collections import deque
from urllib.parse import urljoin

from presswork.functions.html import page_links
from presswork.operators import graph


def bfs_depths(fetches) -> dict[str, int]:
    ok = fetches[(fetches.status == 200) & fetches.html.notna()]
    latest = ok.sort_values(["fetched_at", "fetch_id"]).groupby("url").tail(1)
    page = {r.url: (r.kind, r.html) for r in latest.itertuples()}
    out = {u: [] for u in page}
    for u, (_, doc) in page.items():
        for href in page_links(doc) or []:
            if href == "" or href.startswith("#"):
                continue
            try:
                dst = urljoin(u, href)
            except ValueError:
                continue
            if dst in page and dst != u:
                out[u].append(dst)
    depth = {u: 0 for u, (kind, _) in page.items() if kind == "listing"}
    todo = deque(depth)
    while todo:
        u = todo.popleft()
        for v in out[u]:
            if v not in depth:
                depth[v] = depth[u] + 1
                todo.append(v)
    return depth


def test_depths_match_breadth_first_search(spark, sf01):
    fetches = spark.read.parquet(os.path.join(sf01, "page_fetches.parquet"))
    want = bfs_depths(fetches.toPandas())
    got = {r.url: r.depth for r in graph.crawl_depth(fetches).collect()}
    assert got == want


def test_chain_cycle_and_unreachable_pages(spark):
    # Made-up pages: L -> a -> b -> c -> a (cycle), d unreachable, e only via a failed fetch.
    import datetime
    t = datetime.datetime(2024, 1, 1)
    h = "https://news.example.org/{}".format
    rows = [(1, h("l"), t, 200, "listing", '<a href="a">x</a><a href="#top">y</a><a href="">z</a>'),
            (2, h("a"), t, 200, "article", '<A HREF="/b">x</A>'),
            (3, h("b"), t, 200, "article", '<a href="c">x</a><!-- <a href="d">hidden</a> -->'),
            (4, h("c"), t, 200, "article", '<a href="a">x</a><a href="c">self</a>'),
            (5, h("d"), t, 200, "article", '<a href="a">x</a>'),
            (6, h("e"), t, 500, "article", "<html></html>"),
            (7, h("b"), t - datetime.timedelta(days=1), 200, "article", '<a href="e">old</a>')]
    fetches = spark.createDataFrame(
        rows, "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, kind string, html string")
    got = {r.url.rsplit("/", 1)[-1]: r.depth for r in graph.crawl_depth(fetches).collect()}
    assert got == {"l": 0, "a": 1, "b": 2, "c": 3}
    assert bfs_depths(fetches.toPandas()) == {h(k): v for k, v in got.items()}
