"""Frontier refresh over the whole tables against a plain-Python reading of the
same pages: sections from URL paths, links resolved with the standard library,
known URLs per category and entry ids after the queue's maximum."""

from __future__ import annotations

import os
import re
from urllib.parse import urljoin, urlsplit

from presswork.functions.html import page_links
from presswork.plans import frontier


def _section(url):
    parts = urlsplit(url).path.split("/")
    if len(parts) < 3 or not parts[1] or not parts[2]:
        return None
    return parts[1], re.sub(r"-p\d+$", "", parts[2])


def expected_refresh(tables) -> list[tuple]:
    q, a, f, checks = tables
    valid = set(zip(checks["cat"], checks["sub"]))
    known = {(c, u) for c, u in zip(q.category, q.url) if u is not None}
    known |= {(c, u) for c, u in zip(a.category, a.url) if u is not None}
    pages = f[(f.kind == "listing") & (f.status == 200) & f.html.notna()].sort_values("fetch_id")
    found = []
    for page in pages.itertuples():
        section = _section(page.url)
        if section not in valid:
            continue
        for href in page_links(page.html) or []:
            if href == "" or href.startswith("#"):
                continue
            try:
                url = urljoin(page.url, href)
                host = urlsplit(url).hostname
            except ValueError:
                continue
            if host == "news.example.org" and (section[0], url) not in known:
                found.append((section[0], section[1], url))
    top = int(q.entry_id.max())
    return [(c, s, u, top + i + 1) for i, (c, s, u) in enumerate(found)]


def test_refresh_matches_plain_python(spark, sf01):
    names = ("url_queue", "news_articles", "page_fetches", "section_checks")
    tables = [spark.read.parquet(os.path.join(sf01, f"{n}.parquet")).toPandas() for n in names]
    want = expected_refresh(tables)
    got = [tuple(r) for r in frontier.refresh_frontier(spark, sf01)
           .select("category", "sub", "url", "entry_id").orderBy("entry_id").collect()]
    assert got == want and len(want) > 0
