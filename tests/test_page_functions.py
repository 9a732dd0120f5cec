"""Columns that are read from pages: the same values as page by page, a few megabytes at a time."""

import pyarrow as pa

from presswork.functions import html

PAGE = "<body data-template='a'><h1>T</h1><article><p>d<p>c</article>" + "<a href='/x'>x</a>" * 3


def test_columns_match_single_pages(spark):
    rows = [(i, page, base) for i, (page, base) in enumerate(
        [(PAGE, "https://a.example/b"), ("", "https://a.example/"), (None, "https://a.example/"), (PAGE, None),
         ("<link rel=canonical href=c><a href='http://[x'>", "https://a.example/b/")])]
    pages = spark.createDataFrame(rows, "i int, html string, base string")
    found = pages.select("i", html.links_udf("html").alias("links"), html.targets_udf("html", "base").alias("targets"),
                         html.canonical_udf("html", "base").alias("canonical"), html.article_udf("html").alias("article"))
    got = {r.i: r.asDict(recursive=True) for r in found.collect()}
    for i, page, base in rows:
        assert got[i]["links"] == html.page_links(page)
        assert got[i]["targets"] == html.link_targets(page, base)
        assert got[i]["canonical"] == html.canonical_url(page, base)
        assert got[i]["article"] == (html.article_fields(page) or dict.fromkeys(("title", "description", "content", "date")))


def test_links_of_a_batch_are_handed_on_in_runs():
    pages, urls = pa.array([PAGE + "x" * 100_000] * 100), pa.array(["https://a.example/b"] * 100)
    parts = list(html.targets_udf.func(iter([(pages, urls)])))
    assert len(parts) == 3 and sum(map(len, parts)) == 100
