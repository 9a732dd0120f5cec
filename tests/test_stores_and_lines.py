"""Stores that are replaced, extended and written again, and lines and pages of odd shapes."""

import pytest

from presswork.functions import html
from presswork.plans import exports, frontier, training
from presswork.sources import jsonl, sinks
from presswork.streaming import batches


def test_a_replaced_store_forgets_earlier_batches(spark, tmp_dir):
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    held = lambda: [r.id for r in sinks.read_jsonl_store(spark, tmp_dir, "id long").orderBy(sinks.ORDER_COL).collect()]
    sinks.append_jsonl(rows(1), tmp_dir, ["id"])
    sinks.write_jsonl(rows(5, 4), tmp_dir, ["id"])
    assert held() == [4, 5]
    sinks.append_jsonl(rows(2), tmp_dir, ["id"])
    assert held() == [4, 5, 2]


def test_arrays_are_replaced_or_appended(spark, tmp_dir):
    rows = spark.range(30)
    count = lambda: sinks.read_json_arrays(spark, tmp_dir, "id long").count()
    sinks.write_json_arrays(rows, tmp_dir, ["id"])
    sinks.write_json_arrays(rows.limit(7), tmp_dir, ["id"])
    assert count() == 7
    sinks.write_json_arrays(rows, tmp_dir, ["id"], append=True)
    assert count() == 37


def test_jobs_can_run_again_into_their_folder(spark, sf001, tmp_dir):
    for _ in range(2):
        exports.compact_categories(spark, sf001, f"{tmp_dir}/compact")
    first = frontier.ingest_articles(spark, sf001, f"{tmp_dir}/run").collect()
    second = frontier.ingest_articles(spark, sf001, f"{tmp_dir}/run").collect()
    stored = {(r.category, r.url) for r in first}
    assert first and not stored & {(r.category, r.url) for r in second}
    assert not {r.ingest_seq for r in first} & {r.ingest_seq for r in second}


LINES = {
    '{"url":"b","words":"12"}': ("b", 12), '{"url":"b","words":"many"}': ("b", None), '{"url":"d"} trailing': None,
    '{"url":"a"} {"url":"b"}': None, '{"url":"a"},{"url":"b"}': None, "{'url':'a'}": None, '{"url":"a"}],[{"url":"b"}': None,
    ' {"url":"\\u00e9"} ': ("é", None), "{}": (None, None), '[{"url":"a"}]': None, '{"url":"a"': None}


def test_each_line_is_one_object(spark):
    lines = spark.createDataFrame([(i, "s", x) for i, x in enumerate(LINES)], "line_id long, shard string, line string")
    good, bad = jsonl.lenient(lines)
    assert {r.line_id: (r.url, r.words) for r in good.collect()} == {i: v for i, v in enumerate(LINES.values()) if v}
    assert bad.count() == sum(v is None for v in LINES.values())


def test_strict_reading_fails_by_shard(spark, tmp_dir):
    lines = [(1, "a", "{}"), (2, "b", '{"url":"x"}'), (3, "a", " "), (4, "a", "{bad"), (5, None, '{"url":"y"}')]
    got = jsonl.strict(spark.createDataFrame(lines, "line_id long, shard string, line string")).collect()
    assert sorted((r.line_id, r.failed, r.url) for r in got) == [(2, False, "x"), (3, True, None), (5, False, "y")]
    assert training.scan_jsonl_strict(spark, tmp_dir).collect() == training.article_url_set(spark, tmp_dir).collect() == []


def test_odd_markup_is_survived():
    page = "<article><p>one<![foo]><p>two <b>bold<p>three</article><a href='x'>"
    assert html.page_links(page) == ["x"]
    assert html.article_fields(page)["content"] == "two bold\nthree"


def test_new_urls_follow_the_listing_page(spark, sf01):
    known = {(r.category, r.url) for t in ("url_queue", "news_articles") for r in spark.read.parquet(f"{sf01}/{t}.parquet").collect()}
    found = [(r.category, r.url) for r in frontier.collect_urls(spark, sf01).collect()]
    got = [tuple(r) for r in frontier.new_urls(spark, sf01).select("category", "url").collect()]
    assert sorted(got) == sorted(f for f in found if f not in known)


def test_a_batch_that_cannot_be_published_stops_the_stream(spark, tmp_dir, monkeypatch):
    class Refusing:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return (lambda *a: False) if name == "rename" else getattr(self.fs, name)

    real = batches._fs
    monkeypatch.setattr(batches, "_fs", lambda s, p: (Refusing(real(s, p)[0]), real(s, p)[1]))
    with pytest.raises(OSError):
        batches.publish(spark.range(3), tmp_dir, 0)
    monkeypatch.undo()
    assert batches.publish(spark.range(3), tmp_dir, 0)
