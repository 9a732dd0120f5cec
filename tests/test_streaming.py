"""Streaming jobs on small staged files: results match the batch answer, do not
depend on batch boundaries, and a restart or a replayed batch adds nothing.
All rows are made up for the tests."""

from __future__ import annotations

import os

from presswork.streaming import batches, jobs

ART = ("ingest_seq bigint, category string, sub_category string, url string, title string, "
       "description string, content string, date string, words int")


def _stage(spark, rows, schema, folder, chunks):
    df = spark.createDataFrame(rows, schema)
    n = len(rows)
    for i in range(chunks):
        lo, hi = i * n // chunks, (i + 1) * n // chunks
        spark.createDataFrame(rows[lo:hi], schema).coalesce(1).write.mode("append").parquet(folder)
    return df


def _articles():
    urls = ["u1", "u2", "u1", None, "", "u3", "u2", "u1", " "]
    cats = ["a", "a", "b", "a", "a", "a", "a", "a", "b"]
    return [(i + 1, c, "s", u, "t", "d", "x", "2021-01-01", 1) for i, (c, u) in enumerate(zip(cats, urls))]


def test_ingest_keeps_first_per_category_url_whatever_the_batches(spark, tmp_dir):
    rows = _articles()
    want = {1, 2, 3, 6, 9}
    for chunks in (1, 3):
        run = f"{tmp_dir}/c{chunks}"
        _stage(spark, rows, ART, f"{run}/src", chunks)
        got = jobs.incremental_ingest(spark, f"{run}/src", f"{run}/store", f"{run}/ckpt")
        assert sorted(r.ingest_seq for r in got.collect()) == sorted(want)
        again = jobs.incremental_ingest(spark, f"{run}/src", f"{run}/store", f"{run}/ckpt")
        assert again.count() == len(want)


def test_restart_after_a_lost_batch_repeats_it(spark, tmp_dir):
    """The checkpoint's last commit is taken back, as if the run had died right after publishing."""
    import glob

    rows = _articles()
    _stage(spark, rows[:5], ART, f"{tmp_dir}/src", 2)
    args = (spark, f"{tmp_dir}/src", f"{tmp_dir}/store", f"{tmp_dir}/ckpt")
    assert sorted(r.ingest_seq for r in jobs.incremental_ingest(*args).collect()) == [1, 2, 3]
    last = max(p for p in glob.glob(f"{tmp_dir}/ckpt/commits/*") if p.rsplit("/", 1)[1].isdigit())
    for path in (last, last.replace("commits/", "commits/.") + ".crc"):
        if os.path.exists(path):
            os.remove(path)
    spark.createDataFrame(rows[5:], ART).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/src")
    assert sorted(r.ingest_seq for r in jobs.incremental_ingest(*args).collect()) == [1, 2, 3, 6, 9]


def test_replayed_batch_publishes_nothing(spark, tmp_dir):
    df = spark.createDataFrame(_articles(), ART)
    store = f"{tmp_dir}/store"
    assert batches.publish(df, store, 0)
    assert not batches.publish(df, store, 0)
    assert batches.read_batches(spark, store, ART).count() == df.count()


def test_abandonment_is_placed_by_attempt_id(spark, tmp_dir):
    schema = ("attempt_id bigint, category string, sub_category string, kind string, url string, "
              "attempted_at timestamp_ntz, ok boolean, error string")
    oks = [False, False, True, False, False, False, True]
    rows = [(i + 1, "c", "s", "article", "u", None, ok, None) for i, ok in enumerate(oks)]
    rows = rows[::-1]
    _stage(spark, rows, schema, f"{tmp_dir}/src", 3)
    got = jobs.section_abandonment(spark, f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt").collect()
    assert [(r.attempts, r.abandoned_at, r.kept) for r in got] == [(7, 6, 6)]


def test_discovery_keeps_earliest_fetch_sub(spark, tmp_dir):
    schema = "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, kind string, html string"
    page = '<a href="/x-1.html">x</a><a href="https://other.example.net/y">y</a><a href="/z-2.html">z</a>'
    rows = [(2, "https://news.example.org/cat/sec-b", None, 200, "listing", page),
            (1, "https://news.example.org/cat/sec-a-p2", None, 200, "listing", page)]
    _stage(spark, rows, schema, f"{tmp_dir}/src", 2)
    queue = spark.createDataFrame([(1, "cat", "sec-a", "https://news.example.org/z-2.html")],
                                  "entry_id bigint, category string, sub string, url string")
    stored = spark.createDataFrame([], ART)
    sections = spark.createDataFrame([("cat", "sec-a"), ("cat", "sec-b")], "category string, sub_category string")
    got = jobs.frontier_discovery(spark, f"{tmp_dir}/src", f"{tmp_dir}/found", f"{tmp_dir}/ckpt",
                                  queue, stored, sections).collect()
    assert [(r.url, r.sub) for r in got] == [("https://news.example.org/x-1.html", "sec-a")]


def test_abandoned_section_gains_attempts_until_a_late_row_moves_the_cut(spark, tmp_dir):
    schema = ("attempt_id bigint, category string, sub_category string, kind string, url string, "
              "attempted_at timestamp_ntz, ok boolean, error string")

    def row(i, ok, sub="s"):
        return (i, "c", sub, "article", "u", None, ok, None)
    # Batch 1 abandons "s" at 12; batch 2 only adds later attempts (and a new
    # section "t"); batch 3 brings failures from before 12 that move the cut.
    chunks = [[row(10, False), row(11, False), row(12, False)],
              [row(13, True), row(14, None), row(20, False, "t")],
              [row(5, False), row(6, False), row(7, False), row(15, False, "t")]]
    src = f"{tmp_dir}/src"
    for chunk in chunks:
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(src)
    got = {r.sub_category: (r.attempts, r.abandoned_at, r.kept)
           for r in jobs.section_abandonment(spark, src, f"{tmp_dir}/out", f"{tmp_dir}/ckpt").collect()}
    assert got == {"s": (8, 7, 3), "t": (2, None, 2)}
    status = batches.read_batches(spark, f"{tmp_dir}/out/status", jobs.STATUS_SCHEMA)
    second = {r.sub_category: (r.attempts, r.abandoned_at, r.kept) for r in status.where("batch = 1").collect()}
    assert second == {"s": (5, 12, 3), "t": (1, None, 1)}


def test_the_smallest_record_of_each_new_key_is_kept(spark):
    from presswork.streaming.first_records import first_records

    rows = [("a", 3, "late", False), ("a", 2, None, False), ("b", 1, "known", False), ("a", None, None, True)]
    batch = spark.createDataFrame(rows, "url string, seq long, title string, _new boolean")
    assert [tuple(r) for r in first_records(batch, ["url"], "seq").collect()] == [("a", 2, None)]
