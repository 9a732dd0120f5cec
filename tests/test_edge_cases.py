"""Edge cases on small hand-built rows. All rows are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from presswork.functions import rouge, text, urls
from presswork.functions.html import article_fields, page_links
from presswork.operators import attempts, corpus, dedup, frontier, ranks, scoring, split
from presswork.sources import jsonl, sinks
from presswork.sources.taxonomy import taxonomy_ranks

ART = ("ingest_seq bigint, category string, sub_category string, url string, title string, "
       "description string, content string, date string, words int")


def art(seq, cat="c", sub="s", url="u", content="x", date="2021-01-01", desc="d"):
    return (seq, cat, sub, url, "t", desc, content, date, None)


def tax(spark, obj):
    return taxonomy_ranks(spark.createDataFrame([(json.dumps(obj),)], "body string"))


def test_taxonomy_ranks_keep_text_order_and_last_index(spark):
    rows = tax(spark, {"z": ["b", "a", "b"], "a": []}).collect()
    assert {tuple(r) for r in rows} == {("z", 0, "b", 2), ("z", 0, "a", 1), ("a", 1, None, None)}


def test_blank_urls_dropped_but_spaces_kept(spark):
    df = spark.createDataFrame([art(1, url=None), art(2, url=""), art(3, url=" ")], ART)
    assert [r.url for r in dedup.drop_blank_urls(df).collect()] == [" "]


def test_first_row_per_url_is_the_earliest(spark):
    df = spark.createDataFrame([art(5, cat="late", url="u"), art(2, cat="zzz", url="u")], ART)
    assert [r.ingest_seq for r in dedup.dedup_by_url(df).collect()] == [2]


@pytest.mark.parametrize("url,expected", [
    ("a-12.html", 12), ("a-12-live.html", 0), ("a-007.html?x=-9.html", 7), ("a-1.HTML", 0), (None, 0),
    ("a-99999999999999999999999.html", 0)])
def test_url_id(spark, url, expected):
    got = spark.createDataFrame([(url,)], "url string").select(urls.url_id("url")).first()[0]
    assert got == expected


@pytest.mark.parametrize("content,expected", [("", 0), (None, 0), ("hai từ", 2), (" a  b\tc\n", 3)])
def test_word_count(spark, content, expected):
    got = spark.createDataFrame([(content,)], "c string").select(text.word_count("c")).first()[0]
    assert got == expected


@pytest.mark.parametrize("date,year", [
    ("Thứ sáu, 22/6/2018, 15:13 (GMT+7)", 2018), ("2022-03-30T07:58:00+07:00", 2022), ("2024-01-24", 2024),
    ("", None), (None, None), ("đang cập nhật", None), ("2023-02-30 then 5/3/2021", 2021),
    ("30/2/2023 or 29/2/2024", 2024), ("111/12/20234", 2023), ("0000-01-01", None)])
def test_publish_year(spark, date, year):
    got = spark.createDataFrame([(date,)], "d string").select(text.publish_year("d")).first()[0]
    assert got == year


def test_year_and_word_filters(spark):
    years = spark.createDataFrame([("2019-05-05",), ("2020-01-01",), ("??",)], "d string")
    kept = years.where(text.is_recent(text.publish_year("d"))).collect()
    assert [r.d for r in kept] == ["2020-01-01"]
    counts = spark.createDataFrame([(199,), (200,), (1000,), (1001,)], "w int")
    assert [r.w for r in counts.where(text.in_word_range(F.col("w"))).collect()] == [200, 1000]


def test_links_follow_a_standard_parser():
    page = ('<A HREF="/a?x=1&amp;y=2">x</A><a name="n">y</a><a href="">z</a>'
            '<!-- <a href="/hidden">h</a> --><script>var s="<a href=\'/no\'>";</script>')
    assert page_links(page) == ["/a?x=1&y=2", ""]


def test_article_fields_fall_back_in_order():
    page = ("<html><head><title> T </title></head><body><article><p>first</p><p>second &amp; more</p>"
            "<p>third</p></article><time>1/2/2021</time></body></html>")
    got = article_fields(page)
    assert got == {"title": "T", "description": "first", "content": "second & more\nthird", "date": "1/2/2021"}
    assert article_fields("<h1>H</h1>") == {"title": "H", "description": None, "content": "", "date": None}


def test_new_urls_are_per_category(spark):
    found = spark.createDataFrame([("c1", "u"), ("c1", "u"), ("c1", "v")], "category string, url string")
    queue = spark.createDataFrame([(1, "c1", "s", "v"), (2, "c2", "s", "u")],
                                  "entry_id bigint, category string, sub string, url string")
    stored = spark.createDataFrame([], ART)
    assert sorted(r.url for r in frontier.new_urls(found, queue, stored).collect()) == ["u", "u"]


def test_drain_removes_every_copy_and_is_idempotent(spark, tmp_dir):
    queue = spark.createDataFrame([(1, "c", "s", "u"), (2, "c", "s", "u"), (3, "c", "s", None)],
                                  "entry_id bigint, category string, sub string, url string")
    processed = spark.createDataFrame([("c", "u")], "category string, url string")
    drained = frontier.drain_frontier(queue, processed)
    assert [r.entry_id for r in drained.collect()] == [3]
    drained.write.parquet(f"{tmp_dir}/q")
    again = frontier.drain_frontier(spark.read.parquet(f"{tmp_dir}/q"), processed)
    assert [r.entry_id for r in again.collect()] == [3]


def test_ranks_default_independently(spark):
    rk = tax(spark, {"world": ["news"], "health": ["news"]})
    df = spark.createDataFrame([(1, "health", "other"), (2, "sport", "news")],
                               "ingest_seq bigint, category string, sub_category string")
    got = {r.ingest_seq: (r.cat_rank, r.sub_rank) for r in ranks.attach_ranks(df, rk).collect()}
    assert got == {1: (1, 999), 2: (999, 999)}


def test_ids_sort_numerically_within_a_section(spark):
    rk = tax(spark, {"c": ["s"]})
    df = spark.createDataFrame([art(1, url="a-10.html"), art(2, url="b-9.html")], ART)
    got = [r.url_id for r in corpus.curate(df, rk).orderBy("position").collect()]
    assert got == [9, 10]


def test_earliest_taxonomy_category_wins_the_merge(spark):
    rk = tax(spark, {"first": ["s"], "second": ["s"]})
    df = spark.createDataFrame([art(1, cat="second", url="u"), art(2, cat="first", url="u"),
                                art(3, cat="unlisted", url="v")], ART)
    got = [(r.category, r.ingest_seq) for r in corpus.finalize(df, rk).collect()]
    assert got == [("first", 2)]


def test_failure_cutoff_keeps_through_third_failure(spark):
    oks = [False, False, True, False, False, False, True]
    df = spark.createDataFrame([(i + 1, "c", "s", ok) for i, ok in enumerate(oks)],
                               "attempt_id bigint, category string, sub_category string, ok boolean")
    assert sorted(r.attempt_id for r in attempts.failure_cutoff(df).collect()) == [1, 2, 3, 4, 5, 6]


def test_null_outcome_counts_as_failure_and_longest_run(spark):
    oks = [None, False, True, None, None, False, False, True]
    df = spark.createDataFrame([(i + 1, "c", "s", "article", ok) for i, ok in enumerate(oks)],
                               "attempt_id bigint, category string, sub_category string, kind string, ok boolean")
    row = attempts.fetch_outcomes(df).first()
    assert (row.attempts, row.ok, row.failed, row.unknown, row.longest_run) == (8, 2, 3, 3, 4)
    status = attempts.section_status(df.drop("kind")).first()
    assert (status.abandoned_at, status.kept) == (6, 6)


def test_split_sizes_and_stability(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "pair_id bigint")
    a = {r.pair_id: r.split for r in split.train_validation_split(df).collect()}
    b = {r.pair_id: r.split for r in split.train_validation_split(df.repartition(3)).collect()}
    assert a == b
    assert sorted(a.values()).count("validation") == 2
    assert split.split_counts(df).first().asDict() == {"usable": 11, "train": 9, "validation": 2}
    big = spark.createDataFrame([(i,) for i in range(30)], "pair_id bigint")
    assert split.split_counts(big).first().validation == 3


def test_pad_batches(spark):
    df = spark.createDataFrame([("m", 1, [0, 5, 1, 1], [5, -100, -100]), ("m", 2, [0, 5, 6, 7], [5, 6, 7])],
                               "model_id string, pair_id bigint, prediction_ids array<int>, labels array<int>")
    got = {r.pair_id: r for r in scoring.pad_batches(df).collect()}
    assert got[1].labels == [5, -100, -100] and got[2].labels == [5, 6, 7]
    assert got[1].input_ids == [0, 5, 1, 1] and got[1].attention_mask == [1, 1, 0, 0]
    assert got[1].batch == got[2].batch == 0


def test_generation_length(spark):
    df = spark.createDataFrame([("m", 1, [0, 7, 2, 1]), ("m", 2, [0, 2, 1, 1])],
                               "model_id string, pair_id bigint, prediction_ids array<int>")
    assert scoring.generation_length(df).first().gen_len == 2.5


def _scores(spark, pred, ref):
    texts = spark.createDataFrame([("m", 1, pred, ref)],
                                  "model_id string, pair_id bigint, prediction string, reference string")
    tok = scoring.tokenized(texts)
    n = scoring.rouge_n(tok).first()
    return n.rouge1, n.rouge2, scoring.rouge_l(tok).first().rougeL, scoring.rouge_lsum(tok).first().rougeLsum


def test_rouge_examples(spark):
    r1, r2, rl, _ = _scores(spark, "the cat sat on the mat", "the cat is on the mat")
    assert r1 == pytest.approx(5 / 6) and r2 == pytest.approx(3 / 5) and rl == pytest.approx(5 / 6)
    assert _scores(spark, "a a a", "a b")[0] == pytest.approx(0.4)
    _, _, rl, rlsum = _scores(spark, "c d\na b", "a b\nc d")
    assert rl == pytest.approx(0.5) and rlsum == pytest.approx(1.0)
    assert _scores(spark, "", "a b") == (0.0, 0.0, 0.0, 0.0)


def test_decode_drops_special_and_unknown_ids(spark):
    vocab = spark.createDataFrame([(0, "<s>", True), (1, "<pad>", True), (2, "</s>", True),
                                   (4, "▁Trời", False), (5, "▁mư", False), (6, "a", False)],
                                  "token_id int, piece string, special boolean")
    out = spark.createDataFrame([("m", 1, [2, 0, 4, 5, 6, 99, 2, 1], [4, 2, -100])],
                                "model_id string, pair_id bigint, prediction_ids array<int>, labels array<int>")
    row = scoring.decode_outputs(out, vocab).first()
    assert (row.prediction, row.reference) == ("Trời mưa", "Trời")


def test_strict_and_lenient_scans(spark):
    lines = spark.createDataFrame([(1, "s", '{"url": "u", "title": "Việt"}'), (2, "s", "{bad"), (3, "s", "  ")],
                                  "line_id bigint, shard string, line string")
    good, rejects = jsonl.lenient(lines)
    assert [r.line_id for r in good.collect()] == [1]
    assert [r.line_id for r in rejects.collect()] == [2]
    assert [(r.shard, r.line_id, r.failed) for r in jsonl.strict(lines).collect()] == [("s", 2, True)]


def test_jsonl_store_round_trip_keeps_nulls_and_text(spark, tmp_dir):
    df = spark.createDataFrame([(2, "c", None, "u2", "Việt", None, "x", None, 3), art(1)], ART)
    store = f"{tmp_dir}/store"
    sinks.write_jsonl(df, store, ["ingest_seq"])
    sinks.write_jsonl(df, store, ["ingest_seq"])
    back = sinks.read_jsonl_store(spark, store, ART).orderBy(sinks.ORDER_COL).collect()
    assert [r.ingest_seq for r in back] == [1, 2]
    assert back[1].title == "Việt" and back[1].sub_category is None
    raw = spark.read.text(f"{store}/snapshot-*").collect()
    assert any('"sub_category":null' in r.value and "Việt" in r.value for r in raw)


def test_json_arrays_are_valid_documents(spark, tmp_dir):
    import glob
    df = spark.createDataFrame([art(i) for i in range(1, 8)], ART)
    folder = sinks.write_json_arrays(df, tmp_dir, ["ingest_seq"], max_rows=3)
    files = sorted(glob.glob(f"{folder}/shard=*/*.txt"))
    docs = [json.loads(open(f, encoding="utf-8").read()) for f in files]
    assert [len(d) for d in sorted(docs, key=lambda d: d[0]["ingest_seq"])] == [3, 3, 1]
    assert [o["ingest_seq"] for d in sorted(docs, key=lambda d: d[0]["ingest_seq"]) for o in d] == list(range(1, 8))


@pytest.mark.parametrize("body", ['{"a": ["x"', "[1, 2]", None])
def test_unreadable_taxonomy_fails(spark, body):
    df = spark.createDataFrame([(body,)], "body string")
    with pytest.raises(Exception, match="not a JSON object"):
        taxonomy_ranks(df).collect()


def test_empty_taxonomy_ranks_nothing(spark):
    assert tax(spark, {}).count() == 0
    arts = spark.createDataFrame([art(2, url="x-5.html"), art(1, url="x-9.html")], ART)
    out = corpus.curate(arts, tax(spark, {})).orderBy("position").collect()
    assert [(r.cat_rank, r.url_id) for r in out] == [(999, 5), (999, 9)]


def test_unicode_tokens_keep_accented_words_whole(spark):
    # Made-up Vietnamese text, with one word in decomposed (NFD) form.
    import unicodedata
    text = "Việt Nam " + unicodedata.normalize("NFD", "đẹp") + " 2024"
    df = spark.createDataFrame([(text,)], "t string")
    plain, uni = df.select(rouge.raw_tokens("t"), rouge.raw_tokens("t", unicode=True)).first()
    assert plain == ["vi", "t", "nam", "e", "p", "2024"]
    assert uni == ["việt", "nam", unicodedata.normalize("NFD", "đẹp"), "2024"]
    texts = spark.createDataFrame([("m", 1, "Việt Nam", "việt nam")],
                                  "model_id string, pair_id bigint, prediction string, reference string")
    row = scoring.rouge_n(scoring.tokenized(texts, unicode=True)).first()
    assert (row.rouge1, row.rouge2) == (1.0, 1.0)
