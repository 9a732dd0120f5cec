"""Lenient reads and quarantines that keep every line. The broken lines are made up for the tests."""

import glob
import logging

import pytest

from presswork.plans import exports, training
from presswork.sources import commits

LINES = [(1, "a", '{"url":"u1","words":3}'), (2, "a", "{bad"), (3, "b", "  "), (4, "b", '{"title":"no url"}'), (5, "b", "[1]")]


@pytest.fixture
def tables(spark, tmp_dir):
    spark.createDataFrame(LINES, "line_id bigint, shard string, line string").write.parquet(f"{tmp_dir}/article_lines.parquet")
    pairs = [(1, '{"article":"x","summary":"y"}'), (2, '{"article":"x"}')]
    spark.createDataFrame(pairs, "line_id bigint, line string").write.parquet(f"{tmp_dir}/pair_lines.parquet")
    return tmp_dir


def test_rejects_are_stored_and_reported(spark, tables, caplog):
    with caplog.at_level(logging.WARNING):
        rows = training.scan_jsonl_lenient(spark, tables, f"{tables}/out").collect()
    assert [(r.line_id, r.url, r.words) for r in sorted(rows)] == [(1, "u1", 3), (4, None, None)]
    assert "2 lines read, 2 rejected, 1 blank" in caplog.text
    (folder,) = glob.glob(f"{tables}/out/*")
    assert sorted((r.line_id, r.line) for r in spark.read.parquet(f"{folder}/_bad=true").collect()) == [(2, "{bad"), (5, "[1]")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        training.scan_jsonl_lenient(spark, f"{tables}/absent")


def test_good_lines_are_passed_on(spark, tables):
    bad = training.quarantine_bad_lines(spark, tables, f"{tables}/q").collect()
    assert sorted(map(tuple, bad)) == [("article_lines", 2, "malformed"), ("article_lines", 3, "blank"), ("article_lines", 4, "incomplete"),
                                       ("article_lines", 5, "malformed"), ("pair_lines", 2, "incomplete")]
    good = spark.read.parquet(*glob.glob(f"{tables}/q/*/passed=true")).collect()
    assert sorted((r.source, r.line) for r in good) == [("article_lines", LINES[0][2]), ("pair_lines", '{"article":"x","summary":"y"}')]


def test_training_sets_can_be_made_again(spark, sf001, tmp_dir):
    for job in (training.prepare_training_set, exports.corpus_to_training_set):
        out = f"{tmp_dir}/{job.__name__}"
        assert job(spark, sf001, out).count() == job(spark, sf001, out).count() > 0
        assert len(commits.folders(spark, out)) == 1
