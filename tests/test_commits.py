"""Stores whose writes are ordered by a numbered log."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from presswork.sources import commits, keys, sinks


@pytest.mark.parametrize("local", [True, False])
def test_writers_at_once_each_get_a_number(spark, tmp_dir, monkeypatch, local):
    if not local:  # the way of shared file systems, tried on this one
        monkeypatch.setattr(commits, "is_local", lambda fs: False)
        assert commits.commit(spark, f"{tmp_dir}/batch-a") == 1
        assert not commits._create_once(spark, f"{tmp_dir}/{commits.LOG}/{1:012d}", "batch-b")
        assert commits.commit(spark, f"{tmp_dir}/batch-b") == 2
    else:
        with ThreadPoolExecutor(8) as pool:
            numbers = list(pool.map(lambda i: commits.commit(spark, f"{tmp_dir}/batch-{i}"), range(24)))
        assert sorted(numbers) == list(range(1, 25))
    assert len(commits.folders(spark, tmp_dir)) == (24 if local else 2)


def test_order_follows_the_log_and_not_a_clock(spark, tmp_dir, monkeypatch):
    rows = lambda i: spark.createDataFrame([(i,)], "id long")
    sinks.write_jsonl(rows(1), tmp_dir, ["id"])
    monkeypatch.setattr("time.time", lambda: 0.0)  # a machine whose clock is far behind
    sinks.append_jsonl(rows(3), tmp_dir, ["id"])
    sinks.append_jsonl(rows(2), tmp_dir, ["id"])
    rows(9).write.json(sinks.new_batch(tmp_dir))  # a write that was never finished
    assert [r.id for r in sinks.read_jsonl_store(spark, tmp_dir, "id long").orderBy(sinks.ORDER_COL).collect()] == [1, 3, 2]
    assert sorted(r.id for r in sinks.scan_jsonl_store(spark, tmp_dir, "id long").collect()) == [1, 2, 3]


def test_keys_are_read_without_the_texts(spark, tmp_dir):
    schema = "id long, text string"
    rows = lambda *ids: spark.createDataFrame([(i, "text") for i in ids], schema)
    ids = lambda: sorted(r.id for r in keys.stored_keys(spark, tmp_dir, schema, ["id"]).collect())
    assert ids() == []
    sinks.write_jsonl(rows(1, 2), tmp_dir, ["id"])
    assert ids() == [1, 2]
    sinks.append_jsonl(rows(3), tmp_dir, ["id"])
    assert ids() == [1, 2, 3]
    plan = keys.stored_keys(spark, tmp_dir, schema, ["id"])
    assert all("/keys/" in f for f in plan.inputFiles())
    sinks.write_jsonl(rows(7), tmp_dir, ["id"])
    assert ids() == [7]
