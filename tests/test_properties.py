"""Properties of the flagship curation and of scoring: idempotence, independence
from partitioning, score bounds, and the shape of the physical plan."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from presswork.operators import corpus, scoring
from presswork.sources.taxonomy import scan_taxonomy

KEEP = ["position", "ingest_seq", "category", "url"]


def _tables(spark, root):
    arts = spark.read.parquet(os.path.join(root, "news_articles.parquet")).select(*corpus.ARTICLE_COLUMNS)
    ranks = scan_taxonomy(spark.read.parquet(os.path.join(root, "section_tree.parquet")))
    return arts, ranks


def _rows(df):
    return sorted(tuple(r) for r in df.select(*KEEP).collect())


def test_curation_is_idempotent(spark, sf01):
    arts, ranks = _tables(spark, sf01)
    once = corpus.curate(arts, ranks)
    twice = corpus.curate(once.select(*corpus.ARTICLE_COLUMNS), ranks)
    assert _rows(once) == _rows(twice)


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_curation_does_not_depend_on_partitioning(spark, sf01, parts):
    arts, ranks = _tables(spark, sf01)
    want = _rows(corpus.curate(arts, ranks))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        shuffled = arts.repartition(parts, F.xxhash64("ingest_seq"))
        got = _rows(corpus.curate(shuffled, ranks))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == want


def test_rouge_scores_lie_in_unit_interval(spark, sf01):
    o = spark.read.parquet(os.path.join(sf01, "model_outputs.parquet"))
    v = spark.read.parquet(os.path.join(sf01, "token_vocab.parquet"))
    cols = ["rouge1", "rouge2", "rougeL", "rougeLsum"]
    bounds = scoring.pair_scores(o, v).agg(*[F.min(c) for c in cols], *[F.max(c) for c in cols]).first()
    assert all(0.0 <= x <= 1.0 for x in bounds)


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _reaches_rows(plan) -> bool:
    """True when a scan is reachable from ``plan`` without passing an aggregate."""
    name = plan.nodeName()
    if "Aggregate" in name:
        return False
    if plan.children().size() == 0:
        return True
    children = plan.children()
    return any(_reaches_rows(children.apply(i)) for i in range(children.size()))


def test_flagship_plan_stays_in_the_jvm_and_never_windows_all_rows(spark, sf01):
    arts, ranks = _tables(spark, sf01)
    plan = corpus.curate(arts, ranks)._jdf.queryExecution().sparkPlan()
    names = [n.nodeName() for n in _nodes(plan)]
    assert not any("EvalPython" in n for n in names), names
    for node in _nodes(plan):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert not _reaches_rows(node.child()), "unpartitioned window over article rows"


def _brute_force_split(df, key="pair_id", seed=42):
    rows = df.select(key, F.xxhash64(F.lit(seed), F.col(key)).alias("h")).toPandas()
    n_val = -(-len(rows) // 10)
    first = rows.sort_values(["h", key]).head(n_val)[key]
    return {k: ("validation" if k in set(first) else "train") for k in rows[key]}


def test_split_matches_ranking_every_hash(spark, sf01):
    from presswork.operators import split
    pairs = spark.read.parquet(os.path.join(sf01, "summary_pairs.parquet"))
    got = {r.pair_id: r.split for r in split.train_validation_split(pairs).select("pair_id", "split").collect()}
    assert got == _brute_force_split(pairs)


@pytest.mark.parametrize("n", [0, 1, 9, 10, 11, 257])
def test_split_sizes_on_small_tables(spark, n):
    from presswork.operators import split
    # Made-up pairs; texts are irrelevant to membership, some are null.
    rows = [(i * 7919, None if i % 5 == 0 else f"a{i}", "s") for i in range(n)]
    df = spark.createDataFrame(rows, "pair_id bigint, article string, summary string")
    got = {r.pair_id: r.split for r in split.train_validation_split(df, bucket_bits=4).collect()}
    assert got == _brute_force_split(df)
    assert sum(v == "validation" for v in got.values()) == -(-n // 10)


@pytest.mark.parametrize("index", [0, 3, 7, 8, 20])
def test_row_at_top_k_and_numbered_paths_agree(spark, index):
    from presswork.operators.ordering import row_at
    # Made-up rows in scrambled order.
    df = spark.createDataFrame([(i * 37 % 8, f"r{i}") for i in range(8)], "k bigint, v string").repartition(3)
    want = sorted(r.k for r in df.collect())[index:index + 1]
    assert [r.k for r in row_at(df, ["k"], index).collect()] == want
    assert [r.k for r in row_at(df, ["k"], index, max_top=0).collect()] == want


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_section_joins_never_shuffle_the_rows(spark, sf01):
    from presswork.operators import attempts, frontier
    log = spark.read.parquet(os.path.join(sf01, "attempt_log.parquet"))
    queue = spark.read.parquet(os.path.join(sf01, "url_queue.parquet"))
    for df in (attempts.failure_cutoff(log), attempts.section_status(log), frontier.sort_frontier(queue)):
        plan = _plan_text(df)
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan, plan


def test_pair_scores_need_no_exchange(spark, sf01):
    o = spark.read.parquet(os.path.join(sf01, "model_outputs.parquet"))
    v = spark.read.parquet(os.path.join(sf01, "token_vocab.parquet"))
    plan = _plan_text(scoring.pair_scores(o, v))
    assert "Exchange" not in plan, plan


def test_scores_need_one_python_worker_to_decode_and_one_to_count(spark, sf01):
    o = spark.read.parquet(os.path.join(sf01, "model_outputs.parquet"))
    v = spark.read.parquet(os.path.join(sf01, "token_vocab.parquet"))
    assert _plan_text(scoring.pair_scores(o, v)).count("EvalPython") == 2


def test_stream_state_lookup_scans_the_store_against_broadcast_batch_keys(spark, sf01):
    from presswork.streaming import jobs
    store = spark.read.parquet(os.path.join(sf01, "news_articles.parquet")).select("category", "url")
    batch = store.limit(50)
    plan = _plan_text(jobs._stored_keys(store, batch))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and "SortMergeJoin" not in plan, plan


def test_prepared_training_set_round_trips(spark, sf01, tmp_dir):
    import json

    from presswork.plans import training
    from presswork.sources import commits
    lines = spark.read.parquet(os.path.join(sf01, "pair_lines.parquet")).toPandas()
    usable = set()
    for r in lines.itertuples():
        try:
            obj = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(obj, dict) and obj.get("article") is not None and obj.get("summary") is not None:
            usable.add(r.line_id)
    training.prepare_training_set(spark, sf01, tmp_dir)
    written = spark.read.parquet(f"{commits.folders(spark, tmp_dir)[-1]}/pairs").toPandas()
    assert set(written.pair_id) == usable and len(written) == len(usable)
    assert (written.split == "validation").sum() == -(-len(usable) // 10)
    assert all(1 <= len(x) <= 1024 and x[-1] == 2 for x in written.input_ids)
    assert all(1 <= len(x) <= 256 and x[-1] == 2 for x in written.labels)
    assert all(list(m) == [1] * len(x) for m, x in zip(written.attention_mask, written.input_ids))


def test_tokenized_pairs_round_trip_to_their_text(spark, sf01):
    from presswork.plans import training
    vocab = spark.read.parquet(os.path.join(sf01, "token_vocab.parquet")).toPandas()
    pieces = {int(r.token_id): r.piece for r in vocab.itertuples() if not r.special}
    pairs = spark.read.parquet(os.path.join(sf01, "summary_pairs.parquet")).toPandas().set_index("pair_id")
    rows = training.tokenized_pairs(spark, sf01).toPandas()
    usable = pairs[pairs.article.notna() & pairs.summary.notna()]
    assert sorted(rows.pair_id) == sorted(usable.index)
    checked = 0
    for r in rows.itertuples():
        for ids, text, limit in ((r.input_ids, usable.article[r.pair_id], 1024),
                                 (r.labels, usable.summary[r.pair_id], 256)):
            ids = list(ids)
            assert ids[-1] == 2 and len(ids) <= limit
            if 3 in ids or len(ids) == limit:
                continue
            decoded = "".join(pieces[i] for i in ids[:-1]).replace("▁", " ").strip(" ")
            assert decoded == " ".join(text.split()), r.pair_id
            checked += 1
    assert checked > 0
