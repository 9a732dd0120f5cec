"""A small made-up project, run twice from its files."""

from __future__ import annotations

import json
import os

from presswork.plans import project
from presswork.sources import commits, sinks

PAGE = ('<h1>Two</h1><meta itemprop="datePublished" content="2021-05-01"><article><p>lead</p><p>'
        + "word " * 250 + "</p></article>")


def test_project_runs_from_its_files(spark, tmp_dir):
    files = project.ProjectFiles(*[f"{tmp_dir}/{name}" for name in ("taxonomy.json", "sections.json", "queue", "articles")])
    for path, content in ((files.taxonomy, {"a": ["x"]}), (files.sections, [{"cat": "a", "sub": "x"}])):
        with open(path, "w", encoding="utf-8") as f:
            json.dump(content, f)
    queue = [(False, 1, 0, "a", "x", "u1"), (False, 2, 0, "a", "x", "u2"), (False, 3, 0, "a", None, "u3"), (False, 4, 0, "b", "y", "u2")]
    project.write_queue(spark.createDataFrame(queue, "late boolean, seq bigint, pos int, category string, sub string, url string"), files.queue)
    articles = sinks.new_snapshot(files.articles)
    os.makedirs(f"{articles}/category=a")
    with open(f"{articles}/category=a/part-0.jsonl", "w", encoding="utf-8") as f:
        f.write('{"url": "u1", "sub_category": "x", "title": "One"}\n\n{bad\n')
    commits.commit(spark, articles)
    fetches = spark.createDataFrame([(7, "u2", 200, "article", PAGE)], "fetch_id bigint, url string, status int, kind string, html string")
    fetches = fetches.selectExpr("*", "TIMESTAMP_NTZ'2021-05-02 00:00:00' AS fetched_at")

    for second in ("page", "file"):
        master = project.corpus_from_files(spark, files, fetches, f"{tmp_dir}/out").orderBy("position").collect()
        assert [(r.source, r.url, r.title) for r in master] == [("file", "u1", "One"), (second, "u2", "Two")]
        left = project.read_queue(spark, files.queue).collect()
        assert sorted((r.category, r.url) for r in left) == [("a", "u3"), ("b", "u2")]
        lines = spark.read.parquet(commits.folders(spark, f"{tmp_dir}/out/lines")[-1])
        assert [(r.shard, r.line_id, r.line) for r in lines.where("_bad = 'true'").collect()] == [("a", 3, "{bad")]
