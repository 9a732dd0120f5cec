"""Documents that tasks write from their own rows. The broken inputs are made up for the tests."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from presswork.plans import exports
from presswork.sources import sinks, xlsx
from presswork.sources.documents import Output, write_documents


def test_both_formats_come_from_one_pass(spark, tmp_dir):
    rows = spark.range(0, 25, 1, 3).select("id", F.concat(F.lit("é\n"), "id").alias("text"), F.lit(None).cast("int").alias("none"))
    outputs = [Output("json", sinks.new_snapshot(f"{tmp_dir}/a"), 4), Output("xlsx", sinks.new_snapshot(f"{tmp_dir}/w"), 6)]
    write_documents(rows, outputs)
    arrays = [json.load(open(p, encoding="utf-8")) for p in sorted(glob.glob(f"{outputs[0].folder}/part-*.json"))]
    assert [o["id"] for a in arrays for o in a] == list(range(25)) and max(map(len, arrays)) == 4
    assert arrays[0][0] == {"id": 0, "text": "é\n0", "none": None}
    read = xlsx.read_xlsx(spark, f"{tmp_dir}/w", "id long, text string, none int").collect()
    assert sorted((r.id, r.text, r.none) for r in read) == [(i, f"é\n{i}", None) for i in range(25)]
    assert sinks.read_json_arrays(spark, f"{tmp_dir}/a", "id long").count() == 25


def test_a_failed_write_leaves_no_document(spark, tmp_dir):
    broken = spark.range(0, 40, 1, 4).select(F.when(F.col("id") < 39, F.col("id")).otherwise(
        F.raise_error(F.lit("lost on purpose"))).cast("long").alias("id"))
    output = Output("xlsx", sinks.new_snapshot(tmp_dir), 5)
    with pytest.raises(Exception, match="lost on purpose"):
        write_documents(broken, [output])
    assert not os.path.exists(output.folder)


def test_an_unreadable_table_exports_nothing(spark, tmp_dir):
    with open(f"{tmp_dir}/news_articles.parquet", "w", encoding="utf-8") as f:
        f.write("no table")
    for folder in (tmp_dir, f"{tmp_dir}/absent"):
        assert exports.export_xlsx(spark, folder, f"{tmp_dir}/out").count() == 0
    assert glob.glob(f"{tmp_dir}/out/*") == []
