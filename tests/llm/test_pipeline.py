import corpus_pipeline
from presswork.llm import simhash
from tests.llm.helpers import documents


def test_stages_keep_columns_and_drop_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001)
        assert after.columns == docs.columns, name
        docs = spark.createDataFrame(after.collect(), docs.schema)
        assert 0.5 * before < docs.count() <= before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).where("exact").count() == docs.count()


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "a b c d e", 1), (5, "a b c d e", 1), (5, "a b c d e", 2), (3, "A b c d e", 1), (9, "other words are here", 1),
            (9, "other words are here", 1), (None, None, 1), (None, "", 1)]
    kept = simhash.keep_first(documents(spark, rows, "doc_id long, text string, row_key int"))
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 9]
