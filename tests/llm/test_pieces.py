import os
import random

import pytest

from presswork.llm import pieces, queries
from tests.llm.helpers import documents

sentencepiece = pytest.importorskip("sentencepiece")
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no model file")


def test_whole_table_matches_the_library(spark, sf001):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in queries.piece_ids(spark, sf001).collect():
        assert row.ids == library.encode(texts[row.doc_id]) and row.exact and row.n_ids == len(row.ids)


def test_random_characters_match_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    paths, draw = pieces.Paths(pieces.compile_model(MODEL)), random.Random(5)
    letters = list("abcdefghijklmnopqrstuvwxyzABéàñß 0123456789   .,—\n\t😀中文") + ["tion", "ing", "  ", "the"]
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=draw.randrange(1, 14)))
        ids = list(memoryview(pieces.encode_text(text, paths)).cast("i"))
        assert ids == library.encode(text), text


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 10)
    paths, searched = pieces.Paths(pieces.compile_model(MODEL)), []
    search = paths.shortest
    monkeypatch.setattr(paths, "shortest", lambda text: searched.append(text) or search(text))
    pieces.encode_text(" ".join(f"often {chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)), paths)
    assert searched.count(f"{pieces.SPACE}often") == 1 and len(paths) + len(paths.before) <= 20


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (2, "", 0), (None, " ", 0), (3, " a  b ", 0), (4, "long " * 60_000, 0), (5, "x" * 30_000, 0)]
    got = pieces.encode_documents(documents(spark, rows, "doc_id long, text string, ids int"), MODEL).collect()
    assert len(got) == len(rows) and all(r.exact for r in got)
    assert [r.n_ids for r in got[:3]] == [0, 0, 0]
    assert pieces.encode_documents(documents(spark, []), MODEL).collect() == []
