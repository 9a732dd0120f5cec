"""Subword tokenization with a model vocabulary of pieces, where a piece that
starts with U+2581 begins a word and the others continue it.

The default tokenizer encodes each whitespace-separated word greedily with the
longest matching piece (unknown characters become ``<unk>``), then appends the
end-of-sequence id and truncates to a limit that counts it. Callers with their
own model pass a ``tokenizer_factory`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.sources.files import load_model, save_model

WORD_START = "▁"
BOS_ID, PAD_ID, EOS_ID, UNK_ID = 0, 1, 2, 3
MAX_INPUT_TOKENS = 1024
MAX_TARGET_TOKENS = 256


class GreedyPieceTokenizer:
    """Longest-match encoder over a piece -> id mapping."""

    def __init__(self, pieces: dict[str, int], unk_id: int = UNK_ID, eos_id: int = EOS_ID):
        self.pieces = pieces
        self.unk_id = unk_id
        self.eos_id = eos_id
        self.longest = max((len(p) for p in pieces), default=1)

    def _word(self, word: str) -> list[int]:
        text = WORD_START + word
        out, i = [], 0
        while i < len(text):
            for j in range(min(len(text), i + self.longest), i, -1):
                pid = self.pieces.get(text[i:j])
                if pid is not None:
                    out.append(pid)
                    i = j
                    break
            else:
                out.append(self.unk_id)
                i += 1
        return out

    def encode(self, text: str | None, limit: int) -> list[int]:
        ids: list[int] = []
        for word in (text or "").split():
            ids.extend(self._word(word))
            if len(ids) >= limit:
                break
        return ids[: limit - 1] + [self.eos_id]


def _pieces_file(vocab: DataFrame) -> str:
    """The regular (non-special) pieces, written where every task can read them."""
    return save_model(vocab.where(~F.col("special")).select("piece", "token_id"), "vocabulary")


def _tokenizer(path: str) -> GreedyPieceTokenizer:
    pieces = load_model(path)
    return GreedyPieceTokenizer(dict(zip(pieces["piece"].to_pylist(), pieces["token_id"].to_pylist())))


@lru_cache(maxsize=4)
def _decoder(path: str) -> dict[int, str]:
    pieces = load_model(path)
    return dict(zip(pieces["token_id"].to_pylist(), pieces["piece"].to_pylist()))


def vocab_tokenizer_factory(vocab: DataFrame) -> Callable[[], GreedyPieceTokenizer]:
    """A picklable factory for the greedy tokenizer of a vocabulary table."""
    return partial(_tokenizer, _pieces_file(vocab))


def vocab_decoder_factory(vocab: DataFrame) -> Callable[[], dict[int, str]]:
    """A picklable factory for the id -> piece map of a vocabulary's regular pieces."""
    return partial(_decoder, _pieces_file(vocab))


def decode_ids(ids: Column, decoder_factory: Callable[[], dict[int, str]]) -> Column:
    """Text of an id array: special and unknown ids dropped, pieces joined in
    order, U+2581 turned into spaces and outer spaces trimmed; '' for null.
    Several id columns are decoded by one Python worker a task."""

    @F.arrow_udf("string")
    def dec(lists: pa.Array) -> pa.Array:
        pieces = decoder_factory()
        return pa.array(["".join([pieces.get(i, "") for i in row.as_py() or ()]).replace(WORD_START, " ").strip(" ")
                         for row in lists], pa.string())

    return dec(ids)


TOKENIZED = T.StructType([
    T.StructField("input_ids", T.ArrayType(T.IntegerType())),
    T.StructField("attention_mask", T.ArrayType(T.IntegerType())),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
])


def tokenize_pairs(pairs: DataFrame, tokenizer_factory: Callable[[], object],
                   max_input: int = MAX_INPUT_TOKENS, max_target: int = MAX_TARGET_TOKENS) -> DataFrame:
    """Add input_ids (article, at most ``max_input`` ids), attention_mask and
    labels (summary, at most ``max_target`` ids). No padding. The tokenizer is
    built once per task by an iterator UDF."""

    @F.pandas_udf(TOKENIZED)
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tok = tokenizer_factory()
        for article, summary in batches:
            ids = [tok.encode(a, max_input) for a in article]
            yield pd.DataFrame({"input_ids": ids,
                                "attention_mask": [[1] * len(x) for x in ids],
                                "labels": [tok.encode(s, max_target) for s in summary]})

    enc = encode(F.col("article"), F.col("summary"))
    return (pairs.withColumn("_t", enc)
            .select(*pairs.columns, "_t.input_ids", "_t.attention_mask", "_t.labels"))
