"""Passages that repeat across documents, found through factors that their content delimits.

A document is cut into factors: stretches of words that a rule on their content
alone delimits, so that equal passages fall into equal factors wherever they
stand. They are not longest matches: a repeated window may lie across two of those. All factors are indexed. A factor found whole in an
earlier document is a copy; where an earlier document only has part of it, the
windows of that stretch are compared one by one, as long passages end there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import checkpoint_dir, ship_package

#: Words of a window that counts as repeated, and of the anchors that delimit factors.
WINDOW, ANCHOR = 50, 12
#: Stands for a missing id; no document may have it as its own.
NO_ID = -(1 << 63)
#: An odd number, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
FACTORS = "doc_id bigint, text_key bigint, start int, size int, anchor bigint, factor bigint"
WINDOWS = "doc_id bigint, text_key bigint, start int, anchor bigint, window bigint"


class _Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * n, b, np.uint64)]) for b in (BASE, INVERSE))
        return self.up, self.down


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


class Parsed:
    """Hashes of any stretch of a text's words."""

    def __init__(self, words: list[bytes], powers: _Powers):
        up, self.down = powers.upto(len(words) + 1)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(words)])))

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[begins]) * self.down[begins])

    def factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the factors begin, how many windows begin in each, and their anchors' and own hashes.

        A factor is a run of windows with the same smallest anchor hash.
        """
        begins = np.arange(len(self.sums) - ANCHOR)
        least, width, span = self.hashes(begins, begins + ANCHOR), 1, WINDOW - ANCHOR + 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[starts[1:], len(least)]
        return starts, ends - starts, least[starts], self.hashes(starts, ends + WINDOW - 1)


def _batch(ids, keys, rows: list[int], found: list[tuple], names: str) -> pa.RecordBatch:
    """One row for each element of the arrays ``found``, with the id and key of the text that they come from."""
    at = pa.array(np.repeat(rows, [len(f[0]) for f in found]))
    values = [np.concatenate(x) for x in zip(*found)]
    columns = [pa.array(v.view(np.int64) if v.dtype == np.uint64 else v.astype(np.int32)) for v in values]
    return pa.RecordBatch.from_arrays([ids.take(at), keys.take(at), *columns], [c.split()[0] for c in names.split(", ")])


def factors(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text_key, text) -> their factors. Texts shorter than a window have none."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            ids, keys, texts = batch.columns
            long = [(i, words) for i, t in enumerate(texts) if len(words := words_of(t.as_py())) >= WINDOW]
            if long:
                yield _batch(ids, keys, [i for i, _ in long], [Parsed(w, powers).factors() for _, w in long], FACTORS)

    return docs.select("doc_id", "text_key", "text").mapInArrow(parsed, FACTORS)


def windows(marked: DataFrame) -> DataFrame:
    """``marked`` (doc_id, text_key, text, marks: factors as start, size, anchor) -> the windows that begin in them."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            ids, keys, texts, marks = batch.columns
            found = []
            for text, mark in zip(texts, marks):
                starts, sizes, anchors = (mark.values.field(i).to_numpy() for i in range(3))
                begins = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                own = Parsed(words_of(text.as_py()), powers).hashes(begins, begins + WINDOW)
                found.append((begins, np.repeat(anchors, sizes).view(np.uint64), own))
            if found:
                yield _batch(ids, keys, list(range(len(found))), found, WINDOWS)

    return marked.select("doc_id", "text_key", "text", "marks").mapInArrow(hashed, WINDOWS)


def repeated_windows(docs: DataFrame, dealt: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text_key, text), and the same rows dealt out by both keys -> (doc_id, text_key, start, end): words that
    windows cover whose sequence also starts in a document with a smaller id.
    """
    checkpoint_dir(docs.sparkSession)
    every = factors(docs.where(F.col("doc_id") != NO_ID))
    heads = (every.groupBy("anchor").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                         F.min("factor").alias("one"), F.max("factor").alias("other"))
             .where("first_id < last_id").select("anchor", "first_id", (F.col("one") == F.col("other")).alias("same")))
    shared = every.drop("factor").join(heads, "anchor").checkpoint(eager=True)
    whole = shared.where("same AND first_id < doc_id").select(
        "doc_id", "text_key", "start", (F.col("start") + F.col("size") + (WINDOW - 1)).alias("end"))
    marks = (shared.where("NOT same").groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("start", "size", "anchor")).alias("marks")))
    border = windows(dealt.join(marks, ["doc_id", "text_key"]))
    earliest = border.groupBy("anchor", "window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    parts = border.join(earliest.where("first_id < last_id"), ["anchor", "window"]).where("first_id < doc_id").select(
        "doc_id", "text_key", "start", (F.col("start") + WINDOW).alias("end"))
    return whole.unionByName(parts)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, n_words, n_removed, kept), one row for each row.

    ``kept`` is the text's remaining words, joined by single spaces. Every word is
    removed that a 50-word window covers whose word sequence also starts in a document
    with a smaller id. Repeated ids never repeat each other; a row without an id
    keeps all its words, and removes none elsewhere. Null texts have no words.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, covered in zip(texts, spans):
            words = words_of(text.as_py())
            change = np.zeros(len(words) + 1, np.int64)
            if covered.is_valid:
                starts, ends = (covered.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(change, starts, 1)
                np.add.at(change, ends, -1)
            keep = np.cumsum(change[:-1]) == 0
            kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept).decode("utf-8", "surrogatepass")})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    # Every join with the texts reads this one exchange.
    dealt = keyed.repartition("doc_id", "text_key")
    spans = (repeated_windows(keyed, dealt).distinct().groupBy("doc_id", "text_key")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (dealt.join(spans, ["doc_id", "text_key"], "left").select("doc_id", cut("text", "spans").alias("cut"))
            .select(F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "cut.*"))
