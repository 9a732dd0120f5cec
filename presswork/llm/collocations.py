"""Phrases whose words stand together more often than chance, by level-wise counting.

A phrase can only be frequent if all its parts are. So the frequent phrases of up to
``k - 1`` words are compiled to a double-array trie and broadcast, and numpy walks it
from all positions of many texts at once, one word further each step. Where a walk of
``k - 1`` words ends in the trie at two neighbouring positions, a phrase of ``k`` words
is still possible; the pairs of states are counted in each task and summed by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswork.llm.words import byte_kinds, cut, slices
from presswork.session import checkpoint_dir, ship_package

LONGEST = 5
#: Frequent phrases that a trie holds at most. Beyond them phrases are counted by a shuffle.
MAX_PHRASES = 2_000_000
STOPS = b".,;:!?\n\x0b\x0c\r"
KINDS = byte_kinds(b" \t", STOPS)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Trie:
    """Double array: state ``s`` goes on with letter ``c`` to ``base[s] + c`` if ``check`` holds ``s`` there.

    Letters are words, numbered from 1 in the order of ``words``; state 0 is the dead end.
    """

    words: pa.StringArray
    roots: dict[str, int]
    base: np.ndarray
    check: np.ndarray

    def letters(self, spellings: pa.StringArray) -> np.ndarray:
        return pc.index_in(spellings, self.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) + 1

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        ahead = self.base[states] + letters
        return np.where((letters > 0) & (self.check[ahead] == states), ahead, 0)


class TrieBuilder:
    """Adds phrases level by level; slots of earlier levels keep their places."""

    def __init__(self, langs: list[str], words: list[str]):
        self.words, self.width = words, len(words) + 1
        self.roots = {lang: i + 1 for i, lang in enumerate(langs)}
        # Slots 0 to len(langs) are the dead end and the roots.
        self.base = np.zeros(len(langs) + 1, np.int64)
        self.check = np.full(len(langs) + 1, -1, np.int64)
        self.taken = np.ones(len(langs) + 1, bool)
        self.letter = np.zeros(len(langs) + 1, np.int64)

    def _reserve(self, size: int) -> None:
        if size > len(self.taken):
            more = max(size, 2 * len(self.taken)) - len(self.taken)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))
            self.taken = np.append(self.taken, np.zeros(more, bool))
            self.letter = np.append(self.letter, np.zeros(more, np.int64))

    def _place(self, letters: np.ndarray, begin: int) -> int:
        """The first base, with its first child from slot ``begin`` on, at which all the letters' slots are free."""
        begin, ahead = max(begin, int(letters[0])), letters - letters[0]
        while True:
            self._reserve(begin + 1024 + self.width)
            fits, tried = begin + np.flatnonzero(~self.taken[begin:begin + 1024]), 1
            while tried < len(ahead) and len(fits):  # few places stand the first letters, so the rest is cheap
                fits = fits[~self.taken[fits[:, None] + ahead[tried:2 * tried]].any(axis=1)]
                tried *= 2
            if len(fits):
                return int(fits[0] - letters[0])
            begin += 1024

    def _take(self, parents, letters: np.ndarray, slots: np.ndarray) -> None:
        self.base[parents], self.check[slots] = slots - letters, parents
        self.taken[slots], self.letter[slots] = True, letters

    def add(self, parents: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """New slots of the children ``letters`` of states that had none so far.

        The largest families go first, and each search begins where the last one
        ended. Only children then fill the holes.
        """
        order = np.lexsort((letters, parents))
        heads = np.flatnonzero(np.diff(parents[order], prepend=-1))
        sizes, slots, begin = np.diff(heads, append=len(order)), np.empty(len(parents), np.int64), 0
        for i in sorted(np.flatnonzero(sizes > 1), key=lambda i: -sizes[i]):
            family = order[heads[i]:heads[i] + sizes[i]]
            base = self._place(letters[family], begin)
            slots[family] = base + letters[family]
            begin = int(slots[family[0]])
            self._take(np.full(len(family), parents[family[0]]), letters[family], slots[family])
        only = order[heads[sizes == 1]]
        self._reserve(self.width + int(self.taken.sum()) + len(only))
        slots[only] = self.width + np.flatnonzero(~self.taken[self.width:])[:len(only)]
        self._take(parents[only], letters[only], slots[only])
        return slots

    def build(self) -> Trie:
        self._reserve(int(self.base.max()) + self.width)
        return Trie(pa.array(self.words, pa.string()), self.roots, self.base, self.check)


def _sums(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs."""
    found, places = np.unique(keys, return_inverse=True)
    return found, np.bincount(places, minlength=len(found))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts (lang, word, n); a row with a null word counts all words."""
    for batch in batches:
        for part in slices(batch):
            words, langs = cut(part.column("text"), KINDS), part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.rows]
            size = max(1, len(words.spellings))
            keys, counts = _sums(lang * size + words.codes)
            all_langs, totals = _sums(lang)
            yield pa.record_batch({
                "lang": pc.take(langs.dictionary, pa.array(np.append(keys // size, all_langs))),
                "word": pa.concat_arrays([pc.take(words.spellings, pa.array(keys % size)), pa.nulls(len(totals), pa.string())]),
                "n": pa.array(np.append(counts, totals), pa.int64())})


def _phrase_counts(trie, length: int):
    """Partial counts (states, n) of phrases whose first and last ``length - 1`` words are in the trie.

    ``states`` is one number for the two states in which these words end: the first times the trie's size, plus the last.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t: Trie = trie.value
        for batch in batches:
            for part in slices(batch):
                words, langs = cut(part.column("text"), KINDS), part.column("lang").dictionary_encode()
                if len(words.codes) < length:
                    continue
                roots = np.array([t.roots.get(x, 0) for x in langs.dictionary.to_pylist()], np.int64)
                states = roots[langs.indices.to_numpy(zero_copy_only=False)][words.rows]
                letters = t.letters(words.spellings)[words.codes]
                for ahead in range(length - 1):
                    states = t.step(states[:len(letters) - ahead], letters[ahead:])
                left, right = states[:-1], states[1:]
                safe = (left > 0) & (right > 0) & (words.pieces[:len(left)] == words.pieces[length - 1:])
                keys, counts = _sums(left[safe] * len(t.base) + right[safe])
                yield pa.record_batch({"states": pa.array(keys), "n": pa.array(counts, pa.int64())})

    return count


def _shuffled_counts(texts: DataFrame, length: int) -> DataFrame:
    """Counts (lang, phrase, size, n) of all phrases of a length, for vocabularies that no trie should hold."""
    pieces = F.explode(F.split(F.translate("text", UPPER, LOWER), r"[.,;:!?\n\x0B\f\r]")).alias("piece")
    words = texts.select("lang", pieces).select("lang", F.filter(F.split("piece", "[ \t]+"), lambda w: w != "").alias("words"))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    phrases = words.where(F.size("words") >= length).select(
        "lang", "words", F.explode(starts).alias("at")).select("lang", F.concat_ws(" ", F.slice("words", F.col("at"), length)).alias("phrase"))
    return phrases.groupBy("lang", "phrase").agg(F.count("*").alias("n")).select("lang", "phrase", F.lit(length).alias("size"), "n")


def _rows(spark: SparkSession, langs: pa.Array, phrases: list[str], size: int, n: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pa.table({"lang": langs, "phrase": pa.array(phrases, pa.string()),
                                           "size": pa.array(np.full(len(n), size, np.int32)), "n": pa.array(n, pa.int64())}))


def frequent_phrases(texts: DataFrame, least: int, longest: int = LONGEST,
                     max_phrases: int = MAX_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``texts`` (lang, text), without nulls -> all phrases (lang, phrase, size, n) of up to ``longest``
    words that occur ``least`` times or more, and the number of words (lang, total)."""
    spark = texts.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    sums = texts.mapInArrow(_word_counts, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    sums = sums.where((F.col("n") >= least) | F.col("word").isNull()).checkpoint(eager=True)
    totals = sums.where("word IS NULL").select("lang", F.col("n").alias("total"))
    single = sums.where("word IS NOT NULL")
    found = [single.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")]
    held = single.count()
    if held > max_phrases:
        return _with_shuffled(found, texts, least, range(2, longest + 1)), totals

    table = single.toArrow()
    langs, words = pc.unique(table["lang"]).to_pylist(), pc.unique(table["word"])
    builder = TrieBuilder(langs, words.to_pylist())
    parents = np.array([builder.roots[x] for x in table["lang"].to_pylist()], np.int64)
    letters = pc.index_in(table["word"], words).to_numpy().astype(np.int64) + 1
    names = dict(zip(builder.add(parents, letters).tolist(), zip(table["lang"].to_pylist(), table["word"].to_pylist())))
    for length in range(2, longest + 1):
        trie = builder.build()
        counted = _phrase_counts(spark.sparkContext.broadcast(trie), length)
        pairs = (texts.mapInArrow(counted, "states bigint, n bigint")
                 .groupBy("states").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint(eager=True))
        size = pairs.count()
        held += size
        if held > max_phrases:
            return _with_shuffled(found, texts, least, range(length, longest + 1)), totals
        if not size:
            break
        table = pairs.toArrow()
        left, right = np.divmod(table["states"].to_numpy(), len(trie.base))
        letters = builder.letter[right]
        spelled = [(names[a][0], f"{names[a][1]} {builder.words[c - 1]}") for a, c in zip(left.tolist(), letters.tolist())]
        names = dict(zip(builder.add(left, letters).tolist(), spelled))
        found.append(_rows(spark, pa.array([x for x, _ in spelled], pa.string()), [x for _, x in spelled], length,
                           table["n"].to_numpy()))
    return _with_shuffled(found, texts, least, []), totals


def _with_shuffled(found: list[DataFrame], texts: DataFrame, least: int, lengths) -> DataFrame:
    frames = found + [_shuffled_counts(texts, k).where(F.col("n") >= least) for k in lengths]
    every = frames[0]
    for frame in frames[1:]:
        every = every.unionByName(frame)
    return every.checkpoint(eager=True)


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Frequent phrases of two words or more -> lang, phrase, size, a, l, r, n and score.

    ``score`` is floor(1000 a n / (l r)) of the cut into two parts that gives the least,
    the earliest such cut; ``a``, ``l`` and ``r`` count the phrase and its parts.
    """
    whole = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = whole.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = lambda begin, length: F.concat_ws(" ", F.slice("words", begin, length))
    cuts = cuts.select("lang", "phrase", "size", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"))
    known = phrases.select("lang", "phrase", "n")
    both = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(F.broadcast(totals.withColumnRenamed("total", "n")), "lang"))
    wide = lambda name: F.col(name).cast("decimal(38,0)")
    ratio = F.call_function("div", F.lit(1000).cast("decimal(38,0)") * wide("a") * wide("n"), wide("l") * wide("r"))
    least = F.min(F.struct(ratio.alias("score"), "cut", "l", "r", "n")).alias("least")
    return both.groupBy("lang", "phrase", "size", "a").agg(least).select("lang", "phrase", "size", "a", "least.l", "least.r", "least.n", "least.score")


def absorbed(phrases: DataFrame, percent: int = 100) -> DataFrame:
    """Phrases (lang, phrase) that stand inside a longer frequent one with ``percent`` or more of their count."""
    longer = phrases.where("size > 2").select("lang", "n", "size", F.split("phrase", " ").alias("words"))
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.col("size") - k + 1), lambda at: F.concat_ws(" ", F.slice("words", at, k)))))
    inner = longer.select("lang", "n", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    return phrases.join(inner, ["lang", "phrase"]).where(F.col("longer") * 100 >= F.col("n") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, longest: int = LONGEST, percent: int = 100,
                 max_phrases: int = MAX_PHRASES) -> DataFrame:
    """``docs`` (text, lang) -> the ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as lower case; phrases never cross punctuation or line ends. A null
    language is ``und``, a null text is empty, repeated rows count again, and a
    language without frequent phrases has no row. Other columns are not read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, least, longest, max_phrases)
    scored = score_phrases(phrases, totals).join(absorbed(phrases, percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
