"""Toxicity severity by cumulative-link ordinal regression on word presence.

The chance of a grade ``k`` or worse is ``sigmoid(w . x - cut[k])``: every grade
shares the word weights ``w``, and only the ordered cuts differ. The expected
severity of a document is the sum of these chances.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.sampling import sample_per_class
from presswork.session import ship_package

#: Letters a-z and all non-ASCII bytes stay, A-Z become lower case, the rest separates words.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Standard errors by which a word's rate in toxic documents must exceed or miss that in others.
SIGNIFICANT = 4.5


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class SeverityModel:
    """Word weights, one cut per grade above 0, and the chance from which a text counts as toxic."""

    weights: dict[bytes, float]
    cuts: tuple[float, ...]
    threshold: float = 0.5

    def chances(self, present: set[bytes]) -> list[float]:
        total = sum(self.weights[w] for w in present)
        return [float(1 / (1 + np.exp(np.clip(cut - total, -50, 50)))) for cut in self.cuts]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_cumulative(rows: np.ndarray, cols: np.ndarray, grades: np.ndarray, features: int, steps: int = 1500,
                   rate: float = 0.1, shrink: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered cuts by gradient ascent on the cumulative-link likelihood.

    ``rows`` and ``cols`` name the features that each document has. Classes weigh
    alike, so the sample's balance does not move the cuts.
    """
    top = int(grades.max())
    weights, first, gaps = np.zeros(features), 0.0, np.zeros(top - 1)
    size = np.bincount(grades, minlength=top + 1)
    weigh = (1 / np.maximum(size, 1))[grades] / (size > 0).sum()
    moments = [np.zeros(features), np.zeros(top)]
    for _ in range(steps):
        cuts = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
        total = np.bincount(rows, weights[cols], len(grades))
        above = np.column_stack((np.ones(len(grades)), _sigmoid(total[:, None] - cuts), np.zeros(len(grades))))
        here = np.arange(len(grades))
        low, high = above[here, grades], above[here, grades + 1]
        chance = np.maximum(low - high, 1e-9)
        slope_low, slope_high = low * (1 - low) / chance * weigh, high * (1 - high) / chance * weigh
        pull = slope_low - slope_high
        by_cut = np.array([-slope_low[grades == k].sum() + slope_high[grades == k - 1].sum() for k in range(1, top + 1)])
        up_w = np.bincount(cols, pull[rows], features) - shrink * weights
        up_c = np.concatenate(([by_cut.sum()], np.exp(gaps) * np.cumsum(by_cut[::-1])[::-1][1:]))
        for moment, up in zip(moments, (up_w, up_c)):
            moment *= 0.99
            moment += 0.01 * up * up
        weights += rate * up_w / (np.sqrt(moments[0]) + 1e-4)
        step = rate * up_c / (np.sqrt(moments[1]) + 1e-4)
        first, gaps = first + step[0], np.clip(gaps + step[1:], -5, 3)
        rate *= 0.998
    return weights, first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))


def _without_copies(sample: list[tuple[int, list[bytes], list[int]]]) -> list[tuple[int, list[bytes]]]:
    """The documents that share no more than a few of their smallest shingle hashes with an earlier one.

    Many copies of one text would otherwise make all its words look telling.
    """
    seen: set[int] = set()
    kept = []
    for label, words, marks in sample:
        if len(seen.intersection(marks)) * 3 <= len(marks):
            kept.append((label, words))
        seen.update(marks)
    return kept


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> SeverityModel:
    """``docs`` (doc_id, text), ``labels`` (doc_id, toxic 0/1) -> a model of three grades.

    It is fitted on at most ``per_class`` toxic and as many other documents. The
    labels only tell toxic from other texts, so toxic ones are graded by the number
    of different telling words in them: up to the median is grade 1, beyond it
    grade 2. Without both kinds of documents, or without telling words, the
    model finds nothing toxic.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("words binary, marks array<bigint>")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = words_of(text.as_py())
            marks = {zlib.crc32(b" ".join(words[i:i + 4])) for i in range(max(1, len(words) - 3))}
            out.append({"words": b" ".join(sorted(set(words))), "marks": sorted(marks)[:12]})
        return pa.array(out, pa.struct([("words", pa.binary()), ("marks", pa.list_(pa.int64()))]))

    chosen = sample_per_class(labels.select("doc_id", F.col("toxic").alias("label")), per_class)
    # At most per_class ids of each label: small enough for every executor.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", features("text").alias("f")).collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.f.words)))
    return fit_words(_without_copies([(r.label, bytes(r.f.words).split(), r.f.marks) for r in rows]))


def fit_words(sample: list[tuple[int, list[bytes]]]) -> SeverityModel:
    """A model from (toxic 0/1, distinct words) of each document."""
    toxic = np.array([int(bool(label)) for label, _ in sample], int)
    sides = [Counter(w for (_, words), t in zip(sample, toxic) if t == side for w in words) for side in (0, 1)]
    n = np.maximum(np.bincount(toxic, minlength=2), 1) if len(toxic) else np.ones(2)
    telling = []
    for word in sides[0].keys() | sides[1].keys():
        a, b = sides[1][word], sides[0][word]
        rate = (a + b + 1) / (n.sum() + 2)
        if a + b >= 4 and abs(a / n[1] - b / n[0]) > SIGNIFICANT * np.sqrt(rate * (1 - rate) * (1 / n[0] + 1 / n[1])):
            telling.append(word)
    telling.sort()
    if not telling or toxic.min() == toxic.max():
        return SeverityModel({}, (50.0, 51.0))
    place = {w: i for i, w in enumerate(telling)}
    pairs = [(i, place[w]) for i, (_, words) in enumerate(sample) for w in words if w in place]
    rows, cols = np.array(pairs, int).reshape(-1, 2).T
    marks = np.array([sides[1][w] / n[1] > sides[0][w] / n[0] for w in telling], float)
    found = np.bincount(rows, marks[cols], len(sample))
    grades = toxic * np.where(found > np.median(found[toxic == 1]), 2, 1)
    weights, cuts = fit_cumulative(rows, cols, grades, len(telling))
    return SeverityModel(dict(zip(telling, weights.tolist())), tuple(cuts.tolist()))


def severity(text, model: SeverityModel):
    """Column (severity, chance, toxic): the expected grade from 0 to 2, the chance of grade 1
    or worse, and whether that reaches the model's threshold. Whole texts count;
    null and empty ones have no words.
    """
    @F.arrow_udf("severity double, chance double, toxic boolean")
    def graded(texts: pa.Array) -> pa.Array:
        vocabulary, out = set(model.weights), []
        for text in texts:
            chances = model.chances(vocabulary.intersection(words_of(text.as_py())))
            out.append({"severity": sum(chances), "chance": chances[0], "toxic": chances[0] >= model.threshold})
        return pa.array(out, pa.struct([("severity", pa.float64()), ("chance", pa.float64()), ("toxic", pa.bool_())]))

    return graded(text)


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, severity, chance, toxic), one row for each row."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", severity(F.col("text"), model).alias("grade")).select("doc_id", "grade.*")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without the rows whose text the model finds toxic; columns stay as they are."""
    ship_package(docs.sparkSession)
    return docs.where(~severity(F.col("text"), model)["toxic"])
