"""Text quality without labels: heuristics vote, expectation-maximisation weighs them, a linear scorer learns.

Several overlapping heuristics call a text good or bad or abstain. How often each
is right follows from how they agree over the whole corpus. The resulting chances
then train a linear scorer on hashed character patterns, which also judges texts
on which the heuristics are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.session import checkpoint_dir, ship_package

LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
PLAIN = LETTERS + bytes(range(48, 58)) + b" \t\r\n.,;:'-"
CAPITALS = bytes(range(65, 91))
#: Hashed features of the scorer, documents that it learns from at most, and bytes that are counted at a time.
BUCKETS, SAMPLE, PIECE = 1024, 4000, 1 << 20
#: Words over which word variety is measured.
STRETCH = 500
#: Kinds of characters that the features tell apart: other, small letter, capital, digit, blank, line end; further signs by their byte.
KINDS = np.array([1 if 97 <= b <= 122 or b >= 128 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b in b" \t\r" else 5 if b == 10
                  else 6 + b % 40 for b in range(256)], np.int64)


def variety(words: list[bytes]) -> float:
    """Share of different words, as the mean over stretches of ``STRETCH`` words, so that it doesn't fall with length."""
    starts = range(0, len(words), STRETCH)
    return sum(len(set(words[i:i + STRETCH])) for i in starts) / len(words)


def votes(text: str | None) -> list[int]:
    """Each heuristic's vote: 0 abstains, 1 is bad, 2 is good."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    if not words:
        return [1] * 7
    letters = len(data) - len(data.translate(None, LETTERS))
    odd, capitals = len(data.translate(None, PLAIN)) / len(data), (len(data) - len(data.translate(None, CAPITALS))) / max(1, letters)
    different, length = variety(words), len(data) / len(words)
    closed = sum(x.rstrip()[-1:] in b".!?" for x in lines) / len(lines)
    runs = sum(w[-1:] == w[-2:-1] and w[-1] not in LETTERS for w in words) / len(words)
    bare = sum(not w.strip(b"|*#-_=~") for w in words) / len(words)
    rules = [(odd > 0.06, odd < 0.01), (capitals > 0.3, capitals < 0.08), (different < 0.25, different > 0.45),
             (closed < 0.3, closed > 0.8), (runs > 0.2, runs < 0.02), (bare > 0.15, bare < 0.01), (len(words) < 4 or length > 20, 8 < len(words) and length < 12)]
    return [2 if good else 1 if bad else 0 for bad, good in rules]


def pattern_counts(text: str | None) -> np.ndarray:
    """How often each hashed run of three character kinds occurs in the whole text, as shares."""
    kinds = KINDS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    total = np.zeros(BUCKETS)
    for i in range(0, max(0, len(kinds) - 2), PIECE):
        part = kinds[i:i + PIECE + 2]
        total += np.bincount((part[:-2] * 2113 + part[1:-1] * 46 + part[2:]) % BUCKETS, minlength=BUCKETS)
    return np.sqrt(total / max(1, len(kinds) - 2))


def weigh_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that a text with each vote pattern is good, by expectation-maximisation.

    ``patterns`` (patterns, heuristics) occur ``counts`` times. Votes count as independent
    given the quality; their three rates are estimated for good and bad texts each.
    """
    says = np.stack([patterns == v for v in (0, 1, 2)], axis=2).astype(float)
    good = (1 + (patterns == 2).sum(axis=1)) / (2 + (patterns > 0).sum(axis=1))
    for _ in range(rounds):
        sides = np.stack((1 - good, good)) * counts
        rates = (np.einsum("sp,phv->shv", sides, says) + 1) / (sides.sum(axis=1)[:, None, None] + 3)
        odds = np.einsum("shv,phv->sp", np.log(rates), says) + np.log(sides.sum(axis=1) + 1)[:, None]
        good = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return good


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, shares: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(shares @ self.weights + self.bias, -50, 50))))


def train(shares: np.ndarray, chances: np.ndarray, steps: int = 300) -> Scorer:
    """A logistic scorer of pattern shares (texts, buckets) for the chances that the votes gave."""
    weights, bias, rate, chances = np.zeros(shares.shape[1], np.float32), 0.0, 8.0, chances.astype(np.float32)
    for _ in range(steps):
        gap = chances - 1 / (1 + np.exp(-np.clip(shares @ weights + np.float32(bias), -50, 50)))
        weights += np.float32(rate) * (gap @ shares / np.float32(len(gap)) - np.float32(1e-4) * weights)
        bias += float(rate * gap.mean())
    return Scorer(weights, bias)


def fit(docs: DataFrame) -> Scorer:
    """``docs`` (text) -> a scorer. Votes are counted over all documents; at most about ``SAMPLE`` of them,
    picked by a hash of their texts, train the linear part. Without documents all score one half.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py()) for t in texts], pa.list_(pa.int32()))

    @F.arrow_udf("binary")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([pattern_counts(t.as_py()).astype(np.float32).tobytes() for t in texts], pa.binary())

    counted = docs.select(vote("text").alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    if not counted:
        return Scorer(np.zeros(BUCKETS), 0.0)
    patterns, counts = np.array([r.votes for r in counted]), np.array([r["count"] for r in counted], float)
    chance = {tuple(p): c for p, c in zip(patterns.tolist(), weigh_votes(patterns, counts))}
    part = min(1 << 20, int(SAMPLE / counts.sum() * (1 << 20)) + 1)
    # Copies of a text have one hash: they are taken or left together, and then count once.
    sample = (docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part).select("text").distinct()
              .select(vote("text").alias("votes"), shares("text").alias("shares")).collect())
    if not sample:
        return Scorer(np.zeros(BUCKETS), 0.0)
    sample.sort(key=lambda r: bytes(r.shares))
    return train(np.stack([np.frombuffer(r.shares, np.float32) for r in sample]), np.array([chance[tuple(r.votes)] for r in sample]))


def score_documents(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, quality from 0 to 1, good), one row for each row; null texts count as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.score(pattern_counts(t.as_py())) for t in texts], pa.float64())

    return docs.select("doc_id", quality("text").alias("quality")).withColumn("good", F.col("quality") >= 0.5)
