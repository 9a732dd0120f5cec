"""Small boosted decision trees that score rows inside Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

#: Feature values are whole numbers; larger ones count as this.
TOP = 63


@dataclass(frozen=True)
class Split:
    """A row goes left if its feature is at most ``most``; a leaf is a plain number."""

    feature: int
    most: int
    left: Split | float
    right: Split | float


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, rate: float) -> Split | float:
    leaf = float(rate * slope.sum() / (bend.sum() + 1.0))
    best = (1e-3, None, None)
    for feature in range(x.shape[1] if depth else 0):
        g, h = (np.cumsum(np.bincount(x[:, feature], v, TOP + 1)) for v in (slope, bend))
        gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
        most = int(np.argmax(gain[:-1]))
        if gain[most] > best[0]:
            best = (gain[most], feature, most)
    if best[1] is None:
        return leaf
    _, feature, most = best
    left = x[:, feature] <= most
    return Split(feature, most, _grow(x[left], slope[left], bend[left], depth - 1, rate),
                 _grow(x[~left], slope[~left], bend[~left], depth - 1, rate))


def _apply(tree: Split | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(x), tree)
    return np.where(x[:, tree.feature] <= tree.most, _apply(tree.left, x), _apply(tree.right, x))


def boost(x: np.ndarray, y: np.ndarray, trees: int = 12, depth: int = 3, rate: float = 0.5) -> list[Split | float]:
    """Trees whose summed outputs are the log-odds of ``y`` (0 or 1), by Newton steps on the logistic loss."""
    x, total, grown = np.clip(x, 0, TOP), np.zeros(len(y)), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        grown.append(_grow(x, y - chance, chance * (1 - chance), depth, rate))
        total += _apply(grown[-1], x)
    return grown


def log_odds(trees: list[Split | float], x: np.ndarray) -> np.ndarray:
    return sum((_apply(t, np.clip(x, 0, TOP)) for t in trees), np.zeros(len(x)))


def score(trees: list[Split | float], features):
    """Column: the trees' log-odds for an array column of features."""
    def branch(tree):
        if not isinstance(tree, Split):
            return F.lit(tree)
        return F.when(features[tree.feature] <= tree.most, branch(tree.left)).otherwise(branch(tree.right))

    return sum((branch(t) for t in trees), F.lit(0.0))


def calibrate(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the rows are positive; infinite if there is none."""
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    last_of_ties = np.append(np.diff(scores[order]) != 0, True) if len(y) else np.zeros(0, bool)
    good = np.flatnonzero((share >= precision) & last_of_ties)
    return float(scores[order][good[-1]]) if len(good) else float("inf")
