"""Batch summarization over a table with a caller-supplied model.

The model is built once per task by ``model_factory`` inside an iterator
pandas UDF and called on Arrow batches of texts, so each executor loads it once
and texts never pass through the driver. Generation options (beam count,
length bounds, repeated n-gram blocking, early stopping) are passed through.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Generation settings of the summarization runs.
GENERATION = {"num_beams": 4, "min_length": 50, "max_length": 256, "do_sample": False,
              "no_repeat_ngram_size": 3, "early_stopping": True}


def summarize(text: Column, model_factory: Callable[[], Callable[[list[str], dict], list[str]]],
              options: dict | None = None) -> Column:
    """Summary of each text from ``model_factory()(texts, options)``."""
    opts = dict(GENERATION, **(options or {}))

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts in batches:
            yield pd.Series(model([t if t is not None else "" for t in texts], opts))

    return run(text)


class LeadWords:
    """Extractive baseline: the first ``n`` words of the text (a model stand-in
    for scoring pipelines, not a learned summarizer)."""

    def __init__(self, n: int = 50):
        self.n = n

    def __call__(self, texts: list[str], options: dict) -> list[str]:
        return [" ".join(t.split()[: self.n]) for t in texts]


class CentralSentences:
    """Extractive summaries from the whole text: the sentences with the words that it uses most.

    Sentences join, best first, as long as ``n`` words are not exceeded (a longer best one stays
    whole), and stand in the order of the text.
    """

    def __init__(self, n: int = 50):
        self.n = n

    def __call__(self, texts: list[str], options: dict) -> list[str]:
        return [self.summary(t) for t in texts]

    def summary(self, text: str) -> str:
        sentences = [s.split() for s in re.split(r"(?<=[.!?])\s+|\n+", text) if s.strip()]
        counts = Counter(w.lower() for s in sentences for w in set(s))
        weight = [sum(counts[w.lower()] for w in s) / len(s) for s in sentences]
        chosen, room = [], self.n
        for i in sorted(range(len(sentences)), key=lambda i: -weight[i]):
            if not chosen or len(sentences[i]) <= room:
                chosen.append(i)
                room -= len(sentences[i])
        return " ".join(w for i in sorted(chosen) for w in sentences[i])
