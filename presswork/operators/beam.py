"""Summaries from a next-word model, by beam search."""

from __future__ import annotations

from itertools import islice

import numpy as np

from presswork.sources.files import load_model

START, END = "<s>", "</s>"


class NextWordModel:
    """Writes summaries word by word; words that the article has may score differently.

    The model is a table (prev_word, next_word, score, copy_score) at ``path``.
    """

    def __init__(self, path: str):
        table = load_model(path).select(["prev_word", "next_word", "score", "copy_score"])
        before, after, score, copied = (c.to_pylist() for c in table.columns)
        # Ids follow the order of code points, so texts compare as their words do.
        self.words = sorted({START, END, *before, *after})
        self.ids = {w: i for i, w in enumerate(self.words)}
        rows: dict[int, dict[int, tuple[int, int]]] = {}
        for b, a, s, c in zip(before, after, score, copied):
            rows.setdefault(self.ids[b], {})[self.ids[a]] = (s, c)
        self.after = {b: (np.array(list(n)), *np.array(list(n.values()), np.int64).T) for b, n in rows.items()}

    def __call__(self, texts: list[str], options: dict) -> list[str | None]:
        known = {t: self.summary(t, options) for t in set(texts)}
        return [known[t] for t in texts]

    def _ranked(self, word: int, in_article: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The ``most`` best words after ``word`` in an article, as (score, word), best first."""
        if word not in self.after:
            return []
        following, score, copied = self.after[word]
        scores = np.where(in_article[following], copied, score)
        best = np.lexsort((following, -scores))[:most]
        return list(zip(scores[best].tolist(), following[best].tolist()))

    def summary(self, article: str, options: dict) -> str | None:
        """The finished text with the highest total for each word; None if no text can be finished."""
        in_article = np.zeros(len(self.words), bool)
        in_article[[self.ids[w] for w in {w.lower().rstrip(".") for w in article.split()} if w in self.ids]] = True
        end, n = self.ids[END], max(1, options["no_repeat_ngram_size"])
        # A text bars at most one word for each that it holds, and its end, so no more words are ever looked at.
        most = options["num_beams"] + options["max_length"] + 1
        ranked: dict[int, list[tuple[int, int]]] = {}
        start = (self.ids[START],)
        # Open texts, each with the runs of n words that it holds.
        running, finished = [(0, start, frozenset([start]))], []
        while running and len(finished) < options["num_beams"]:
            beams = options["num_beams"] - len(finished)
            steps = []
            for total, text, runs in running:
                if text[-1] not in ranked:
                    ranked[text[-1]] = self._ranked(text[-1], in_article, most)
                longer = ((-total - score, (*text, word), runs) for score, word in ranked[text[-1]]
                          if word != end or len(text) > options["min_length"])
                steps += islice((step for step in longer if step[1][-n:] not in runs), beams)
            running = []
            for total, text, runs in sorted(steps, key=lambda step: step[:2])[:beams]:
                if text[-1] == end or len(text) > options["max_length"]:
                    finished.append((-total, text))
                else:
                    running.append((-total, text, runs | {text[-n:]}))
        if not finished:
            return None
        _, text = min((-total / (len(text) - 1), text) for total, text in finished)
        return " ".join(self.words[i] for i in text[1:] if i != end)
