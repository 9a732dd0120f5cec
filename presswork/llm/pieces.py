"""SentencePiece ids of texts, and texts of ids, by shortest paths through a transducer.

The model compiles to weighted transitions: the normaliser writes spaces as
``▁`` and puts one in front, every piece is an arc from its characters to its id,
and a character without a piece goes through the arcs of its UTF-8 bytes. A pair
of pieces that the model's merges would have cut differently weighs infinitely
much. Composed with a text, what remains at finite weight is the model's own
segmentation.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.runs import runs_of_rows
from presswork.session import ship_package

SPACE = "▁"
#: A worker remembers the ids of this many words, and of as many that it met before them. Longer words are not remembered.
REMEMBERED, LONGEST = 200_000, 40
#: Pairs of pieces whose weights a worker remembers at a time.
WEIGHED = 400_000


@dataclass(frozen=True)
class Transducer:
    """Pieces with their merge ranks, the halves that each was merged from, and the ids of bytes."""

    path: str
    texts: list[str]
    ids: dict[str, int]
    ranks: dict[str, float]
    halves: dict[str, tuple[str, str]]
    byte_ids: list[int]
    silent: frozenset[int]


def _halves(piece: str, ranks: dict[str, float]) -> tuple[str, str] | None:
    """The two parts whose merge completes the piece when its characters are merged in rank order."""
    parts = list(piece)
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == np.inf:
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def compile_model(path: str) -> Transducer:
    """The transducer of a SentencePiece merge model with byte fallback and a plain normaliser."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize("ﬁ  a") != f"{SPACE}ﬁ{SPACE * 2}a":
        raise ValueError("the model rewrites characters; only plain normalisers are supported")
    every = range(model.get_piece_size())
    texts = [model.id_to_piece(i) for i in every]
    silent = frozenset(i for i in every if model.is_control(i) or model.is_unknown(i))
    ids = {t: i for i, t in enumerate(texts) if not (model.is_byte(i) or i in silent or model.is_unused(i))}
    ranks = {t: -model.get_score(i) for t, i in ids.items() if len(t) > 1}
    halves = {t: h for t in ranks if (h := _halves(t, ranks))}
    # A piece that merging never completes is no arc.
    ids = {t: i for t, i in ids.items() if len(t) == 1 or t in halves}
    return Transducer(path, texts, ids, ranks, halves, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], silent)


class Paths(dict):
    """Word -> its ids as 32-bit integers. ``word`` follows one space, which is not written in it."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.t = transducer
        self.before: dict[str, bytes] = {}
        # How long the longest piece is that each beginning of a piece holds from its start.
        self.starts: dict[str, int] = {}
        for piece in sorted(transducer.ids, key=len):
            reach = 0
            for n in range(1, len(piece) + 1):
                reach = n if piece[:n] in transducer.ids else reach
                self.starts[piece[:n]] = reach
        self.characters = {p for p in transducer.ids if len(p) == 1}
        self.edges: tuple[dict, dict] = ({}, {})
        self.weights: dict[int, bool] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.before.get(word)
        if found is None:
            found = self._encode(SPACE + word.replace(" ", SPACE))
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.before = dict(self)
                self.clear()
            self[word] = found
        return found

    def _encode(self, text: str) -> bytes:
        if self.characters.issuperset(text):
            return array("i", self.shortest(text)).tobytes()
        ids: list[int] = []
        for known, run in _runs(text, self.characters):
            ids += self.shortest(run) if known else [self.t.byte_ids[b] for b in run.encode("utf-8", "surrogatepass")]
        return array("i", ids).tobytes()

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """The symbols at one edge of a piece while it is merged: (symbol, rank at which it forms, and ends)."""
        known = self.edges[side].get(piece)
        if known is None:
            begin = self.t.ranks.get(piece, -np.inf)
            known = [(piece, begin, np.inf)]
            if piece in self.t.halves:
                (half, formed, _), *inner = self._edge(self.t.halves[piece][side], side)
                known += [(half, formed, begin), *inner]
            self.edges[side][piece] = known
        return known

    def finite(self, left: str, right: str) -> bool:
        """Whether merging in rank order leaves the border between the two pieces uncrossed."""
        ranks = self.t.ranks
        if left + right in ranks:
            return False
        ahead = self._edge(right, 0)
        for a, a_in, a_end in self._edge(left, 1):
            for b, b_in, b_end in ahead:
                if a + b in ranks:
                    rank = ranks[a + b]
                    # Of equal ranks the leftmost merge comes first.
                    if rank < a_end and rank <= b_end and a_in < b_end and b_in < a_end:
                        return False
        return True

    def shortest(self, text: str) -> list[int]:
        """The ids on the finite path, longest arcs tried first; a state that fails is not tried again."""
        ids, starts, weights, size = self.t.ids, self.starts, self.weights, len(text)
        path, begins, failed, at, end = [], [], set(), 0, 0
        while at < size:
            if end == 0:  # a new state: how far the longest arc reaches
                end = at + 1
                reach = starts[text[at]]
                while end < size and (longer := starts.get(text[at:end + 1])) is not None:
                    end, reach = end + 1, longer
                end = at + reach
            while end > at:
                piece = ids.get(text[at:end])
                if piece is not None and not (failed and (end, piece) in failed):
                    if not path:
                        break
                    pair = path[-1] << 32 | piece
                    finite = weights.get(pair)
                    if self._weigh(pair) if finite is None else finite:
                        break
                end -= 1
            if end > at:
                path.append(piece)
                begins.append(at)
                at, end = end, 0
            else:
                failed.add((at, path.pop()))
                at, end = begins.pop(), at - 1
        return path

    def _weigh(self, pair: int) -> bool:
        if len(self.weights) >= WEIGHED:
            self.weights.clear()
        self.weights[pair] = found = self.finite(self.t.texts[pair >> 32], self.t.texts[pair & 0xFFFFFFFF])
        return found


@functools.lru_cache(maxsize=1)
def _remembered_paths(path: str) -> list[Paths]:
    """The paths that this worker found for a model file in earlier tasks, if any."""
    return []


def _paths(transducer: Transducer) -> Paths:
    kept = _remembered_paths(transducer.path)
    if not kept:
        kept.append(Paths(transducer))
    return kept[0]


def _runs(text: str, known: set[str]) -> Iterator[tuple[bool, str]]:
    """The text in runs of characters that all have a piece, or all have none."""
    begin = 0
    for i in range(1, len(text) + 1):
        if i == len(text) or (text[i] in known) != (text[begin] in known):
            yield text[begin] in known, text[begin:i]
            begin = i


def encode_text(text: str | None, paths: Paths) -> bytes:
    if not text:
        return b""
    words = text.split(" ")
    if "" in words:
        words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
    return b"".join(map(paths.__getitem__, words))


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(e) // 4 for e in encoded]))).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(text, transducer: Transducer):
    """Column: the ids of the whole text, as the model's own library gives them; none for null and empty texts."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        paths = _paths(transducer)
        for batch in batches:
            for (texts,) in runs_of_rows(batch):
                yield _id_lists([encode_text(t.as_py(), paths) for t in texts])

    return ids(text)


def _spellings(transducer: Transducer) -> list[bytes]:
    """What each id writes."""
    written = [b"" if i in transducer.silent else t.replace(SPACE, " ").encode() for i, t in enumerate(transducer.texts)]
    for b, i in enumerate(transducer.byte_ids):
        written[i] = bytes([b])
    return written


def _spell(ids: list[int], written: list[bytes]) -> str:
    return b"".join(map(written.__getitem__, ids)).decode("utf-8", "replace")[1:]


def decode(ids, transducer: Transducer):
    """Column: the text of the ids. It is the encoded text, but for the character ``▁``, which becomes a space."""
    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        written = _spellings(transducer)
        for lists in batches:
            yield pa.array([None if x is None else _spell(x, written)
                            for x in (v.values.to_numpy().tolist() if v.is_valid else None for v in lists)], pa.string())

    return text(ids)


def encode_and_check(text, transducer: Transducer):
    """Column: (ids, exact) of the text, where ``exact`` tells whether the ids decode to it.

    Both come from one step, so that a task has one Python worker with one set of remembered paths.
    """
    @F.arrow_udf("ids array<int>, exact boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        paths, written = _paths(transducer), _spellings(transducer)
        for batch in batches:
            for (texts,) in runs_of_rows(batch):
                encoded, exact = [], []
                for t in texts:
                    encoded.append(encode_text(t.as_py(), paths))
                    exact.append(_spell(np.frombuffer(encoded[-1], "<i4").tolist(), written) == (t.as_py() or ""))
                yield pa.StructArray.from_arrays([_id_lists(encoded), pa.array(exact, pa.bool_())], ["ids", "exact"])

    return checked(text)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text) -> (doc_id, ids, n_ids, exact), one row for each row.

    ``exact`` tells whether the ids decode to the text. The model file's path defaults
    to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(docs.sparkSession)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    transducer = compile_model(path)
    encoded = docs.select("doc_id", encode_and_check(F.col("text"), transducer).alias("found"))
    return encoded.select("doc_id", "found.ids", F.size("found.ids").alias("n_ids"), "found.exact")
