"""The words of many texts at once, cut from the bytes of an Arrow column by numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut at a time; a longer text is cut on its own.
SLICE = 4 << 20
WORD, GAP, STOP = 0, 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_kinds(gaps: bytes, stops: bytes = b"") -> np.ndarray:
    """What each byte of UTF-8 text is: part of a word, between words, or the end of a piece."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(stops)] = STOP
    return kinds


@dataclass(frozen=True)
class Words:
    """Words in order: ``codes`` into the distinct ``spellings``, the row of each, and its piece (never shared by rows)."""

    codes: np.ndarray
    spellings: pa.StringArray
    rows: np.ndarray
    pieces: np.ndarray


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``SLICE`` bytes of text."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(ends):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + SLICE, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def cut(texts: pa.StringArray, kinds: np.ndarray) -> Words:
    """The words of texts without nulls, A-Z in lower case."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(bounds[0])) if size else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    kind = kinds[data]
    inside = kind == WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < size]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    letters = _LOWER[data[inside]]
    offsets = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int32)
    spelled = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    rows = np.searchsorted(bounds[1:], starts, "right")
    stops = np.cumsum(kind == STOP, dtype=np.int32)
    return Words(spelled.indices.to_numpy(zero_copy_only=False).astype(np.int64), spelled.dictionary, rows, rows + stops[starts])
