"""Arrow batches in runs of rows, for functions whose results take much more memory than their input."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose results wait in memory until they are handed on.
AT_ONCE = 4 << 20


def runs_of_rows(texts: pa.Array, *others: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """The columns in runs of rows with about ``AT_ONCE`` bytes of ``texts``, one row at least."""
    ends, begin = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + AT_ONCE, "right")))
        yield tuple(column.slice(begin, end - begin) for column in (texts, *others))
        begin = end
