"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def let(value, use):
    """Column ``use(value)`` that computes ``value`` once for each row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Elements that are gone through one by one; longer arrays are cut into blocks of them.
BLOCK = 64


def blocks(values):
    """Column: the array in slices of ``BLOCK`` elements."""
    def cut(v):
        parts = F.transform(F.sequence(F.lit(1), F.size(v), F.lit(BLOCK)), lambda i: F.slice(v, i, BLOCK))
        return F.when(F.size(v) > 0, parts).otherwise(F.slice(F.array(v), 1, 0))

    return let(values, cut)


def running(values, combine, zero, levels: int = 2):
    """Column: for each element of ``values``, all elements before it combined.

    ``combine`` is associative, and ``zero`` changes nothing. An aggregate copies the
    array that it builds for every element, so that long arrays take quadratic time;
    in blocks of blocks each element is copied a bounded number of times.
    """
    if not levels:
        start = F.struct(zero.alias("all"), F.slice(F.array(zero), 1, 0).alias("before"))
        return F.aggregate(values, start, lambda state, v: F.struct(
            combine(state["all"], v).alias("all"), F.concat(state["before"], F.array(state["all"])).alias("before")),
            lambda state: state["before"])

    def join(parts):
        before = running(F.transform(parts, lambda b: F.aggregate(b, zero, combine)), combine, zero, levels - 1)
        inner = F.transform(parts, lambda b: running(b, combine, zero, 0))
        return F.flatten(F.zip_with(inner, before, lambda own, earlier: F.transform(own, lambda x: combine(earlier, x))))

    return let(blocks(values), join)
