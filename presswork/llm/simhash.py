"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every fingerprint is filed in one table per bit mask. The masks are the
non-zero words of a binary code: give each of the 64 bits a vector of
``distance + 1`` bits and let mask ``v`` keep the bits whose vector has an odd
product with ``v``. Whatever ``distance`` bits differ, some ``v`` is orthogonal
to all their vectors, so in that table both fingerprints have the same key: no
pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.columns import unused_name
from presswork.operators.components import components
from presswork.session import broadcast_summary, checkpoint_dir, ship_package

BITS = 64
SEED = 42
#: A table entry with more fingerprints is filed again under finer masks.
CROWDED = 4096


def covering_masks(positions: list[int], distance: int) -> list[int]:
    """Masks over the given bits, of which one at least avoids any ``distance`` of them."""
    top = 1 << (distance + 1)
    code = {p: 1 + i % (top - 1) for i, p in enumerate(positions)}
    return [sum(1 << p for p, c in code.items() if (c & v).bit_count() % 2) for v in range(1, top)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _simhash(text: str | None, width: int) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - width)
    spans = zip(starts[: last + 1].tolist(), ends[min(width, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in spans], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # bounds the unpacked bits of a very long text
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text, width: int = 4):
    """Column: the signed 64-bit SimHash of the text's ``width``-word shingles, A-Z in lower case.

    A bit is set if over half of the shingles' hashes have it. A shorter text is
    one shingle; one without words, or null, has fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((_simhash(t.as_py(), width) for t in texts), pa.int64())

    return simhash(text)


def _tree(values: list[int], distance: int) -> list[tuple[int, int]]:
    """Links that connect the values just as all pairs within the distance would."""
    rest, links = np.array(values, np.int64), []
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            x = todo.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= distance
            if near.any():
                links += [(int(x), int(y)) for y in rest[near]]
                todo.extend(rest[near])
                rest = rest[~near]
    return links


def _links_within(entries: DataFrame, distance: int) -> DataFrame:
    """Links between the fingerprints of each table entry (slot, key)."""
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def tree(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for batch in groups:
            yield pa.array([[{"a": a, "b": b} for a, b in _tree(g.as_py(), distance)] for g in batch], kind)

    groups = entries.groupBy("slot", "key").agg(F.collect_list("fingerprint").alias("members"))
    return groups.select(F.explode(tree("members")).alias("link")).select("link.a", "link.b")


def _filed(fingerprints: DataFrame, slot, keys) -> DataFrame:
    """Entries (slot, key, fingerprint, shared) that two or more fingerprints share."""
    table = fingerprints.select("fingerprint", slot, F.posexplode(keys).alias("mask", "key"))
    entries = table.select((F.col("slot") * 1000 + F.col("mask")).alias("slot"), "key", "fingerprint")
    shared = F.count("*").over(Window.partitionBy("slot", "key"))
    return entries.withColumn("shared", shared).where("shared > 1")


def link_fingerprints(fingerprints: DataFrame, distance: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Distinct ``fingerprint`` rows -> links (a, b) with the same connected
    components as all pairs that differ in ``distance`` bits or fewer.

    An entry with more than ``crowded`` fingerprints is filed again under masks of
    the bits that its own mask ignores, which lose no pair either. About a quarter
    of the bits are then left free, and these bound how many fingerprints an entry
    can hold, however many documents there are.
    """
    spark = fingerprints.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    masks = covering_masks(list(range(BITS)), distance)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])
    filed = _filed(fingerprints, F.lit(0).alias("slot"), keys).checkpoint(eager=True)
    links = _links_within(filed.where(F.col("shared") <= crowded), distance)
    dense = filed.where(F.col("shared") > crowded)
    if dense.isEmpty():
        return links
    finer = [[_signed(m | f) for f in covering_masks([b for b in range(BITS) if not m >> b & 1], distance)]
             for m in masks]
    table = F.array(*[F.array(*[F.lit(f) for f in row]) for row in finer])
    again = F.transform(F.element_at(table, F.col("slot") + 1), lambda m: F.col("fingerprint").bitwiseAND(m))
    return links.unionByName(_links_within(_filed(dense, (F.col("slot") + 1).alias("slot"), again), distance))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per document: its id as ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of ``distance`` bits or fewer.

    Equal fingerprints are linked, also those of empty and null texts. Repeated rows
    stay repeated. Null ids get a component like any other row but never name one,
    unless all its ids are null. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    marked = docs.select(F.col(id_col).alias("doc_id"),
                         fingerprint(F.col(text_col), width).alias("fingerprint")).checkpoint(eager=True)
    groups = group_fingerprints(marked, distance)
    return (marked.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def group_fingerprints(marked: DataFrame, distance: int = 4) -> DataFrame:
    """``marked`` (doc_id, fingerprint) -> each distinct fingerprint's ``root`` (one for each group) and ``component_id``."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(link_fingerprints(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(least, "root").select("fingerprint", "root", "component_id")


def keep_first(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` (doc_id, text, ...) with one row of each near-duplicate group.

    It is the row with the smallest id (null ids come last), then with the smallest
    text hash; of rows that are equal in both, any one stays. Columns stay as they are.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    row, text_key = unused_name(docs, "row_key"), unused_name(docs, "text_key")
    keys = [F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias(row), F.xxhash64("text").alias(text_key)]
    prints = docs.select("doc_id", *keys, fingerprint(F.col("text"), width).alias("fingerprint")).checkpoint(eager=True)
    grouped = prints.join(group_fingerprints(prints, distance), "fingerprint").select("root", F.struct(row, text_key).alias("own"))
    best = grouped.groupBy("root").agg(F.min("own").alias("best"))
    others = grouped.join(best, "root").where("own <> best").select("own.*").distinct()
    kept = docs.select("*", *keys).join(broadcast_summary(others), [row, text_key], "left_anti")
    repeated = prints.groupBy(row, text_key).count().where("count > 1").drop("count")
    if not repeated.isEmpty():
        again = broadcast_summary(repeated)
        kept = kept.join(again, [row, text_key], "left_anti").unionByName(
            kept.join(again, [row, text_key], "left_semi").dropDuplicates([row, text_key]))
    return kept.select(*docs.columns)
