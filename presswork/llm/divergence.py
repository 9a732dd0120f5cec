"""How the sources of a language differ in their vocabulary.

Every source gives every common term of its language a smoothed share in billionths.
Two sources are as far apart as their shares differ over all terms. What is typical of
a source are the terms whose share exceeds the language's most.

That excess can't be smaller for a term that a source has more often, that its language
has less often, and that sorts earlier on ties. So a term that ``top`` others beat in all
three is never among the first ``top``: each partition keeps only its skyband of terms that
fewer others dominate, skybands of skybands are merged, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.llm.words import byte_kinds, cut, slices
from presswork.session import broadcast_bounded, checkpoint_dir, ship_package

#: Terms are runs of letters: A-Z, a-z and everything beyond ASCII.
KINDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalpha()))
SMOOTHING, SCALE = 5, 1_000_000_000
#: Sources, over all languages, whose totals are broadcast at most.
MAX_BROADCAST = 200_000
GROUP = ["lang", "source"]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts (lang, source, term, n, docs) of texts."""
    for batch in batches:
        for part in slices(batch):
            words = cut(part.column("text"), KINDS)
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], GROUP)
            kinds = {g: i for i, g in enumerate(dict.fromkeys(zip(*(groups.field(i).to_pylist() for i in (0, 1)))))}
            of_row = np.array([kinds[g] for g in zip(*(groups.field(i).to_pylist() for i in (0, 1)))], np.int64)
            size = max(1, len(words.spellings))
            in_docs, places = np.unique(words.rows * size + words.codes, return_inverse=True)
            times = np.bincount(places, minlength=len(in_docs))
            keys, places = np.unique(of_row[in_docs // size] * size + in_docs % size, return_inverse=True)
            names = list(kinds)
            group = pa.array(keys // size)
            yield pa.record_batch({
                "lang": pc.take(pa.array([g[0] for g in names], pa.string()), group),
                "source": pc.take(pa.array([g[1] for g in names], pa.string()), group),
                "term": pc.take(words.spellings, pa.array(keys % size)),
                "n": pa.array(np.bincount(places, times, len(keys)).astype(np.int64)),
                "docs": pa.array(np.bincount(places, minlength=len(keys)).astype(np.int64))})


def common_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``docs`` (lang, source, text), without nulls -> (lang, term, lang_n, sources: [(source, n)])
    of the terms in ``least_docs`` documents of their language or more."""
    counts = (docs.mapInArrow(_term_counts, "lang string, source string, term string, n bigint, docs bigint")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
                                                 F.collect_list(F.struct("source", "n")).alias("sources"))
    return by_term.where(F.col("docs") >= least_docs).drop("docs")


def share(n: Column, total: Column) -> Column:
    """Smoothed share in billionths, where ``total`` counts the smoothing of all terms too. Exact at any size."""
    wide = (n.cast("decimal(38,0)") + SMOOTHING) * F.lit(SCALE).cast("decimal(12,0)")
    return F.lit(1) + F.call_function("div", wide, F.greatest(total, F.lit(1)).cast("decimal(38,0)"))


def skyband(group_n: np.ndarray, lang_n: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """Indices of the terms that fewer than ``k`` others dominate: no rarer in the group, no more
    frequent in the language, and earlier in ``place``."""
    order = np.lexsort((place, lang_n, -group_n))
    kept = np.empty(0, np.int64)
    for begin in range(0, len(order), 256):
        block = order[begin:begin + 256]
        # Whoever is dominated at all by k terms is dominated by k that were kept.
        rivals = np.append(kept, block)
        beaten = ((group_n[rivals] >= group_n[block, None]) & (lang_n[rivals] <= lang_n[block, None])
                  & (place[rivals] < place[block, None])).sum(axis=1)
        kept = np.append(kept, block[beaten < k])
    return kept


def _skybands(k: int):
    """Keeps the skyband of each group in a partition that is sorted by group."""
    def trim(rows: pa.Table) -> pa.Table:
        place = pc.rank(rows["term"].combine_chunks()).to_numpy().astype(np.int64)
        return rows.take(pa.array(skyband(rows["group_n"].to_numpy(), rows["lang_n"].to_numpy(), place, k)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, source = (batch.column(c).to_pylist() for c in GROUP)
            bounds = [0, *(i for i in range(1, len(lang)) if (lang[i], source[i]) != (lang[i - 1], source[i - 1])), len(lang)]
            for begin, end in zip(bounds, bounds[1:]):
                rows = pa.Table.from_batches([batch.slice(begin, end - begin)])
                if held is not None and (held["lang"][0], held["source"][0]) == (rows["lang"][0], rows["source"][0]):
                    rows = pa.concat_tables([held, rows])
                elif held is not None:
                    yield from held.to_batches()
                held = trim(rows)
        if held is not None:
            yield from held.to_batches()

    return keep


def typical_terms(terms: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Per group the ``top`` terms by how far its share exceeds the language's: lang, source, item, value, rank."""
    rows = terms.select("lang", F.explode("sources").alias("s"), "term", "lang_n").select(
        "lang", "s.source", "term", F.col("s.n").alias("group_n"), "lang_n")
    schema = "lang string, source string, term string, group_n bigint, lang_n bigint"
    local = rows.sortWithinPartitions(*GROUP).mapInArrow(_skybands(top), schema)
    merged = local.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(_skybands(top), schema)
    excess = share(F.col("group_n"), F.col("group_total")) - share(F.col("lang_n"), F.col("lang_total"))
    valued = merged.join(totals, GROUP).select(*GROUP, F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    return _ranked(valued).where(F.col("rank") <= top)


def _ranked(valued: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return valued.withColumn("rank", F.row_number().over(order))


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums (lang, a, b, value) of how far the shares of sources ``a`` < ``b`` (places) differ.

    A row has a term's shares (``places``, ``shares``) in the sources that use it, and
    ``rest``, the share that each source of the language gives to a term it never uses.
    """
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            own = batch.filter(pa.array([x == lang for x in langs]))
            rest = np.array(own.column("rest")[0].as_py(), np.int64)
            step = max(1, (1 << 21) // len(rest))  # rows whose dense shares take about 16 MB
            for begin in range(0, len(own), step):
                part = own.slice(begin, step)
                places = part.column("places")
                dense = np.tile(rest, (len(part), 1))
                dense[pc.list_parent_indices(places).to_numpy(), places.flatten().to_numpy()] = part.column("shares").flatten().to_numpy()
                for a in range(len(rest) - 1):
                    value = np.abs(dense[:, a + 1:] - dense[:, a:a + 1]).sum(axis=0)
                    yield pa.record_batch({"lang": pa.array([lang] * len(value), pa.string()), "a": pa.array(np.full(len(value), a, np.int32)),
                                           "b": pa.array(np.arange(a + 1, len(rest), dtype=np.int32)), "value": pa.array(value)})


def source_distances(terms: DataFrame, totals: DataFrame) -> DataFrame:
    """Every two sources of a language, each way, by how far their shares differ: lang, source, item, value, rank."""
    place = Window.partitionBy("lang").orderBy("source")
    numbered = totals.withColumn("place", F.row_number().over(place) - 1).withColumn("rest", share(F.lit(0), F.col("group_total")))
    by_lang = numbered.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "source", "group_total", "rest"))).alias("all"))
    lookup = by_lang.select("lang", F.map_from_arrays("all.source", "all").alias("known"), F.col("all.rest").alias("rest"))
    few = totals.limit(MAX_BROADCAST + 1).count() <= MAX_BROADCAST
    used = terms.join(F.broadcast(lookup) if few else lookup, "lang").select(
        "lang", "rest", F.transform("sources", lambda s: F.col("known")[s["source"]]["place"]).alias("places"),
        F.transform("sources", lambda s: share(s["n"], F.col("known")[s["source"]]["group_total"])).alias("shares"))
    sums = used.mapInArrow(_distances, "lang string, a int, b int, value bigint").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one, other = numbered.select("lang", "source", F.col("place").alias("p")), numbered.select("lang", F.col("source").alias("item"), F.col("place").alias("q"))
    pairs = one.join(other, "lang").where("p <> q").select("*", F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"))
    valued = pairs.join(sums, ["lang", "a", "b"], "left").select(*GROUP, "item", F.coalesce("value", F.lit(0)).alias("value"))
    return _ranked(valued)


def compare_sources(docs: DataFrame, top: int = 50, least_docs: int = 30) -> DataFrame:
    """``docs`` (text, lang, source) -> lang, source, part, item, value, rank.

    Part ``pair`` ranks all other sources of the language by distance, part ``term`` the
    ``top`` terms that are typical of the source. Nulls count as empty strings, repeated
    rows count again, and a source without any term still has its pairs. Values are
    exact; equal ones are ranked by item. Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")])
    terms = common_terms(texts, least_docs).checkpoint(eager=True)
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_sum"))
    sums = terms.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("group_sum"))
    smoothing = SMOOTHING * F.coalesce("kept", F.lit(0))
    totals = (texts.select(*GROUP).distinct().join(sums, GROUP, "left").join(langs, "lang", "left")
              .select(*GROUP, (F.coalesce("group_sum", F.lit(0)) + smoothing).alias("group_total"),
                      (F.coalesce("lang_sum", F.lit(0)) + smoothing).alias("lang_total")).checkpoint(eager=True))
    pairs = source_distances(terms, totals).withColumn("part", F.lit("pair"))
    typical = typical_terms(terms, broadcast_bounded(totals, MAX_BROADCAST), top).withColumn("part", F.lit("term"))
    return pairs.unionByName(typical).select(*GROUP, "part", "item", "value", "rank")
