"""Document fingerprints from closed syncmers, as DataFrame expressions.

Of all runs of ``RUN`` words, the closed syncmers are those whose smallest pair of
neighbouring words is their first or their last one. Whether a run is chosen
depends on its own words only, so an edit elsewhere never moves these anchors. A
fingerprint keeps the anchors with the smallest hashes and their places: two
texts are alike if they share anchors that stand equally far apart in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.columns import let
from presswork.operators.ordering import number_rows
from presswork.session import checkpoint_dir

#: Words of a run, and anchors that a fingerprint keeps.
RUN, KEPT = 5, 64
#: Stands for a missing id; no document may have it as its own.
NO_ID = -(1 << 63)
#: Words by which places may drift between texts of which one was edited in between.
DRIFT = 16


def _from(column: str, first: int, less: int):
    """The array without its first ``first - 1`` and, in all, ``less`` elements."""
    return F.slice(column, first, F.greatest(F.size(column) - less, F.lit(0)))


def with_fingerprint(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with the text's fingerprint in a new column ``name``: its anchors' ``hashes``, and their ``places``.

    A text with fewer words than a run, or null, has one anchor: its own hash.
    Texts that are equal have equal fingerprints.
    """
    others = [F.col(f"`{c}`") for c in docs.columns]
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(*others, F.transform(F.split(text, r"[ \t-\r]+"), lambda w: F.xxhash64(w)).alias("_words"))
    pairs = words.select(*others, F.zip_with(_from("_words", 1, 1), _from("_words", 2, 1), lambda a, b: F.xxhash64(a, b)).alias("_pairs"))
    twos = pairs.select(*others, "_pairs", F.zip_with(_from("_pairs", 1, 1), _from("_pairs", 2, 1), lambda a, b: F.least(a, b)).alias("_twos"))
    lows = twos.select(*others, "_pairs", F.zip_with(_from("_twos", 1, 2), _from("_twos", 3, 2), lambda a, b: F.least(a, b)).alias("_lows"))

    def anchor(low, i):
        first, middle, last = (F.get("_pairs", i + n) for n in (0, 2, RUN - 2))
        return F.when((first == low) | (last == low), _anchor(F.xxhash64(first, middle, last), i))

    found = lows.select(*others, F.sort_array(F.array_compact(F.transform("_lows", anchor))).alias("_anchors"))
    # Repeats go before the cut: a phrase that returns often would otherwise take the places of other anchors.
    once = F.filter("_anchors", lambda a, i: (i == 0) | (a["hash"] != F.get("_anchors", i - 1)["hash"]))
    own = F.array(_anchor(F.xxhash64(text), F.lit(0)))
    kept = found.select(*others, F.when(F.size("_anchors") > 0, F.slice(once, 1, KEPT)).otherwise(own).alias("_kept"))
    return kept.select(*others, F.struct(F.col("_kept")["hash"].alias("hashes"), F.col("_kept")["place"].alias("places")).alias(name))


def _anchor(own_hash, place):
    return F.struct(own_hash.alias("hash"), place.alias("place"))


def likeness(one: str, other: str):
    """Column from 0 to 1: the share of the smallest anchors of both fingerprints that both have, in like places."""
    one, other = F.col(one), F.col(other)

    def compare(h):
        smallest = F.slice(F.array_sort(F.array_union(h["one"], h["other"])), 1, KEPT)
        return let(F.struct(h["other"].alias("other"), F.size(smallest).alias("n"), F.array_max(smallest).alias("top")), share)

    def share(h):
        at = lambda a: F.when(a <= h["top"], F.array_position(h["other"], a).cast("int"))
        met = F.transform(one["hashes"], lambda a, i: F.struct(F.get(one["places"], i).alias("here"), at(a).alias("at")))
        shifts = F.transform(F.filter(met, lambda m: m["at"] > 0), lambda m: F.get(other["places"], m["at"] - 1) - m["here"])
        return let(shifts, most_alike) / h["n"]

    def most_alike(shifts):
        near = F.transform(shifts, lambda s: F.size(F.filter(shifts, lambda x: F.abs(x - s) <= DRIFT)))
        return F.coalesce(F.array_max(near), F.lit(0))

    return let(F.struct(one["hashes"].alias("one"), other["hashes"].alias("other")), compare)


def written(fingerprint: str):
    """Column: the fingerprint as text, for each anchor 16 hex digits of its hash and 8 of its place."""
    digits = lambda x, n: F.lpad(F.hex(x), n, "0")
    anchors = F.col(fingerprint)
    return F.lower(F.array_join(F.zip_with(anchors["hashes"], anchors["places"], lambda h, p: F.concat(digits(h, 16), digits(p, 8))), ""))


def neighbours(docs: DataFrame) -> DataFrame:
    """``docs`` (row_id, text_key, n_chars) -> (row_id, text_key, next_id, next_key, need).

    The next document is the one with the next smaller id, after the last one the
    first; ``need`` is a third of the document's length. Repeated rows count once.
    """
    ordered = number_rows(docs.distinct(), [F.col("row_id").desc(), "text_key"], name="place").checkpoint(eager=True)
    after = F.when(F.col("place") == F.lit(ordered.count()), F.lit(1)).otherwise(F.col("place") + 1)
    follower = ordered.select("place", F.col("row_id").alias("next_id"), F.col("text_key").alias("next_key"))
    return (ordered.select("row_id", "text_key", F.floor(F.col("n_chars") / 3).cast("int").alias("need"), after.alias("place"))
            .join(follower, "place").drop("place"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) -> fingerprints of each text and of an edited one, one row for each row.

    The edited text has its last third replaced by the start of the next document in
    descending order of ids (null ids come last, and equal ids go by a hash of their
    texts). ``near_edited`` and ``near_next`` are the likeness to the edited text and to the
    next document. Null texts count as empty.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("row_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    links = neighbours(keyed.select("row_id", "text_key", F.length("text").alias("n_chars")))
    # Dealt out once: the texts are read as followers, then as the documents themselves.
    dealt = keyed.select("row_id", "text_key", "text").repartition("row_id", "text_key")
    followers = dealt.select(F.col("row_id").alias("next_id"), F.col("text_key").alias("next_key"), "text").join(links, ["next_id", "next_key"])
    starts = (with_fingerprint(followers, "text", "next_print")
              .select("row_id", "text_key", "need", F.left("text", F.col("need")).alias("start"), "next_print")
              .dropDuplicates(["row_id", "text_key"]))
    both = dealt.join(starts, ["row_id", "text_key"]).select(
        F.when(F.col("row_id") != NO_ID, F.col("row_id")).alias("doc_id"), "text", "next_print", "need", "start")
    edited = F.concat(F.left("text", F.length("text") - F.col("need")), "start")
    own = with_fingerprint(both, "text", "print").select(
        "doc_id", F.length("text").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    marked = with_fingerprint(own, "edited", "edited_print")
    return marked.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         written("print").alias("fingerprint"), written("edited_print").alias("edited_fingerprint"),
                         likeness("print", "edited_print").alias("near_edited"), likeness("print", "next_print").alias("near_next"))
