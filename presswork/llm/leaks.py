"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: every number, name and unit is a typed slot, and all
other words are in lower case. Windows of the documents' templates are looked up
among those of the benchmark. Where they agree, the slots tell a question from a
chance likeness: each value of the benchmark must stand for one value
throughout the passage, and windows where it does not are not counted. Equal
numbers of different things (2 pens, 2 dollars) may change apart from each other.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm.columns import unused_name
from presswork.session import broadcast_bounded, broadcast_summary, checkpoint_dir

#: Words of a window, and how many of them must not be slots.
WIDTH, LITERALS = 8, 4
#: Documents are first searched for shorter windows at every ``STRIDE``-th word only.
#: As all places of the benchmark are filed, each full window holds one of these.
STRIDE = 4
#: Share of an item's windows that a document must hold.
COVERAGE = 0.3
#: Items with fewer words say too little to be searched for.
SHORTEST = 3
UNITS = ["mm", "cm", "km", "kg", "mg", "ml", "metres", "meters", "kilometres", "kilometers", "miles", "feet", "inches",
         "grams", "kilograms", "pounds", "litres", "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "dollars", "euros", "cents", "percent", "degrees"]
#: The slots, which take part in no ordinary word: names, units, and any number.
NAME, UNIT, NUMBER = "\u02b9", "\u02ba", "0"
#: Stands for a point or comma inside a number. It is a letter, so the number stays one word.
POINT = "\u02ec"
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def whole_numbers(text):
    """The text with ``POINT`` for each point or comma between two digits."""
    return F.regexp_replace(text, r"[.,](?<=[0-9].)(?=[0-9])", POINT)


def words(text):
    """The text's words and numbers in order, without empty ones at either end."""
    return F.split(F.regexp_replace(text, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""), BETWEEN_WORDS)


def template(text):
    """The text with typed slots: names (all words with a capital, also where a sentence begins), units after a number, numbers."""
    named = F.regexp_replace(text, r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}[\p{L}\p{N}]*+", NAME)
    measured = F.regexp_replace(named, rf"([0-9])\s++(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"$1 {UNIT}")
    return F.lower(F.regexp_replace(measured, f"[0-9][0-9{POINT}]*", NUMBER))


def _is_slot(word):
    return word.isin(NAME, UNIT) | word.startswith(NUMBER)


def _is_plain(word):
    return (word != "") & ~_is_slot(word)


def _starts(shape: str, width, stride: int = 1):
    """Where (from 1) every ``stride``-th window of ``width`` words begins."""
    return F.when(F.size(shape) >= width, F.sequence(F.lit(1), F.size(shape) - width + 1, F.lit(stride))).otherwise(
        F.array().cast("array<int>"))


def _hashes(shape: str, width, stride: int = 1):
    return F.transform(_starts(shape, width, stride), lambda i: F.xxhash64(F.slice(shape, i, width)))


def _widths(windows: DataFrame) -> list[int]:
    return sorted(r.width for r in windows.select("width").distinct().collect())


def _shaped_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, asked, shape, width, starts): the words, and where windows with ``LITERALS`` plain words begin.

    An item shorter than ``WIDTH`` is one window of its own length.
    """
    items = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
             .select("item_id", whole_numbers(F.col("text")).alias("text"))
             .select("item_id", words(F.col("text")).alias("asked"), words(template(F.col("text"))).alias("shape"))
             .withColumn("width", F.least(F.size("shape"), F.lit(WIDTH))))
    literal = lambda i: F.size(F.filter(F.slice("shape", i, F.col("width")), _is_plain)) >= LITERALS
    return items.withColumn("starts", F.filter(_starts("shape", F.col("width")), literal))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, verbatim) for each benchmark item that a document holds.

    ``coverage`` is the share of the item's windows found in the document, in
    passages whose slots are filled consistently; ``verbatim`` tells whether all slots
    have the benchmark's values. Items are also found by their exact words in any case and
    layout, if a text holds all of them. Items of numbers only, or of fewer than ``SHORTEST``
    words, are not searched for, and null and empty
    texts hold nothing. Repeated documents are reported once for each id; other
    columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = (docs.where(F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"), whole_numbers(F.col(text_col)).alias("text"))
             .withColumn("text_key", F.xxhash64("text")))
    items = _shaped_items(benchmark)
    index = items.select("item_id", "width", F.inline(F.transform("starts", lambda i: F.struct(
        (i - 1).alias("item_place"), F.xxhash64(F.slice("shape", i, F.col("width"))).alias("window")))))
    small = index.where(F.col("width") < WIDTH)
    widths, part = _widths(small), WIDTH - STRIDE + 1
    spelled = items.withColumn("asked", F.transform("asked", F.lower))
    sought = (items.select(F.explode(_hashes("shape", part)).alias("window")).union(small.select("window"))
              .union(spelled.select(F.explode(_hashes("asked", part)))).distinct())
    shaped = keyed.select("text_key", F.split(template(F.col("text")), BETWEEN_WORDS).alias("shape"),
                          F.split(F.lower("text"), BETWEEN_WORDS).alias("given"))
    looked_up = F.concat(_hashes("shape", part, STRIDE), _hashes("given", part, STRIDE), *(_hashes("shape", w) for w in widths))
    maybe = (shaped.select("text_key", F.explode(looked_up).alias("window"))
             .join(broadcast_bounded(sought), "window", "left_semi").select("text_key").distinct())
    near = keyed.join(broadcast_summary(maybe), "text_key", "left_semi")
    texts = (near.groupBy("text_key").agg(F.first("text").alias("text"))
             .select("text_key", words(F.col("text")).alias("given"), words(template(F.col("text"))).alias("shape")))
    scored = _score(texts, items, index, [*widths, WIDTH]).where(F.col("coverage") >= coverage)
    found = near.select("doc_id", "text_key").distinct().join(scored, "text_key")
    few = (F.col("width") < WIDTH) | (F.size("starts") == 0)
    worded = spelled.where(F.exists("asked", lambda w: w.rlike("^[^0-9]")) & (F.size("shape") >= SHORTEST))
    found = found.unionByName(_word_for_word(near, worded.where(~few), [WIDTH]))
    if few_widths := _widths(worded.where(few)):
        found = found.unionByName(_word_for_word(keyed, worded.where(few), few_widths))
    found = (found.groupBy("doc_id", "text_key", "item_id")
             .agg(F.max("coverage").alias("coverage"), F.every("verbatim").alias("verbatim")))
    return found.select("doc_id", "item_id", "coverage", "verbatim")


def _word_for_word(keyed: DataFrame, items: DataFrame, widths: list[int]) -> DataFrame:
    """(doc_id, text_key, item_id, coverage, verbatim) of texts that hold every window of an item's exact words,
    which ``asked`` has in lower case."""
    index = items.select("item_id", F.posexplode(_hashes("asked", F.col("width"))).alias("item_place", "window"))
    sizes = index.groupBy("item_id").agg(F.countDistinct("item_place").alias("item_windows"))
    given = keyed.select("doc_id", "text_key", words(F.lower("text")).alias("given"))
    return (given.select("doc_id", "text_key", F.explode(F.concat(*(_hashes("given", w) for w in widths))).alias("window"))
            .join(broadcast_bounded(index), "window").groupBy("doc_id", "text_key", "item_id")
            .agg(F.size(F.collect_set("item_place")).alias("found"))
            .join(sizes, "item_id").where("found = item_windows")
            .select("doc_id", "text_key", "item_id", F.lit(1.0).alias("coverage"), F.lit(True).alias("verbatim")))


def _score(texts: DataFrame, items: DataFrame, index: DataFrame, widths: list[int]) -> DataFrame:
    """(text_key, item_id, coverage, verbatim) of texts that share whole windows with an item."""
    placed = F.flatten(F.array(*(F.transform(_hashes("shape", w), lambda h, i: F.struct(i.alias("place"), h.alias("window")))
                                 for w in widths)))
    passages = (texts.select("text_key", F.inline(placed)).join(broadcast_bounded(index), "window")
                .groupBy("text_key", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
                .agg(F.collect_set("item_place").alias("places")))
    sizes = index.groupBy("item_id").agg(F.countDistinct("item_place").alias("item_windows"))
    asked = items.groupBy("item_id").agg(*(F.first(c).alias(name) for c, name in
                                           (("asked", "asked"), ("shape", "item_shape"), ("width", "width"))))
    slots = (passages.join(texts.select("text_key", "given"), "text_key").join(asked, "item_id")
             .select("text_key", "item_id", "width", "places", _filled_slots().alias("slots")))
    clashing = F.filter("slots", lambda s: F.exists("slots", lambda x: (x["value"] == s["value"]) & (x["given"] != s["given"])))
    clear = F.filter("places", lambda p: ~F.exists("clashes", lambda at: at.between(p + 1, p + F.col("width"))))
    consistent = (slots.withColumn("clashes", F.transform(clashing, lambda s: s["at"]))
                  .select("text_key", "item_id", "slots", clear.alias("places")).where(F.size("places") > 0))
    return (consistent.groupBy("text_key", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("found"),
                 F.every(F.forall("slots", lambda s: s["value"]["asked"] == s["given"])).alias("verbatim"))
            .join(sizes, "item_id")
            .select("text_key", "item_id", (F.col("found") / F.col("item_windows")).alias("coverage"), "verbatim"))


def _filled_slots():
    """(at, value, given) of the slots that a passage's windows cover; a number's value includes the word after it."""
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p + 1, p + F.col("width")))))
    slots = F.filter(covered, lambda i: _is_slot(F.element_at("item_shape", i)))
    counted = lambda i: F.when(F.element_at("item_shape", i).startswith(NUMBER), F.lower(F.get("asked", i)))
    return F.transform(slots, lambda i: F.struct(
        i.alias("at"),
        F.struct(F.lower(F.element_at("asked", i)).alias("asked"), F.coalesce(counted(i), F.lit("")).alias("counted")).alias("value"),
        F.lower(F.element_at("given", (i + F.col("shift")).cast("int"))).alias("given")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; columns stay as they are."""
    key = unused_name(docs, "text_key")
    marked = docs.withColumn(key, F.xxhash64("text"))
    leaks = find_leaks(docs.select(F.xxhash64("text").alias("doc_id"), "text"), benchmark)
    return marked.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)
