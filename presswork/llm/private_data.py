"""Personal data and secrets in texts: exact formats, and candidates judged by boosted trees.

Four formats are always found: e-mail addresses, IPv4 addresses, payment cards
and phone numbers. Broad patterns then propose further spans, which may overlap;
boosted trees score them by format and context, and those above a calibrated
threshold are added. Everything that touches the texts is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.llm import boosting
from presswork.llm.columns import blocks, let, running, unused_name

# Runs are matched possessively and begin where a run begins (or the last match
# ended), so that long runs of digits or letters take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(span):
    return F.regexp_replace(span, "[^0-9]", "")


#: Kind -> pattern, the text it needs, and the check that its matches must pass.
FORMATS = {
    "email": (EMAIL, "@", lambda s: F.lit(True)),
    "ip": (IP, "[0-9]", lambda s: s.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    "card": (CARD, "[0-9]", lambda s: F.length(_digits(s)).between(13, 19) & F.call_function("luhn_check", _digits(s))),
    "phone": (PHONE, r"\+", lambda s: F.length(_digits(s)).between(9, 15)),
}
#: Broad patterns for spans that the formats above may miss.
PROPOSALS = {
    "contact": (r"(?:(?<![^\s,;<>()\"'])|\G)[^\s,;<>()\"'@]++@[^\s,;<>()\"']++", "@"),
    "number": (r"(?<![0-9])[+(]?[0-9][0-9 ()./:-]{5,28}[0-9]", "[0-9]"),
    "secret": (r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{10,}+", "[0-9]"),
}
#: Words that announce a secret or a personal number, before a sign that assigns it.
ASSIGNED = r"(?i)(?:password|passwd|pwd|token|secret|key|ssn|iban|account)[\"']?\s*[=:]\s*[\"']?$"
#: Code points of the chunks that a text is redacted in.
CHUNK = 4096
#: Documents and candidates that the trees are fitted on at most, and the precision of the added spans.
SAMPLE_DOCS, SAMPLE_SPANS, PRECISION = 20_000, 20_000, 0.95


def _matches(text, pattern: str, needs: str):
    """(start, end, span, before, after) of every match, in order; positions count code points.

    ``before`` and ``after`` are the text between neighbouring matches. A text without
    what the pattern ``needs`` is not searched.
    """
    placed = "array<struct<start:int,end:int,span:string,before:string,after:string>>"

    def place(m):
        before = F.slice(m["between"], 1, F.size(m["found"]))
        steps = F.zip_with(m["found"], before, lambda s, b: F.length(s) + F.length(b))
        rows = F.arrays_zip(running(steps, lambda a, b: a + b, F.lit(0)).alias("at"), m["found"].alias("span"), before.alias("b"),
                            F.slice(m["between"], 2, F.size(m["found"])).alias("a"))
        return F.transform(rows, lambda x: F.struct(
            (x["at"] + F.length(x["b"])).alias("start"), (x["at"] + F.length(x["b"]) + F.length(x["span"])).alias("end"),
            x["span"].alias("span"), F.right(x["b"], F.lit(24)).alias("before"), F.left(x["a"], F.lit(1)).alias("after")))

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return F.when(text.rlike(needs), let(parts, place)).otherwise(F.array().cast(placed))


def _span(kind: str, m):
    return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))


def exact_spans(text):
    """Column: array of (kind, start, end) in the four formats, by kind, then start."""
    return F.concat(*[F.transform(F.filter(_matches(text, pattern, needs), lambda m: ok(m["span"])),
                                  lambda m: _span(kind, m)) for kind, (pattern, needs, ok) in FORMATS.items()])


def _features(m):
    span, count = m["span"], lambda keep: F.length(F.regexp_replace(m["span"], f"[^{keep}]", ""))
    return F.array(
        F.length(span), count("0-9"), count("A-Za-z"), count("a-f"), count("@"), count(r"."), count(r" ()/:-"), count("A-Z"),
        F.length(F.regexp_replace(span, r"[^0-9]*[0-9]+", "#")), span.startswith("+").cast("int"),
        F.call_function("luhn_check", F.concat(F.lit("0"), _digits(span))).cast("int"), span.rlike(r"@[^@]*\.[A-Za-z]{2,}").cast("int"),
        m["before"].rlike("[=:]").cast("int"), m["before"].rlike("[\"'(]$").cast("int"), m["after"].rlike("[\"')]").cast("int"))


def candidates(text):
    """Column: array of (kind, start, end, features, assigned) that the broad patterns propose."""
    return F.concat(*[F.transform(_matches(text, pattern, needs), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), _features(m).alias("features"),
        m["before"].rlike(ASSIGNED).alias("assigned"))) for kind, (pattern, needs) in PROPOSALS.items()])


def _overlap(span, other):
    return (other["start"] < span["end"]) & (span["start"] < other["end"])


def _hull(spans):
    return F.struct(F.array_min(F.transform(spans, lambda s: s["start"])).alias("start"),
                    F.array_max(F.transform(spans, lambda s: s["end"])).alias("end"), spans.alias("inner"))


def _untouched(spans, others):
    """Column: those ``spans`` that overlap none of ``others``.

    These lie in blocks of blocks, and only blocks that a span overlaps are looked into.
    """
    tree = F.transform(blocks(F.transform(blocks(others), _hull)), _hull)
    touches = lambda span: lambda top: _overlap(span, top) & F.exists(
        top["inner"], lambda block: _overlap(span, block) & F.exists(block["inner"], lambda o: _overlap(span, o)))
    return let(tree, lambda tops: F.filter(spans, lambda s: ~F.exists(tops, touches(s))))


@dataclass(frozen=True)
class SpanModel:
    trees: list
    threshold: float


def fit(docs: DataFrame) -> SpanModel:
    """Trees fitted on the candidates of a bounded sample of ``docs`` (text).

    No labels are needed: candidates that hold a span of an exact format, or follow
    an assignment to a word such as ``password``, are positive, all others negative. The
    trees see neither test, only format and context. A quarter of the candidates sets
    the threshold. Without candidates of both kinds nothing is ever added.
    """
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20))).where(F.col("text").rlike("[0-9@]"))
    found = chosen.select(exact_spans(F.col("text")).alias("exact"), candidates(F.col("text")).alias("c"))
    negative = _untouched(F.filter("c", lambda c: ~c["assigned"]), F.col("exact"))
    marked = found.select("c", F.transform(negative, lambda c: F.struct(c["kind"], c["start"])).alias("negative"))
    rows = (marked.select(F.explode("c").alias("c"), "negative")
            .select("c.features", (~F.array_contains("negative", F.struct("c.kind", "c.start"))).cast("int").alias("y"))
            .orderBy(F.xxhash64("features"), "features", "y").limit(SAMPLE_SPANS).collect())
    x, y = np.array([r.features for r in rows], int), np.array([r.y for r in rows], int)
    if len(y) < 8 or y.min() == y.max():
        return SpanModel([], float("inf"))
    held = np.arange(len(y)) % 4 == 0
    trees = boosting.boost(x[~held], y[~held])
    return SpanModel(trees, boosting.calibrate(boosting.log_odds(trees, x[held]), y[held], PRECISION))


def mark_spans(docs: DataFrame, model: SpanModel, text_col: str, exact: str, added: str) -> DataFrame:
    """``docs`` with two more columns: the ``exact`` spans, and those ``added`` by the model,
    which touch no exact one. Null texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.withColumn(exact, exact_spans(text))
    if not model.trees:
        return marked.withColumn(added, F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    likely = F.filter(candidates(text), lambda c: boosting.score(model.trees, c["features"]) >= model.threshold)
    chosen = _untouched(likely, F.col(exact))
    return marked.withColumn(added, F.transform(chosen, lambda c: F.struct(c["kind"], c["start"], c["end"])))


def _written(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` (doc_id, text) -> per row the number of spans in each exact format, the SHA-256 of
    their list as ``kind:start:end``, and the list of all spans.
    """
    marked = mark_spans(docs.select("doc_id", "text"), model, "text", "exact", "added")
    counts = [F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in FORMATS]
    return marked.select("doc_id", *counts, F.sha2(_written(F.col("exact")), 256).alias("base_sha256"),
                         _written(F.concat("exact", "added")).alias("spans"))


def _between(chunks, start, end):
    """Column: code points ``start`` to ``end`` of a text that is given in chunks of ``CHUNK``."""
    first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
    tail = F.coalesce(F.substring(F.get(chunks, last), F.lit(1), end % CHUNK), F.lit(""))
    across = F.concat(F.substring(F.get(chunks, first), start % CHUNK + 1, F.lit(CHUNK)),
                      F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""), tail)
    return F.when(start >= end, "").when(first == last, F.substring(F.get(chunks, first), start % CHUNK + 1, end - start)).otherwise(across)


def redact(text, spans):
    """Column: the text with every span replaced by its kind in angle brackets; overlapping ones by the first's."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def write(given):
        reached = running(F.transform(given["spans"], lambda s: s["end"]), lambda a, b: F.greatest(a, b), F.lit(0))
        parts = F.zip_with(given["spans"], reached, lambda s, at: F.when(s["start"] >= at, F.concat(
            _between(given["chunks"], at, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise(""))
        last = F.array_max(F.transform(given["spans"], lambda s: s["end"]))
        return F.concat(F.array_join(parts, ""), _between(given["chunks"], last, F.length(text)))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(F.struct(by_start.alias("spans"), chunks.alias("chunks")), write)).otherwise(text)


def redact_documents(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with all found spans of ``text`` replaced; other columns and null texts stay as they are."""
    exact, added = unused_name(docs, "exact_spans"), unused_name(docs, "added_spans")
    marked = mark_spans(docs, model, "text", exact, added)
    return marked.withColumn("text", redact(F.col("text"), F.concat(exact, added))).select(*docs.columns)
