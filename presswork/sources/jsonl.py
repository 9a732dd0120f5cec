"""JSON-lines inputs: strict and lenient parsing of raw lines, rejects and the
article and training-pair schemas.

Raw lines arrive as a table (``line_id``, optional ``shard``, ``line``) so that
line order is a column. ``read_lines`` builds such a table from JSONL files,
recovering line order from (file, split offset, row in split) captured at the
scan, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ARTICLE_FIELDS = ("category string, sub_category string, url string, title string, "
                  "description string, content string, date string, words int")
PAIR_FIELDS = "article string, summary string"
# A field that only the mark after each line has.
_MARK = "_after_the_line"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file, folder or glob) matches anything."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def is_blank(line: Column) -> Column:
    """Empty or only (Unicode) whitespace."""
    return line.rlike(r"(?U)^\s*$")


def parse_lines(lines: DataFrame, fields: str, line: str = "line") -> DataFrame:
    """Add ``_blank``, ``_bad`` (not one JSON object) and the parsed ``fields``.

    The line is read as the first element of a JSON array whose second one is a
    mark: text after the object, or a second object, spoils the array or moves
    the mark. Fields are read as text and then cast, so a value of another type
    becomes null and leaves the rest of the record as it is.
    """
    typed = [f.strip().split(" ") for f in fields.split(",")]
    record = ",".join(f"{name}:string" for name, _ in typed)
    framed = F.concat(F.lit("["), F.col(line), F.lit(f',{{"{_MARK}":"1"}}]'))
    parsed = F.from_json(framed, f"array<struct<{record},{_MARK}:string>>", {"allowSingleQuotes": "false"})
    blank = is_blank(F.col(line))
    one = (F.size("_p") == 2) & F.get("_p", F.lit(1))[_MARK].isNotNull() & F.col(line).rlike(r"^\s*\{")
    out = (lines.withColumn("_p", parsed).withColumn("_blank", blank)
           .withColumn("_bad", ~F.col("_blank") & ~F.coalesce(one, F.lit(False))))
    return out.select(*lines.columns, "_blank", "_bad", *[
        F.get("_p", F.lit(0))[name].try_cast(kind).alias(name) for name, kind in typed])


def lenient(lines: DataFrame, fields: str = ARTICLE_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejects): blank lines skipped, unparseable lines set aside with
    their line_id and raw text."""
    parsed = parse_lines(lines, fields)
    good = parsed.where(~F.col("_blank") & ~F.col("_bad")).drop("_blank", "_bad", "line")
    rejects = parsed.where(F.col("_bad")).select("line_id", "line")
    return good, rejects


@dataclass(frozen=True)
class LenientRead:
    """What a lenient read found: the good ``rows``, the ``rejects`` (line_id, shard, line), and how many lines
    were good, rejected and blank."""

    rows: DataFrame
    rejects: DataFrame
    counts: dict[str, int]


def store_lenient(lines: DataFrame, folder: str, fields: str = ARTICLE_FIELDS) -> LenientRead:
    """``lenient``, with rows and rejects written to the new ``folder``, and counted, in one pass over the lines."""
    spark, seen = lines.sparkSession, Observation()
    parsed = parse_lines(lines, fields)
    kinds = {"good": ~F.col("_blank") & ~F.col("_bad"), "rejected": F.col("_bad"), "blank": F.col("_blank")}
    watched = parsed.observe(seen, *[F.count_if(test).alias(kind) for kind, test in kinds.items()])
    kept = watched.where(~F.col("_blank")).withColumn("line", F.when(F.col("_bad"), F.col("line")))
    kept.drop("_blank").write.partitionBy("_bad").parquet(folder)
    written = spark.read.schema(kept.drop("_blank").schema).parquet(folder)
    return LenientRead(written.where("NOT _bad").drop("_bad", "line"),
                       written.where("_bad").select(*[c for c in lines.columns if c != "_bad"]), seen.get)


def strict(lines: DataFrame, fields: str = ARTICLE_FIELDS) -> DataFrame:
    """All lines of the shards that parse throughout, with ``failed`` false.

    A shard with a blank or malformed line gives one row instead: ``failed`` true, the
    first such ``line_id``, and null fields.
    """
    parsed = parse_lines(lines, fields)
    broken = parsed.where(F.col("_blank") | F.col("_bad")).groupBy("shard").agg(F.min("line_id").alias("line_id"))
    shard = F.col("shard").eqNullSafe(F.col("_shard"))
    whole = parsed.join(broken.select(F.col("shard").alias("_shard")), shard, "left_anti")
    return (whole.drop("_blank", "_bad", "line").withColumn("failed", F.lit(False))
            .unionByName(broken.withColumn("failed", F.lit(True)), allowMissingColumns=True))


def usable_pairs(lines: DataFrame) -> DataFrame:
    """Parsed training lines with both article and summary present and non-null."""
    good, _ = lenient(lines, PAIR_FIELDS)
    return good.where(F.col("article").isNotNull() & F.col("summary").isNotNull())


def line_reasons(lines: DataFrame, fields: str, required: list[str], source: str) -> DataFrame:
    """(source, line_id, reason, line) of every line; ``reason`` tells why it can't be used, and is null if it can."""
    parsed = parse_lines(lines, fields)
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    reason = (F.when(F.col("_blank"), "blank")
              .when(F.col("_bad"), "malformed")
              .when(~complete, "incomplete"))
    return parsed.select(F.lit(source).alias("source"), "line_id", reason.alias("reason"), "line")


def read_lines(spark: SparkSession, path: str | Sequence[str], shard_pattern: str = r"_([^_/]+)\.jsonl$") -> DataFrame:
    """Raw lines of JSONL files as (line_id, shard, line); a missing path gives
    an empty table. ``line_id`` follows the order of the paths, file names, and lines within each
    file; ``shard`` is taken from the file's path (``{prefix}_{category}.jsonl``)."""
    from presswork.operators.ordering import number_rows

    paths = [p for p in ([path] if isinstance(path, str) else path) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "line_id bigint, shard string, line string")
    # Each path is read by itself, so that rows know which one they come from.
    raw = reduce(DataFrame.unionByName, [
        spark.read.text(p, lineSep="\n", recursiveFileLookup=True)
        .select(F.lit(i).alias("_p"), F.col("value").alias("line"),
                F.col("_metadata.file_path").alias("_f"),
                F.col("_metadata.file_block_start").alias("_b"),
                F.monotonically_increasing_id().alias("_m")) for i, p in enumerate(paths)])
    numbered = number_rows(raw, ["_p", "_f", "_b", "_m"], name="line_id")
    return numbered.select("line_id", F.regexp_extract("_f", shard_pattern, 1).alias("shard"), "line")
