"""Crawl-attempt runs: abandon a section at its k-th failure in a row, and the
longest failure run per group.

A section's attempts are not gathered into one window task (one section may
hold a large share of all attempts). Positions within the section come from
range-partitioned numbering; a failed row at position p then emits the keys
p .. p+k-1, and a key reached by k failed rows closes k consecutive failures.
Runs are gaps-and-islands: for failed rows, position minus failure rank is
constant along a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.operators.ordering import number_rows
from presswork.session import broadcast_summary

# Cut-offs hold one row per group; beyond this many they are joined by shuffle.
MAX_BROADCAST_GROUPS = 200_000

SECTION = ["category", "sub_category"]
MAX_CONSECUTIVE_FAILURES = 3


def is_failure(ok: Column) -> Column:
    """An attempt fails unless its outcome is known to be ok."""
    return ~F.coalesce(ok, F.lit(False))


def cutoff_positions(numbered: DataFrame, group: Sequence[str], k: int) -> DataFrame:
    """Per group, the position of the first attempt completing ``k`` failures in
    a row (groups that never trip are absent). ``numbered`` carries ``_p`` and
    ``_failed``. The result has one row per group and is broadcast behind a
    row-count check, so joining it back never shuffles the attempts by group."""
    group = list(group)
    hits = (numbered.where("_failed")
            .select(*group, F.explode(F.sequence(F.col("_p"), F.col("_p") + (k - 1))).alias("_t"))
            .groupBy(*group, "_t").count()
            .where(F.col("count") == k))
    return broadcast_summary(hits.groupBy(*group).agg(F.min("_t").alias("_cut")), MAX_BROADCAST_GROUPS)


def failure_cutoff(attempts: DataFrame, k: int = MAX_CONSECUTIVE_FAILURES,
                   group: Sequence[str] = SECTION) -> DataFrame:
    """Each group's attempts up to and including the one that completes ``k``
    consecutive failures in attempt_id order; all attempts when that never
    happens."""
    group = list(group)
    rows = attempts.withColumn("_failed", is_failure(F.col("ok")))
    numbered = number_rows(rows, ["attempt_id"], within=group, name="_p")
    cut = cutoff_positions(numbered, group, k)
    kept = (numbered.join(cut, group, "left")
            .where(F.col("_cut").isNull() | (F.col("_p") <= F.col("_cut"))))
    return kept.drop("_p", "_cut", "_failed")


def section_status(attempts: DataFrame, k: int = MAX_CONSECUTIVE_FAILURES,
                   group: Sequence[str] = SECTION) -> DataFrame:
    """Per group: attempts, abandoned_at (attempt_id completing k failures in a
    row, or null) and kept (attempts up to abandoned_at, or all)."""
    group = list(group)
    rows = attempts.withColumn("_failed", is_failure(F.col("ok")))
    numbered = number_rows(rows, ["attempt_id"], within=group, name="_p")
    cut = cutoff_positions(numbered, group, k)
    joined = numbered.join(cut, group, "left")
    return (joined.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.min(F.when(F.col("_p") == F.col("_cut"), F.col("attempt_id"))).alias("abandoned_at"),
                 F.count_if(F.col("_cut").isNull() | (F.col("_p") <= F.col("_cut"))).alias("kept")))


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per (category, sub_category, kind): attempts, ok, failed, unknown and the
    longest run of consecutive non-ok attempts in attempt_id order."""
    group = ["category", "sub_category", "kind"]
    counts = attempts.groupBy(*group).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ok")).alias("ok"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok").isNull()).alias("unknown"))
    numbered = number_rows(attempts.withColumn("_failed", is_failure(F.col("ok"))),
                           ["attempt_id"], within=group, name="_p")
    failed = number_rows(numbered.where("_failed"), ["attempt_id"], within=group, name="_q")
    runs = (failed.groupBy(*group, (F.col("_p") - F.col("_q")).alias("_island"))
            .agg(F.count(F.lit(1)).alias("_len"))
            .groupBy(*group).agg(F.max("_len").alias("longest_run")))
    return (counts.join(runs, group, "left")
            .select(*group, "attempts", "ok", "failed", "unknown",
                    F.coalesce("longest_run", F.lit(0)).cast("bigint").alias("longest_run")))
