"""Global and per-group row numbering without a single-task window.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned on the sort key, sorted within partitions and
tagged with their partition and in-partition index; the lineage is then cut with
a reliable checkpoint so that the counts and the rows come from the same
materialized partitions. Per-(partition, group) counts are tiny (at most the
number of partitions plus the number of groups), so their running sums give
every row its position with one more pass and no further shuffle of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presswork.session import broadcast_summary, checkpoint_dir

# Offsets rows are (partition, group) pairs: at most partitions + groups - 1.
MAX_BROADCAST_OFFSETS = 200_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ascending ``order_by`` order, restarting for each
    value of the ``within`` columns. ``order_by`` must be a total order (end it
    with a unique key) so the numbering is deterministic.

    The result is range-partitioned and sorted by ``within`` + ``order_by``, so
    writing it keeps the order in file and partition order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    within = list(within)
    keys = [F.col(c) if isinstance(c, str) else c for c in [*within, *order_by]]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    groups = ["_part", *within]
    counts = tagged.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_row").alias("_first"))
    w = (Window.partitionBy(*within) if within else Window.partitionBy()).orderBy("_part")
    offsets = counts.select(
        *groups, "_first",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    if within:
        # Materialized once (it is tiny), then broadcast behind a row-count
        # check, so the rows keep their range partitioning and order; beyond the
        # bound the planner's shuffle join is used.
        offsets = broadcast_summary(offsets, MAX_BROADCAST_OFFSETS)
        o = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in groups], "_first", "_offset")
        cond = [tagged[c].eqNullSafe(o[f"_o_{c}"]) for c in groups]
        joined = tagged.join(o, cond, "left").drop(*[f"_o_{c}" for c in groups])
    else:
        # One row per partition: the size bound is the partition count.
        joined = tagged.join(F.broadcast(offsets), groups, "inner")
    return (joined
            .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_row", "_first", "_offset"))


def order_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    name: str = "position",
    places: DataFrame | None = None,
    in_order: bool = True,
) -> DataFrame:
    """Number wide rows as ``number_rows`` does, but shuffle them only once and
    never store them.

    Only the narrow ``within`` + ``order_by`` columns are ranked. Rows and ranks then
    meet in one shuffle. Where not all rows are to stay, ``places`` holds these columns
    of those that do, and their numbers as ``_place``. Of rows that are equal in all of
    the columns, as many stay as ``places`` has.

    The result is range-partitioned and sorted like that of ``number_rows``. That takes
    a second look at all rows to find the ranges; without ``in_order`` it is saved, and
    rows are dealt by a hash.
    """
    keys = [*within, *order_by]
    if places is None:
        places = number_rows(rows.select(*keys), order_by, within, name="_place")
    met = (rows.withColumn("_place", F.lit(None).cast("bigint"))
           .unionByName(places.select(*keys, "_place"), allowMissingColumns=True))
    rank_first = F.asc_nulls_last("_place")
    if in_order:
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        met = met.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys, rank_first)
    # Ranks stand before the rows that they belong to.
    so_far = (Window.partitionBy(*keys).orderBy(rank_first)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranks, first = F.count("_place").over(so_far), F.min("_place").over(so_far)
    return (met.withColumns({"_nth": F.count(F.lit(1)).over(so_far) - ranks, "_ranks": ranks, "_first": first})
            .where(F.col("_place").isNull() & (F.col("_nth") <= F.col("_ranks")))
            .withColumn(name, F.col("_first") + F.col("_nth") - 1)
            .drop("_place", "_nth", "_ranks", "_first"))


# Positions below this are picked with a top-k (each task keeps index + 1
# rows); beyond it the rows are numbered globally.
MAX_TOP_K = 100_000


def row_at(df: DataFrame, order_by: Sequence[str | Column], index: int, max_top: int = MAX_TOP_K) -> DataFrame:
    """The row at 0-based ``index`` in ``order_by`` order (a total order), or no
    row when there are not that many. Small positions take the ``index + 1``
    first rows with a top-k (no shuffle of the input; the window then runs over
    those bounded rows only); larger ones use ``number_rows``."""
    if index < 0:
        return df.limit(0)
    if index < max_top:
        top = df.orderBy(*order_by).limit(index + 1)
        w = Window.orderBy(*order_by)
        return top.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == index + 1).drop("_n")
    numbered = number_rows(df, order_by, name="_n")
    return numbered.where(F.col("_n") == index + 1).drop("_n")
