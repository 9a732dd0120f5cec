"""Interchange sinks: JSON lines, JSON array documents and spreadsheets.

Stores are folders of immutable snapshots. A replacing write adds a new
snapshot folder and readers take the latest that was committed (see ``commits``),
so an interrupted write never damages the previous content and nothing is ever
deleted. An append adds a new batch folder; readers take batches in the order in
which they were committed. Order inside a write follows the frame's sort: rows are
range-partitioned on the order key, so part files hold consecutive ranges.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators.ordering import number_rows, order_rows
from presswork.session import broadcast_summary
from presswork.sources import commits

ORDER_COL = "_order"
# Objects per JSON array document. A document is read back whole by one task,
# so with long texts (tens of kilobytes per object) pass a smaller bound.
MAX_ROWS_PER_ARRAY = 10_000


def _ordered(df: DataFrame, order_by: list[str]) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)


def new_snapshot(store: str) -> str:
    """The folder for a snapshot, which replaces what the store holds once it is written and committed."""
    return f"{store.rstrip('/')}/snapshot-{uuid.uuid4().hex}"


def new_batch(store: str) -> str:
    """The folder for rows that are added to the store once they are written and committed."""
    return f"{store.rstrip('/')}/batch-{uuid.uuid4().hex}"


def write_jsonl(df: DataFrame, store: str, order_by: list[str], presorted: bool = False) -> str:
    """Replace the store's content with ``df`` as JSON lines in ``order_by``
    order: nulls written as null, text as unescaped UTF-8. Returns the snapshot.

    ``presorted`` says that ``df`` is already range-partitioned and sorted in
    that order (as ``number_rows`` leaves it), so it is written without another
    shuffle."""
    snap = new_snapshot(store)
    (df if presorted else _ordered(df, order_by)).write.json(snap, ignoreNullFields=False)
    commits.commit(df.sparkSession, snap)
    return snap


def append_jsonl(df: DataFrame, store: str, order_by: list[str]) -> str:
    """Append ``df`` to the store as a new batch, creating the store if needed;
    earlier batches are never rewritten and nothing is deduplicated."""
    batch = new_batch(store)
    _ordered(df, order_by).write.json(batch, ignoreNullFields=False)
    commits.commit(df.sparkSession, batch)
    return batch


def scan_jsonl_store(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The store's content, its latest snapshot plus every batch added since, in no certain order."""
    paths = commits.folders(spark, store)
    return spark.read.schema(schema).json(paths) if paths else spark.createDataFrame([], schema)


def read_jsonl_store(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """``scan_jsonl_store`` with ``_order`` giving line order (batch, file, line).

    That takes a shuffle of all rows, so scan the store where order doesn't matter.
    """
    paths = commits.folders(spark, store)
    if not paths:
        return spark.createDataFrame([], f"{schema}, {ORDER_COL} bigint")
    names = F.lit([p.rsplit("/", 1)[-1] for p in paths])
    folder = F.regexp_extract("_metadata.file_path", r"/((?:snapshot|batch)-[^/]+)/", 1)
    raw = (spark.read.schema(schema).json(paths)
           .withColumn("_p", F.array_position(names, folder))
           .withColumn("_f", F.col("_metadata.file_path"))
           .withColumn("_b", F.col("_metadata.file_block_start"))
           .withColumn("_m", F.monotonically_increasing_id()))
    return number_rows(raw, ["_p", "_f", "_b", "_m"], name=ORDER_COL).drop("_p", "_f", "_b", "_m")


def write_json_arrays(df: DataFrame, out: str, order_by: list[str],
                      max_rows: int = MAX_ROWS_PER_ARRAY, position: str | None = None,
                      within: Sequence[str] = (), total: int | None = None, append: bool = False) -> str:
    """Write ``df`` as JSON array documents, one array of at most ``max_rows``
    objects per file, objects in ``order_by`` order within and across files.
    Each file is valid JSON on its own. The arrays replace those that ``out`` had,
    or with ``append`` stand after them. Returns the folder written.

    ``position`` names a column that already numbers the rows 1..n in order
    (it is then used instead of numbering again, and not written); ``total``
    may then give the row count, saving a pass that finds it. With
    ``within`` (for example ``["category"]``), each group gets its own series
    of arrays under ``{column}={value}/shard={k}``, numbered within the group,
    and the group columns are not repeated in the objects."""
    folder = new_batch(out) if append else new_snapshot(out)
    within = list(within)
    if position:
        numbered = df.withColumnRenamed(position, "_pos")
        fields = [c for c in df.columns if c != position and c not in within]
    else:
        numbered = order_rows(df, order_by, within=within, name="_pos", in_order=False)
        fields = [c for c in df.columns if c not in within]
    if within:
        # One row per group, broadcast behind a row-count check, so the rows are
        # never shuffled by group (one group may hold most of them).
        totals = broadcast_summary(numbered.groupBy(*within).agg(F.max("_pos").alias("_total")))
        numbered = numbered.join(totals, within)
        n_shards = totals.agg(F.sum(F.ceil(F.col("_total") / max_rows))).first()[0] or 1
    else:
        if total is None:
            total = numbered.agg(F.max("_pos")).first()[0] or 0
        numbered = numbered.withColumn("_total", F.lit(total))
        n_shards = max(1, -(-total // max_rows))
    obj = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    shard = ((F.col("_pos") - 1) / max_rows).cast("bigint")
    first = (F.col("_pos") - 1) % max_rows == 0
    last = (F.col("_pos") % max_rows == 0) | (F.col("_pos") == F.col("_total"))
    line = F.concat(F.when(first, "[").otherwise(""), obj, F.when(last, "]").otherwise(","))
    lines = numbered.select(*within, shard.alias("shard"), "_pos", line.alias("value"))
    keys = [*within, "shard"]
    # Whole arrays per task; never more tasks than the configured shuffle width.
    tasks = min(int(n_shards), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    (lines.repartition(tasks, *keys).sortWithinPartitions(*keys, "_pos")
     .select(*keys, "value").write.partitionBy(*keys).text(folder))
    commits.commit(df.sparkSession, folder)
    return folder


def read_json_arrays(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The array documents of one written ``folder``, or all that a whole output now has, flattened."""
    parts = commits.folders(spark, folder) or [folder.rstrip("/")]
    files = spark.read.schema(schema).option("recursiveFileLookup", True).option("pathGlobFilter", "*.{txt,json}")
    return files.json(parts, multiLine=True)
