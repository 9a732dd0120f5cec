"""Session-level helpers: reading the input tables, the shared work folder and
size-checked broadcasts.

Every job takes the folder that holds its Parquet tables as an argument; nothing
here names a fixed data location.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).url_queue``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def path(self, name: str) -> str:
        return f"{self.tables_dir.rstrip('/')}/{name}.parquet"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job outputs without a caller-given location go there, so
    that every executor sees them and they outlive a lost executor. Only in
    local mode, where one machine runs everything, is a temporary folder made
    when the setting is absent.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine runs every executor, so a local folder is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="presswork-ckpt-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the "
            "cluster (for example an object-store or HDFS path)"
        )
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/presswork-{label}-{uuid.uuid4().hex}"


def broadcast_bounded(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only when it really holds at most ``max_rows`` rows.

    The check runs a small job (``limit(max_rows + 1).count()``). Beyond the bound
    the frame is returned unchanged and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_summary(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """A small derived table (per-group totals, cut-offs, offsets) computed once
    and broadcast when it holds at most ``max_rows`` rows.

    It is checkpointed to the shared folder first, so the size check and the
    join read the same stored rows instead of recomputing the aggregation.
    Beyond the bound the planner's shuffle join is used.
    """
    checkpoint_dir(df.sparkSession)
    return broadcast_bounded(df.checkpoint(eager=True), max_rows)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Holds a session setting at ``value`` for the block, then puts the earlier one back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers that run its UDFs.

    Installed deployments already have it on every executor; otherwise a zip of
    the package is added once per SparkContext with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="presswork-pkg-"), "presswork.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
