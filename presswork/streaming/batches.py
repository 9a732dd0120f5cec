"""Exactly-once batch folders for ``foreachBatch`` sinks.

A micro-batch writes into a fresh staging folder and is published by an atomic
rename to ``<store>/batch=<id>``. A replayed batch finds its folder already
published and writes nothing, so restarts neither duplicate nor lose rows;
a crash before the rename leaves only an unpublished staging folder, which
readers never see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def batch_path(store: str, batch_id: int) -> str:
    return f"{store.rstrip('/')}/batch={batch_id}"


def is_published(spark: SparkSession, store: str, batch_id: int) -> bool:
    fs, p = _fs(spark, batch_path(store, batch_id))
    return bool(fs.exists(p))


def publish(df: DataFrame, store: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``store`` unless that batch is
    already published; returns whether this call published it. Raises when the
    batch can't be published, so that the stream stops and repeats it."""
    spark = df.sparkSession
    if is_published(spark, store, batch_id):
        return False
    staging = f"{store.rstrip('/')}/_staging/{batch_id}-{uuid.uuid4().hex}"
    df.write.parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, batch_path(store, batch_id))
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if not is_published(spark, store, batch_id):
            raise OSError(f"batch {batch_id} could not be published to {store}")
        return False
    return True


def published(spark: SparkSession, store: str, before: int | None = None) -> list[int]:
    """The ids of all published batches (optionally only those below ``before``), ascending."""
    fs, p = _fs(spark, store)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    ids = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch="))
    return ids if before is None else [i for i in ids if i < before]


def read_batches(spark: SparkSession, store: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows of all published batches (optionally only those below ``before``),
    with their ``batch`` id."""
    paths = [batch_path(store, i) for i in published(spark, store, before)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    df = spark.read.schema(schema).parquet(*paths)
    return df.withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)", 1).cast("bigint"))


def run_available(stream_writer_factory, checkpoint: str):
    """Start a stream with ``trigger(availableNow=True)`` and wait for it."""
    query = stream_writer_factory().option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
