"""The URL queue as a chain of snapshots: each run reads the newest one and publishes the next.

A snapshot counts once its write is complete, so readers never see half a queue, and
a run that fails leaves the one before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.sources import commits, sinks

QUEUE_COLUMNS = ["entry_id", "category", "sub", "url", "queued_at"]


def current(spark: SparkSession, store: str, first: DataFrame) -> DataFrame:
    """The newest snapshot of ``store``, or ``first`` as long as there is none."""
    parts = commits.folders(spark, store)
    return (spark.read.parquet(parts[-1]) if parts else first).select(*QUEUE_COLUMNS)


def publish(queue: DataFrame, store: str) -> DataFrame:
    """Make ``queue`` the newest snapshot of ``store``; returns it read back."""
    path = sinks.new_snapshot(store)
    queue.select(*QUEUE_COLUMNS).write.parquet(path)
    commits.commit(queue.sparkSession, path)
    return queue.sparkSession.read.schema(queue.select(*QUEUE_COLUMNS).schema).parquet(path)
