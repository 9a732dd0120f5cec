"""Keeps the first record of each key of a stream; Spark's keyed state store remembers the keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
NEW = "_new"


def mark_new_keys(stream: DataFrame, keys: list[str]) -> DataFrame:
    """The stream, and one more row (``_new``) for each value of ``keys`` that no earlier batch had.

    A batch looks up its own keys only, however many are stored; keys never expire. Records
    stay out of the state, which holds nothing but keys. ``STORE_CONF`` names the store.
    """
    new = stream.select(*keys).dropDuplicates(keys).withColumn(NEW, F.lit(True))
    return stream.withColumn(NEW, F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_records(batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Of a batch of ``mark_new_keys``, the record with the smallest ``order`` for each new key."""
    record = F.struct(*[c for c in batch.columns if c != NEW])
    firsts = batch.groupBy(*keys).agg(F.min_by(record, order).alias("_first"), F.max(NEW).alias(NEW))
    return firsts.where(NEW).select("_first.*")
