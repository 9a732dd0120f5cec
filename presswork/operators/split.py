"""Seeded train/validation split with an exact validation size.

Membership follows a seeded 64-bit hash of the key, not input order or
partitioning: in (hash, key) order the first ceil(n/10) rows go to validation.
Only a bounded hash histogram and one bucket's keys are ranked, so the pairs
themselves stay where they are. Rerunning gives the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.operators.ordering import number_rows

SPLIT_SEED = 42
# Hash buckets of the split histogram: 2^16 rows at most, whatever the input size.
HISTOGRAM_BITS = 16


def validation_size(n: int, tenths: int = 1) -> int:
    """ceil(n * tenths / 10) in exact integer arithmetic."""
    return -(-n * tenths // 10)


def train_validation_split(pairs: DataFrame, key: str = "pair_id", seed: int = SPLIT_SEED,
                           tenths: int = 1, bucket_bits: int = HISTOGRAM_BITS) -> DataFrame:
    """Add ``split``: 'validation' for the ceil(n * tenths / 10) rows that come
    first in (seeded hash of ``key``, ``key``) order; 'train' for the rest.

    The rows are never shuffled. A histogram of the hash's top ``bucket_bits``
    bits (at most 2^bits rows, combined map-side) locates the bucket holding
    the cut; only that bucket's rows are ranked, to find the exact last
    validation (hash, key); every row is then labelled by comparison with it.
    """
    keyed = pairs.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    bucket = F.shiftright(F.col("_h"), 64 - bucket_bits)
    hist = sorted((r["_b"], r["n"]) for r in
                  keyed.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("n")).collect())
    n_val = validation_size(sum(n for _, n in hist), tenths)
    if n_val == 0:
        return pairs.withColumn("split", F.lit("train"))
    before = 0
    for b, n in hist:
        if before + n >= n_val:
            break
        before += n
    edge = keyed.where(bucket == F.lit(b)).select("_h", F.col(key).alias("_k"))
    last = number_rows(edge, ["_h", "_k"], name="_r").where(F.col("_r") == n_val - before).first()
    h, k = F.lit(last["_h"]), F.lit(last["_k"])
    is_val = (F.col("_h") < h) | ((F.col("_h") == h) & (F.col(key) <= k))
    return keyed.withColumn("split", F.when(is_val, "validation").otherwise("train")).drop("_h")


def split_counts(pairs: DataFrame, tenths: int = 1) -> DataFrame:
    """One row: usable, train and validation counts of a split of ``pairs``."""
    counted = pairs.agg(F.count(F.lit(1)).alias("usable"))
    # Integer ceiling of usable * tenths / 10, free of floating-point error.
    val = F.floor((F.col("usable") * tenths + 9) / 10).cast("bigint")
    return counted.select("usable", (F.col("usable") - val).alias("train"), val.alias("validation"))
