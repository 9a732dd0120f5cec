"""JSON array documents as a source: each file holds one JSON array of objects,
as the per-category URL queue files and the array sink write them.

A JSON array is not splittable, so each file is read whole by one task
(``wholetext``); element order comes from ``posexplode``, not from the reader.
Files written by ``sinks.write_json_arrays`` are bounded in rows, which bounds
what one task holds. A document that is not a JSON array fails the read, like
a strict scan; a path that matches nothing gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presswork.sources.jsonl import path_exists


def read_json_array(spark: SparkSession, path: str, fields: str) -> DataFrame:
    """Objects of the array documents under ``path`` (a file, folder or glob):
    any ``key=value`` partition columns of the folder layout, ``file`` (the
    document's path), ``pos`` (0-based index in its array) and ``fields``
    (a DDL list such as ``"url string, sub string"``); absent keys read as null.
    """
    schema = T.StructType.fromDDL(fields)
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([
            T.StructField("file", T.StringType()), T.StructField("pos", T.IntegerType()), *schema.fields]))
    docs = spark.read.text(path, wholetext=True)
    parts = [c for c in docs.columns if c != "value"]
    arr = F.from_json("value", T.ArrayType(schema))
    file = F.col("_metadata.file_path")
    checked = F.when(arr.isNull(), F.raise_error(F.concat(F.lit("not a JSON array: "), file))).otherwise(arr)
    rows = docs.select(*parts, file.alias("file"), F.posexplode(checked).alias("pos", "_o"))
    return rows.select(*parts, "file", "pos", *[F.col(f"_o.{f.name}").alias(f.name) for f in schema.fields])
