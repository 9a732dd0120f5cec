"""A Parquet index of a JSON-lines store's keys, so that looking up what is stored reads no texts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from presswork.sources import commits

INDEX = "keys"


def _indexed(spark: SparkSession, index: str) -> dict[str, str]:
    """Folder of the store -> its finished index folder."""
    fs, root = commits.file_system(spark, index)
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        path = status.getPath()
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            found[path.getName().split(".")[0]] = path.toString()
    return found


def stored_keys(spark: SparkSession, store: str, schema: str, columns: list[str]) -> DataFrame:
    """``columns`` of all rows that the JSON-lines ``store`` has now.

    Each of its folders is read once, when its keys are first asked for, and then has
    them in ``{store}/keys``. That also covers runs that ended before they got to it.
    """
    index = f"{store.rstrip('/')}/{INDEX}"
    known, paths = _indexed(spark, index), []
    for folder in commits.folders(spark, store):
        name = folder.rsplit("/", 1)[-1]
        if name not in known:
            known[name] = f"{index}/{name}.{uuid.uuid4().hex}"
            spark.read.schema(schema).json(folder).select(*columns).write.parquet(known[name])
        paths.append(known[name])
    narrow = spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(narrow.schema).parquet(*paths) if paths else narrow
