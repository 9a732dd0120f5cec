"""Small Parquet tables, such as models, that Python workers read for themselves from shared storage."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from presswork.session import new_work_dir


def save_model(table: DataFrame, label: str) -> str:
    """Write a model's table to the shared folder; returns its path for ``load_model``."""
    path = new_work_dir(table.sparkSession, label)
    table.write.parquet(path)
    return path


def load_model(path: str) -> pa.Table:
    """The table at ``path``: a local path or any address that Arrow's file systems know."""
    where, inner = fs.FileSystem.from_uri(path)
    return pq.read_table(inner, filesystem=where)
