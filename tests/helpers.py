"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables
and compare with a Spark result as multisets of rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, tables_dir: str):
    cols, rows = spark_rows(df)
    dcols, drows = duck_rows(sql, tables_dir)
    assert cols == dcols, (cols, dcols)
    got = Counter(tuple(_norm(v) for v in r) for r in rows)
    want = Counter(tuple(_norm(v) for v in r) for r in drows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{len(missing)} rows missing, e.g. {list(missing)[:3]}; "
        f"{len(extra)} unexpected, e.g. {list(extra)[:3]}")
