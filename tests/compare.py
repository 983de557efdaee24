"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np

from feedrank.sources.tables import TABLES, table_path


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        value = float(value)
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, bool | np.bool_):
        return bool(value)
    if isinstance(value, int | np.integer):
        return int(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bytes | bytearray | memoryview):
        return bytes(value).hex()
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duckdb_rows(sql: str, folder: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    order = [cols.index(c) for c in columns]
    rows = [tuple(_norm(r[i]) for i in order) for r in rel.fetchall()]
    con.close()
    return sorted(rows, key=_key)


def assert_same_rows(got, want, label: str):
    if got == want:
        return
    gs, ws = set(got), set(want)
    missing = [r for r in want if r not in gs][:5]
    extra = [r for r in got if r not in ws][:5]
    raise AssertionError(
        f"{label}: {len(got)} rows vs {len(want)} expected\n missing: {missing}\n extra: {extra}"
    )
