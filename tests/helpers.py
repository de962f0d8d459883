"""Shared test helpers: DuckDB statements over landing tables and frame comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from rinkhouse.sources.landing import LANDING_TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def good_bodies(folder: str, table: str):
    """(row, parsed body) for each distinct good landing row, decoded with the json module."""
    seen = set()
    for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
        if r["doc_id"] in seen or r["status"] != 200 or r["payload"] is None:
            continue
        try:
            body = json.loads(r["payload"])
        except json.JSONDecodeError:
            continue
        if isinstance(body, dict):
            seen.add(r["doc_id"])
            yield r, body


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each landing table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Comparable form of a cell: numpy and pandas scalars to Python, floats rounded."""
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None) -> None:
    """The Spark result and the expected frame hold the same multiset of rows."""
    columns = list(columns or spark_df.columns)
    got = spark_df.select(*columns).toPandas()
    a, b = rows_of(got, columns), rows_of(expected, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:5]
        only_exp = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: got {len(a)}, expected {len(b)}\n only in result: {only_got}\n only expected: {only_exp}")
