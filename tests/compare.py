"""Result comparison helpers: Spark and DuckDB results as canonical row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pandas as pd

TABLES = [
    "gazetteer", "fetch_requests", "archive_responses", "posted_records", "topic_messages", "staging_rows",
]


def duckdb_result(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def spark_result(df):
    return df.toArrow()


def canon(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.10g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(table) -> list[tuple]:
    if hasattr(table, "read_all"):
        table = table.read_all()
    cols = list(table.column_names)
    return [tuple(canon(r[c]) for c in cols) for r in table.to_pylist()]


def column_names(table) -> list[str]:
    if hasattr(table, "read_all"):
        return list(table.schema.names)
    return list(table.column_names)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    assert column_names(actual) == column_names(expected), (column_names(actual), column_names(expected))
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if ordered:
        for i, (x, y) in enumerate(zip(a, e)):
            assert x == y, f"row {i}: {x} != {y}"
        return
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"rows differ; expected but missing: {missing}; unexpected: {extra}")
