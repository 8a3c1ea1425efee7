"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["listings", "receipts", "receipt_lines", "platform_map", "brand_map", "detail_requests",
          "search_terms"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data_path: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_path, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
            a = a.date() if isinstance(a, datetime.datetime) else a
            b = b.date() if isinstance(b, datetime.datetime) else b
        return a == b
    return a == b


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame[list(columns)].itertuples(index=False)]


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    """Same columns, same row count and the same rows in any order."""
    cols = spark_df.columns
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    got = sorted(rows_of(pd.DataFrame([r.asDict() for r in spark_df.collect()], columns=cols), cols),
                 key=lambda r: _key(tuple(str(x) for x in r)))
    exp = sorted(rows_of(expected, cols), key=lambda r: _key(tuple(str(x) for x in r)))
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)
