"""Helpers to compare a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from rollcall.sources.schemas import INPUT_SCHEMAS


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """A comparable plain value: NULL-likes become None, dates and timestamps ISO text."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns) == columns, (list(expected.columns), columns)
    a, b = normalized_rows(got, columns), normalized_rows(expected, columns)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _eq(x, y), (x, y)


def _eq(x, y) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, tuple) and isinstance(v, tuple):
            if not _eq(u, v):
                return False
        elif isinstance(u, float) or isinstance(v, float):
            if u is None or v is None:
                if not (u is None and v is None):
                    return False
            elif abs(float(u) - float(v)) > 1e-9 * max(1.0, abs(float(v))):
                return False
        elif u != v:
            return False
    return True
