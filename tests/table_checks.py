"""Test-data folders, DuckDB views and row comparison for the table tests."""

from __future__ import annotations

import math
import os

import duckdb

from shoplens.sources.raw import RAW_TABLES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Order-insensitive comparison of a Spark result with DuckDB rows."""
    cols = columns or spark_df.columns
    got = sorted((tuple(r[c] for c in cols) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(r) for r in duck_rows), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(_py(a), _py(b)) for a, b in zip(g, w)), f"{g} != {w}"


def _py(v):
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except Exception:
            return v
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v
