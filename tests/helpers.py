"""Comparison of Spark results with DuckDB reference SQL, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "transfers", "premises_flat", "premises_nested", "brewery_lines", "birth_rates", "authors", "books",
    "corpus_lines", "feature_vectors",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{p.stem}\" AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6e}" if v != 0 else "0")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (2, f"{float(v):.6e}" if v != 0 else "0")
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (5, v.isoformat())
    return (6, str(v))


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_bag(spark_df, con, sql: str, rel: float = 1e-6, abs_: float = 1e-9) -> None:
    """Same column names, same row count, and equal rows after sorting both sides."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert spark_df.columns == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    expected.sort(key=lambda r: tuple(_key(v) for v in r))
    for g, e in zip(got, expected):
        assert _same(g, e, rel, abs_), (g, e)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
