"""Helpers for comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import datetime as dt

import numpy as np

TABLES = ("boundaries", "postal_points", "variable_catalog", "weather_responses",
          "air_responses", "aq_extracts", "run_log")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, root: str):
    """Columns and rows of ``sql`` run over the landed tables of ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_normal(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_normal(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_normal(x) for x in v)
    return v


def _rows(rows) -> list[tuple]:
    return [tuple(_normal(v) for v in r) for r in rows]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, tuple)
                 else (1, v) if not isinstance(v, str) or v != "NaN" else (2, v) for v in row)


def _close(a, b, rel=1e-5):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected, ordered: bool = False) -> None:
    """``expected`` is ``(columns, rows)``; rows compare as multisets unless ``ordered``."""
    cols, rows = expected
    assert list(spark_df.columns) == list(cols), (list(spark_df.columns), list(cols))
    a, b = _rows(spark_df.collect()), _rows(rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i} differs:\n{x}\n{y}"
