"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np

TABLES = ["store_sales", "promotions", "products", "stores", "vendor_links", "vendor_users",
          "alert_docs", "assortment", "price_ladder", "tracts", "tracking", "contact_pairs",
          "inventory", "prices"]


def duck(data_dir: str, extra: dict | None = None) -> duckdb.DuckDBPyConnection:
    """DuckDB with the source tables as views, plus ``extra`` pandas frames as tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(f"_{name}_frame", frame)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM _{name}_frame")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql: str, data_dir: str, ignore: tuple[str, ...] = (), rel: float = 1e-6,
                   extra: dict | None = None):
    """Rows of ``df`` equal the rows of ``sql`` as multisets (columns matched by name)."""
    con = duck(data_dir, extra)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected_raw = res.fetchall()
    cols = [c for c in df.columns if c not in ignore]
    assert sorted(cols) == sorted(n for n in names if n not in ignore), (cols, names)
    idx = [names.index(c) for c in cols]
    expected = [tuple(_norm(r[i]) for i in idx) for r in expected_raw]
    actual = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y, rel) for x, y in zip(a, e)), f"row {a} != expected {e}"
