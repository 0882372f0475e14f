"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date()
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a in (None, "NaN") and b in (None, "NaN"):
        return True
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) if a is not None and b is not None else a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_same(spark_df, con, sql: str, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9,
                columns: list[str] | None = None) -> int:
    """Compare a Spark DataFrame with DuckDB SQL by key; returns the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    columns = columns or list(spark_df.columns)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(rows_of(got, columns), key=lambda r: tuple(str(x) for x in r[: len(key)]))
    w = sorted(rows_of(want, columns), key=lambda r: tuple(str(x) for x in r[: len(key)]))
    key_idx = [columns.index(k) for k in key]
    gk = {tuple(r[i] for i in key_idx): r for r in g}
    wk = {tuple(r[i] for i in key_idx): r for r in w}
    assert len(gk) == len(g), "duplicate keys in result"
    assert set(gk) == set(wk), f"key sets differ: {list(set(gk) ^ set(wk))[:5]}"
    bad = []
    for k, row in gk.items():
        other = wk[k]
        for name, a, b in zip(columns, row, other):
            if not _close(a, b, rel, abs_tol):
                bad.append((k, name, a, b))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
    return len(g)
