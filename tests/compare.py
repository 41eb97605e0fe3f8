"""Order-free comparison of query results with a tolerance for floating-point noise."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return tuple(out)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def duckdb_rows(sql: str, root: str, tables=("grid_files", "grid_values", "places", "run_log")) -> tuple[list, list]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, expected_cols, expected_rows, rel=1e-9):
    cols = spark_df.columns
    assert cols == list(expected_cols), f"columns {cols} != {list(expected_cols)}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} rows"
    for g, e in zip(got, exp):
        assert _close(g, e, rel), f"row {g} != {e}"
