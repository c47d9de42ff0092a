"""Comparison helpers: Spark rows against DuckDB rows, order-insensitive."""

import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["game_reviews", "review_lines", "cluster_assignments", "word_vectors"]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    if isinstance(v, Row):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "is_integer") and isinstance(v, float) is False and type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, f"{round(float(v), 6):.6f}")
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows, rel=1e-9, abs_=1e-9):
    a = sorted((_plain(r) for r in actual_rows), key=_key)
    e = sorted((_plain(r) for r in expected_rows), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y, rel, abs_), f"row mismatch:\n  spark  {x}\n  duckdb {y}"


def compare_with_sql(df, data_dir, sql, rel=1e-9, abs_=1e-9):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, rel, abs_)
