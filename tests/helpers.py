"""Result comparison for tests: rows as sortable, tolerance-aware tuples."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

PROJECT_TABLES = [
    "road_events", "feed_responses", "roads", "road_updates",
    "hourly_stats", "map_documents", "road_retirements",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", float(value))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("list", tuple(_norm(v) for v in value.values()))
    if value is None:
        return ("null",)
    if hasattr(value, "asDict"):
        return ("list", tuple(_norm(v) for v in value))
    return ("val", value)


def _key(row):
    def k(v):
        if v[0] == "num":
            return (1, round(v[1], 6), "")
        return (0, 0, repr(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def normalize(rows):
    normed = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(normed, key=_key)


def assert_same_rows(actual, expected, rel=1e-9, ordered=False):
    a = [tuple(_norm(v) for v in row) for row in actual]
    e = [tuple(_norm(v) for v in row) for row in expected]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row {i}: {x} != {y}"
