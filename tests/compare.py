"""Multiset comparison of Spark results with reference rows, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("price_ticks", "tick_messages", "quote_responses", "coins", "analyst_questions")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    return tuple((c[0], round(c[1], 6) if c[0] == "f" and not math.isinf(c[1]) else c[1:]) for c in row)


def same_rows(got: list[tuple], want: list[tuple], exact_cols: int = 0) -> tuple[bool, str]:
    """Compare two row multisets; floats within 1e-9 relative."""
    g = sorted((tuple(norm(v) for v in r) for r in got), key=lambda r: repr(_key(r)))
    w = sorted((tuple(norm(v) for v in r) for r in want), key=lambda r: repr(_key(r)))
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    if bad:
        return _matched_loosely(g, w)
    return True, ""


def _matched_loosely(g, w) -> tuple[bool, str]:
    # Rows that sort differently because of float noise: pair them greedily.
    pool = list(w)
    misses = []
    for row in g:
        for i, cand in enumerate(pool):
            if len(cand) == len(row) and all(_close(x, y) for x, y in zip(row, cand)):
                pool.pop(i)
                break
        else:
            misses.append(row)
    if misses:
        return False, f"{len(misses)} rows unmatched, e.g. {misses[:2]} vs {pool[:2]}"
    return True, ""
