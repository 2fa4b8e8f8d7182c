"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("dump_records", "dump_text", "link_lines", "adjacency_lines", "rank_lines", "run_log", "wiki_namespaces")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(n):
    """Sort key where floats sort by value and nulls first."""
    kind, v = n
    if kind == "l":
        return (1, tuple(_key(x) for x in v))
    if v is None:
        return (0, "")
    return (2, repr(v) if kind != "f" else f"{v:.9e}")


def _close(a, b, rel: float, abs_: float) -> bool:
    if a[0] != b[0] and not (a[1] is None and b[1] is None):
        if {a[0], b[0]} <= {"f", "v"} and isinstance(a[1], (int, float)) and isinstance(b[1], (int, float)):
            return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_)
        return False
    if a[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def same_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_: float = 1e-15) -> tuple[bool, str]:
    """True when both are the same multiset of rows (floats within tolerance)."""
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    right = sorted((_norm(tuple(r)) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not _close(a, b, rel, abs_):
            return False, f"first difference: {a!r} vs {b!r}"
    return True, ""
