"""Helpers shared by the tests: the data folder, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

PROJECT_TABLES = (
    "subjects",
    "daily_summaries",
    "measure_groups",
    "manual_entries",
    "stored_readings",
    "sync_cursors",
    "start_overrides",
    "subject_pairs",
    "challenges",
    "challenge_members",
)


def data_dir(name: str) -> str:
    """Folder of one data set (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(_canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 4)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_sort_key)


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(got, want, limit: int = 5) -> list[str]:
    """Differences between two canonical row lists; empty when they match."""
    if len(got) != len(want):
        extra = set(map(repr, got)) ^ set(map(repr, want))
        return [f"row counts differ: {len(got)} vs {len(want)}"] + sorted(extra)[:limit]
    out = []
    for g, w in zip(got, want):
        if not close(g, w):
            out.append(f"{g!r} != {w!r}")
            if len(out) >= limit:
                break
    return out


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Run a Spark DataFrame and a DuckDB query and list their differences."""
    got = canonical(df.collect())
    want = canonical(con.execute(sql).fetchall())
    return diff_rows(got, want)


def rows_of(df, *cols) -> list[tuple]:
    """Rows of ``df`` as tuples of ``cols`` (all columns by default), sorted."""
    cols = cols or tuple(df.columns)
    return sorted(
        (tuple(r[c] for c in cols) for r in df.collect()),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )
