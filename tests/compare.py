"""Result comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

STORE_TABLES = ("shopper", "product_catalog", "postal_area", "order_header", "order_line",
                "store_extract")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each stored table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_match(got: list[tuple], want: list[tuple], sort_col: int | None = None,
               rel: float = 1e-9, abs_: float = 1e-6) -> tuple[bool, str]:
    """Tolerant multiset equality; with ``sort_col``, that column must also match by position.

    The SQL side sums doubles, so values that are equal in exact arithmetic
    can differ in the last bits there and swap places among near-ties; only
    the sort column itself is therefore compared position by position.
    """
    got = [tuple(_norm(x) for x in r) for r in got]
    want = [tuple(_norm(x) for x in r) for r in want]
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    if sort_col is not None:
        for i, (g, w) in enumerate(zip(got, want)):
            if not _close(g[sort_col], w[sort_col], rel, abs_):
                return False, f"order differs at row {i}: {g} vs {w}"
    got_sorted = sorted(got, key=_sort_key)
    want_sorted = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got_sorted, want_sorted)):
        if len(g) != len(w) or not all(_close(a, b, rel, abs_) for a, b in zip(g, w)):
            return False, f"row {i}: {g} != {w}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()
