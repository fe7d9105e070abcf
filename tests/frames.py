"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

FEEDS = ("aug_feed", "po_feed", "product_list", "warehouse_list")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm(v.tolist())
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def multiset_diff(a: list[tuple], b: list[tuple]) -> tuple[Counter, Counter]:
    ca, cb = Counter(a), Counter(b)
    return ca - cb, cb - ca


def _sort_key(row):
    return tuple((v is None, round(v, 3) if isinstance(v, float) else (v if v is not None else 0))
                 if not isinstance(v, tuple) else (False, str(v)) for v in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    """Equal as multisets, doubles compared with a relative tolerance."""
    extra, missing = multiset_diff(a, b)
    if not extra and not missing:
        return True, ""
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}; extra {list(extra.items())[:3]} missing {list(missing.items())[:3]}"
    for x, y in zip(sorted(a, key=_sort_key), sorted(b, key=_sort_key)):
        if not _close(x, y):
            return False, f"first difference: {x} vs {y}"
    return True, ""
