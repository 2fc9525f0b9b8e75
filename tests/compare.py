"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "click_events", "click_deliveries", "purchase_history", "shop_users", "ecom_orders",
    "order_lines", "lake_orders", "order_landings", "extract_state", "forum_posts",
    "txn_requests", "flight_records", "flight_updates", "line_updates",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v))
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Multiset equality with a relative tolerance on floats."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = Counter(tuple(_norm(v) for v in r) for r in left)
    b = Counter(tuple(_norm(v) for v in r) for r in right)
    if a == b:
        return True, ""
    key = lambda r: tuple((x is None, str(x)) for x in r)
    la, lb = sorted(a.elements(), key=key), sorted(b.elements(), key=key)
    for x, y in zip(la, lb):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: {x} vs {y}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
