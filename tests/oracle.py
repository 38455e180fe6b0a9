"""Compare a Spark result with the same question asked of DuckDB.

Both sides become lists of normalised tuples (decimals and floats rounded,
timestamps as text, arrays flattened) and are compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["retail_lines", "products", "warehouses", "stock_levels", "shop_customers",
          "shop_orders", "order_items", "shipments", "flight_states", "install_requests",
          "credit_accounts", "vitals", "documents", "labels", "embeddings", "benchmark",
          "conversations", "pages", "stock_counts", "events"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if abs(v) < 10 ** -digits:
            return 0.0
        return float(f"{v:.{digits + 3}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x, digits) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(con, sql, digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df, digits)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"rows differ: {len(got)} vs {len(expected)}; "
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
