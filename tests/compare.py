"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "erp_documents",
    "stock_pages",
    "purchase_exports",
    "raw_sales",
    "stock_levels",
    "products",
    "product_sources",
    "supplier_terms",
    "bundle_parts",
    "purchase_orders",
    "order_lines",
    "invoice_ledger",
)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, columns, digits=6):
    rows = df.select(*columns).collect()
    return [tuple(_norm(r[c], digits) for c in columns) for r in rows]


def duck_rows(con, sql, columns, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], digits) for i in idx) for row in res.fetchall()]


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v


def assert_same_rows(left, right, context=""):
    a = Counter(tuple(_num(x) for x in r) for r in left)
    b = Counter(tuple(_num(x) for x in r) for r in right)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(a.values())} vs {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}"
        )
