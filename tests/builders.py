"""Small hand-built tables for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from replenish.plans.context import Context
from replenish.sources.tables import SCHEMAS

STORED = (
    "raw_sales",
    "stock_levels",
    "products",
    "product_sources",
    "supplier_terms",
    "bundle_parts",
    "purchase_orders",
    "order_lines",
    "invoice_ledger",
    "purchase_exports",
    "erp_documents",
    "stock_pages",
)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the table's schema; columns left out are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def context(spark: SparkSession, as_of, **tables: list[dict]) -> Context:
    """A run over the given rows; every other table is empty."""
    given = {n: table(spark, n, tables.get(n, [])) for n in STORED}
    return Context(spark, "/nonexistent-tables-folder", as_of).replaced(**given)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
