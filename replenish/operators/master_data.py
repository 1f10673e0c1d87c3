"""Duplicate keys and broken references in the master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish import config as C
from replenish.functions import key, supplier_id_key
from replenish.sources.tables import Tables


class DuplicateKeys(RuntimeError):
    """Master data rows share a key, so planning would count products twice."""


def _rows(table: str, problem: str, rows: DataFrame, name: Column) -> DataFrame:
    return rows.groupBy(name.alias("key")).agg(F.count(F.lit(1)).alias("entries")).select(
        F.lit(table).alias("table_name"), F.lit(problem).alias("problem"), "key", "entries"
    )


def duplicate_keys(t: Tables) -> DataFrame:
    """Keys of products, product sources and supplier terms that several rows share."""
    keys = {"products": key("sku"), "product_sources": key("sku"), "supplier_terms": supplier_id_key("supplier_id")}
    found = None
    for table, name in keys.items():
        rows = _rows(table, "duplicate key", getattr(t, table), name).filter("entries > 1")
        found = rows if found is None else found.unionByName(rows)
    return found


def audit(t: Tables) -> DataFrame:
    """table_name, problem, key, entries and stops_build of every problem: duplicate keys,
    planned products without a source, sources without a known supplier, and bundle parts
    that are no products. Case and outer spaces don't make a key another one."""
    products = t.products.select(key("sku").alias("known")).distinct()
    sources = t.product_sources.select(key("sku").alias("known")).distinct()
    terms = t.supplier_terms.select(supplier_id_key("supplier_id").alias("known")).distinct()
    planned = t.products.filter(
        (F.col("state") == F.lit(C.ACTIVE_STATE)) & (F.col("kind") == F.lit(C.PRODUCT_KIND))
    )
    broken = [
        ("products", "no source", planned, key("sku"), key("sku"), sources),
        ("product_sources", "unknown supplier", t.product_sources, key("sku"), supplier_id_key("supplier_id"), terms),
        ("bundle_parts", "unknown component", t.bundle_parts, key("component_sku"), key("component_sku"), products),
    ]
    found = duplicate_keys(t)
    for table, problem, rows, name, reference, known in broken:
        lost = rows.join(known, reference == F.col("known"), "left_anti")
        found = found.unionByName(_rows(table, problem, lost, name))
    return found.withColumn("stops_build", F.col("problem") == "duplicate key")


def require_unique_keys(t: Tables) -> None:
    """Raise ``DuplicateKeys`` with the first of them if there are any."""
    some = duplicate_keys(t).limit(20).collect()
    if some:
        names = ", ".join(f"{r['table_name']} {r['key']} ({r['entries']})" for r in some)
        raise DuplicateKeys(f"several rows share a key: {names}")
