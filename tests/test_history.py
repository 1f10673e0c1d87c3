"""Repairs and audits over the whole sales history: results, and what their tasks hold."""

from __future__ import annotations

import datetime as dt

import pytest

from replenish.operators import history
from replenish.sources.tables import SCHEMAS

DAY = dt.date(2026, 1, 2)


@pytest.fixture()
def sales(spark):
    schema = SCHEMAS["raw_sales"]
    rows = [("A", 2.0), ("A", 2.0), ("B", 1.5), ("B", 3.0), (None, 1.0), (None, 1.0), ("C", 0.0), ("C", -0.0)]
    values = [{"date": DAY, "document_id": 7, "sku": sku, "quantity": quantity} for sku, quantity in rows]
    return spark.createDataFrame([tuple(v.get(name) for name in schema.names) for v in values], schema)


def test_orphans_are_summed_before_they_meet_the_products(spark, sales):
    # Spark knows that this table is small
    products = spark.sql("select * from values ('A'), ('A'), ('C'), (null) as products (sku)")
    found = history.orphan_skus_all_history(sales, products)
    assert [tuple(r) for r in found.collect()] == [("B", 4, 2, DAY, DAY)]
    # the plan reads from the last step to the first
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("sum(quantity")


def test_repeated_rows_are_counted_after_they_are_dealt(sales, monkeypatch):
    monkeypatch.setattr(history, "_ROWS_PER_TASK", 3)
    found = history.deduplicate_sales_history(sales)
    copies = sorted((r["sku"] or "", r["quantity"], r["copies"]) for r in found.collect())
    assert copies == [("", 1.0, 2), ("A", 2.0, 2), ("B", 1.5, 1), ("B", 3.0, 1), ("C", 0.0, 2)]
    # the plan reads from the last step to the first
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
    assert found.rdd.getNumPartitions() == 3
