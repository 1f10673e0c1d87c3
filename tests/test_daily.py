"""The daily sequence runs in order, writes only under its run folder, and a
failed check stops it."""

from __future__ import annotations

import os

import pytest

from replenish.operators.cleaning import QualityGateFailed, require_passed
from replenish.plans import daily
from replenish.plans.daily import daily_batch_run
from tests.builders import STORED, d, table

STEPS = [
    "checks_before",
    "sales",
    "orphan_skus",
    "returns",
    "stock",
    "purchase_plan",
    "stock_traffic_light",
    "checks_after",
    "order_lines",
    "invoice_ledger",
]


def test_daily_run_in_order(spark, tables_root, scratch):
    run = f"{scratch}/run"
    steps = daily_batch_run(spark, f"{tables_root}/sf0.01", out_dir=run).orderBy("step").collect()
    assert [r["name"] for r in steps] == STEPS
    rows = {r["name"]: r["rows"] for r in steps}
    assert rows["checks_before"] == 7 and rows["checks_after"] == 7
    assert rows["sales"] > 0 and rows["stock"] > 0 and rows["purchase_plan"] > 0
    for folder in ("raw_sales_added", "stock_levels_added", "purchase_plan", "stock_traffic_light", "order_state"):
        assert os.path.isdir(f"{run}/{folder}")
    plan = spark.read.parquet(f"{run}/purchase_plan")
    # The marts are built for the day of the stock just loaded.
    assert plan.count() == rows["purchase_plan"]


def test_failed_check_stops(spark):
    report = spark.createDataFrame(
        [("stg_sales", "sku", 0, True), ("stg_stock", "available", 3, False)],
        "model string, column_name string, failing_rows bigint, passed boolean",
    )
    with pytest.raises(QualityGateFailed, match="stg_stock.available=3"):
        require_passed(report)


def test_marts_do_not_read_the_sales_again(spark, scratch, monkeypatch):
    """Both marts count stored and new sales, from SKU-days and months that were stored once."""
    sale = {"account": "MAIN", "document_id": 1, "number": "1", "sku": " a", "is_quote": False}
    rows = {
        "raw_sales": [
            sale | {"date": d(day), "quantity": units}
            for day, units in (("2024-01-05", 1.0), ("2025-03-01", 4.0), ("2025-03-31", 3.0), ("2025-08-01", 6.0), ("2026-09-01", 9.0))
        ],
        "erp_documents": [
            {
                "account": "MAIN", "page": 1, "position": 0, "id": "2", "doc_type": "FCA", "number": "2",
                "issued_at": "2026-10-15", "detail": {"items": [{"code": "A", "quantity": "2"}]},
            }
        ],
        "stock_levels": [{"snapshot_date": d("2026-10-16"), "sku": "A", "available": 5.0}],
        "products": [{"sku": "A", "state": "Activo", "kind": "Producto"}],
    }
    for name in STORED:
        table(spark, name, rows.get(name, [])).write.parquet(f"{scratch}/tables/{name}.parquet")
    files = []

    def publish(mart, *args):
        files.extend(mart.inputFiles())
        return publish_mart(mart, *args)

    publish_mart = daily.publish_mart
    monkeypatch.setattr(daily, "publish_mart", publish)
    daily_batch_run(spark, f"{scratch}/tables", out_dir=f"{scratch}/run")
    assert files and not [f for f in files if "raw_sales" in f]
    plan = spark.read.parquet(f"{scratch}/run/purchase_plan").collect()
    assert [(r["sku"], r["units_90d"], r["peak_month"], r["peak_units"]) for r in plan] == [("A", 11.0, 3, 7.0)]
    light = spark.read.parquet(f"{scratch}/run/stock_traffic_light").collect()
    assert [(r["sku"], r["total_units"]) for r in light] == [("A", 25.0)]
