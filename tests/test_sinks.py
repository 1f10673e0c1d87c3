"""Writers: idempotent appends, dated snapshot partitions and new states."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from replenish.sinks import append_facts, publish_mart, write_state, write_stock_snapshot
from tests.builders import d, table
from tests.test_worked_examples import sale
from tests.test_worked_examples import stock as stock_row


def test_append_is_idempotent(spark, scratch):
    path = f"{scratch}/sales"
    batch = table(spark, "raw_sales", [sale("A", 1, "2026-03-01", doc=1), sale("B", 2, "2026-03-01", doc=2)])
    assert append_facts(batch, path, ["account", "document_id"]) == 2
    assert append_facts(batch, path, ["account", "document_id"]) == 0
    overlap = table(spark, "raw_sales", [sale("B", 2, "2026-03-01", doc=2), sale("C", 3, "2026-03-02", doc=3)])
    assert append_facts(overlap, path, ["account", "document_id"]) == 1
    assert spark.read.parquet(path).count() == 3


def test_empty_batch_writes_nothing(spark, scratch):
    path = f"{scratch}/sales"
    assert append_facts(table(spark, "raw_sales", []), path, ["account", "document_id"]) == 0
    assert not os.path.exists(path)


def test_snapshot_replaces_only_its_day(spark, scratch):
    path = f"{scratch}/stock"
    day1 = table(spark, "stock_levels", [stock_row("A", 1, day="2026-03-14"), stock_row("B", 2, day="2026-03-14")])
    day2 = table(spark, "stock_levels", [stock_row("A", 5, day="2026-03-15")])
    write_stock_snapshot(day1, path)
    write_stock_snapshot(day2, path)
    write_stock_snapshot(table(spark, "stock_levels", [stock_row("A", 7, day="2026-03-15")]), path)
    assert write_stock_snapshot(table(spark, "stock_levels", []), path) == 0
    got = {(r["snapshot_date"], r["sku"], r["available"]) for r in spark.read.parquet(path).collect()}
    assert got == {(d("2026-03-14"), "A", 1.0), (d("2026-03-14"), "B", 2.0), (d("2026-03-15"), "A", 7.0)}


def test_state_is_written_whole_with_marker(spark, scratch):
    orders = table(spark, "purchase_orders", [{"order_id": "P1", "supplier": "S", "state": "En camino"}])
    lines = table(spark, "order_lines", [{"order_id": "P1", "sku": "A", "ordered": 1, "received": 0}])
    state = write_state({"purchase_orders": orders, "order_lines": lines}, f"{scratch}/v1")
    assert os.path.isdir(f"{scratch}/v1/_state_complete")
    assert state["order_lines"].count() == 1


def test_publish_replaces_the_mart(spark, scratch):
    path = f"{scratch}/mart"
    publish_mart(spark.range(5), path)
    out = publish_mart(spark.range(3).withColumn("x", F.lit(1)), path, "mart")
    assert out.count() == 3
    assert spark.table("mart").count() == 3
