"""Deliveries shared among open lines, oldest order first."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replenish.operators.receipts import apply_receipts_fifo, settle_orders
from replenish.plans import receipts


def test_equal_lines_share_what_arrived(spark):
    """12 units arrive for two equal lines of 10 and a younger order's line."""
    lines = [("A", "s1", "Part", 10, None, 1.0), ("A", "s1", "Part", 10, 0, 1.0), ("B", "S1", "Part", 5, 1, 1.0)]
    order_lines = spark.createDataFrame(
        lines, "order_id string, sku string, product_name string, ordered long, received long, net_cost double"
    )
    matches = order_lines.select(
        "order_id",
        F.upper("sku").alias("sku"),
        F.when(F.col("order_id") == "A", "2026-01-01").otherwise("2026-02-01").cast("date").alias("ordered_on"),
        "ordered",
        F.coalesce("received", F.lit(0)).alias("received"),
        F.lit(12.0).alias("units"),
    )
    settled = settle_orders(order_lines, apply_receipts_fifo(matches), shared=True).collect()
    assert sorted((r["order_id"], r["received"]) for r in settled) == [("A", 2), ("A", 10)]


def test_detection_credits_no_more_than_arrived(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    chain = receipts.ReceiptChain(receipts.Context(spark, tables), policy=receipts.FIFO)
    credited = chain.applied.groupBy("sku").agg(F.sum(F.col("new_received") - F.col("received")).alias("credited"))
    over = credited.join(chain.rises, "sku", "left").filter("net_rise is null or credited > net_rise")
    assert chain.any_rise and chain.any_changed and over.isEmpty()
    before = spark.read.parquet(f"{tables}/order_lines.parquet").count()
    assert receipts.detect_receipts(spark, tables, policy=receipts.FIFO).select("order_id", "sku").count() >= before


def test_unknown_policy_is_refused(spark, tables_root):
    with pytest.raises(ValueError, match="unknown policy"):
        receipts.detect_receipts(spark, f"{tables_root}/sf0.001", policy="oldest")
