"""Properties of the plan and the loaders on the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replenish.operators import cleaning, demand, stock
from replenish.plans import landing, planning, receipts
from replenish.sinks import append_facts
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_plan_row_per_active_product_and_no_negative_units(spark, tables_root, folder):
    path = f"{tables_root}/{folder}"
    plan = planning.purchase_plan(spark, path)
    products = spark.read.parquet(f"{path}/products.parquet")
    active = products.filter((F.col("state") == "Activo") & (F.col("kind") == "Producto")).count()
    assert plan.count() == active
    assert plan.filter(F.col("units_to_order") < 0).count() == 0
    assert plan.filter(F.col("priority").isNull() | ~F.col("priority").between(1, 7)).count() == 0
    ranks = plan.groupBy("supplier").agg(F.count("*").alias("n"), F.max("sales_rank").alias("m"))
    assert ranks.filter(F.col("n") != F.col("m")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables_root):
    path = f"{tables_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            plan = planning.purchase_plan(spark, path)
            cols = [c for c in plan.columns if c != "computed_at"]
            fifo = receipts.apply_receipts_fifo(spark, path)
            results.append((spark_rows(plan, cols), spark_rows(fifo, fifo.columns)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0][0], results[1][0], "plan")
    assert_same_rows(results[0][1], results[1][1], "fifo")


def test_fifo_never_credits_more_than_offered(spark, tables_root):
    path = f"{tables_root}/sf0.1"
    chain = receipts.ReceiptChain(receipts.Context(spark, path))
    got = chain.applied_fifo.groupBy("sku").agg(
        F.sum(F.col("new_received") - F.col("received")).alias("credited"), F.max("units").alias("offered")
    )
    assert got.filter(F.col("credited") > F.col("offered") + 1e-9).count() == 0


def test_repeated_load_changes_nothing(spark, tables_root, scratch):
    path = f"{tables_root}/sf0.01"
    batch = landing.ingest_sales_documents(spark, path)
    target = f"{scratch}/sales"
    first = append_facts(batch, target, ["account", "document_id"])
    assert first == batch.count()
    assert append_facts(batch, target, ["account", "document_id"]) == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_velocity_equals_velocity_of_sales_cut_at_each_day(spark, tables_root, folder):
    """For every stored stock day, the running-window velocity equals the
    plain velocity over the sales dated up to that day (brute force: one
    aggregation per day), on that day's SKUs with positive stock."""
    path = f"{tables_root}/{folder}"
    raw = spark.read.parquet(f"{path}/raw_sales.parquet")
    levels = spark.read.parquet(f"{path}/stock_levels.parquet")
    totals = stock.positive_totals_by_day(levels)
    staged = cleaning.clean_sales(raw)
    running = demand.velocity_by_day(demand.daily_sales(staged), totals)
    cols = ["sku", "selling_days", "total_units", "first_sale", "last_sale", "daily_demand"]
    days = sorted(r["as_of"] for r in totals.select("as_of").distinct().collect())
    assert len(days) > 1
    for day in days:
        marks = totals.filter(F.col("as_of") == F.lit(day)).select("sku")
        cut = staged.filter(F.col("date") <= F.lit(day))
        plain = demand.velocity_from_daily(demand.daily_sales(cut))
        # a SKU with no sale yet counts 0 selling days; the rest stays null
        expected = marks.join(plain, "sku", "left").withColumn(
            "selling_days", F.coalesce("selling_days", F.lit(0))
        )
        got = running.filter(F.col("as_of") == F.lit(day))
        assert_same_rows(spark_rows(got, cols), spark_rows(expected, cols), f"{folder} {day}")


def test_traffic_light_history_does_not_depend_on_partitioning(spark, tables_root):
    path = f"{tables_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            light = planning.stock_traffic_light_history(spark, path)
            cols = [c for c in light.columns if c != "computed_at"]
            results.append(spark_rows(light, cols))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], "traffic light history")
