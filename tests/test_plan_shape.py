"""Physical plans stay inside the JVM and never pair rows blindly: no Python
UDF, no cartesian product or nested-loop join, and scans read only the
columns a job needs with its filters pushed into Parquet."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from replenish.operators import backtest, demand
from replenish.plans import landing, orders, planning, receipts
from tests.builders import d

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = {
    "purchase_plan": planning.purchase_plan,
    "traffic_light": lambda s, d: planning.PlanChain(planning.Context(s, d)).traffic_light,
    "stock_traffic_light_history": planning.stock_traffic_light_history,
    "ingest_sales_documents": landing.ingest_sales_documents,
    "ingest_stock_snapshot": landing.ingest_stock_snapshot,
    "match_receipts": receipts.match_receipts,
    "stock_rise_history": receipts.stock_rise_history,
    "order_summary": orders.order_summary,
    "on_order_units": orders.on_order_units,
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian_operators(spark, tables_root, name):
    text = _plan(JOBS[name](spark, f"{tables_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in text, f"{name} uses {op}"


def test_plan_reads_sales_once_and_only_needed_columns(spark, tables_root, monkeypatch):
    """Steps that are stored on the way count too."""
    plans, write = [], DataFrameWriter.parquet

    def seen(writer, *args, **options):
        plans.append(_plan(writer._df))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    plans.append(_plan(planning.purchase_plan(spark, f"{tables_root}/sf0.001")))
    text = "\n".join(plans)
    sales_scans = [
        block for block in text.split("Scan parquet")[1:] if "raw_sales.parquet" in block.split("ReadSchema")[0]
    ]
    assert len(sales_scans) == 1
    assert "GreaterThanOrEqual(date," in sales_scans[0]
    for block in sales_scans:
        schema = block.split("ReadSchema:")[1].splitlines()[0]
        assert "product_name" not in schema and "origin" not in schema and "number" not in schema


def test_snapshot_filter_reaches_the_scan(spark, tables_root):
    text = _plan(planning.stock_breakdown(spark, f"{tables_root}/sf0.001"))
    assert "EqualTo(snapshot_date," in text


def test_stored_sales_are_not_shuffled_for_new_documents(spark, tables_root):
    text = _plan(landing.ingest_sales_documents(spark, f"{tables_root}/sf0.001"))
    assert "BroadcastHashJoin" in text


def test_traffic_light_history_scans_each_table_once_and_joins_nothing_back(spark, tables_root):
    """Velocity comes from a running window over stock and sales totals, so
    the stock and sales tables are read once each with their filters pushed,
    and the only joins are with the supplier terms."""
    text = _plan(planning.stock_traffic_light_history(spark, f"{tables_root}/sf0.001"))
    scans = [block.split("ReadSchema")[0] for block in text.split("Scan parquet")[1:]]
    assert sum("stock_levels.parquet" in b for b in scans) == 1
    assert sum("raw_sales.parquet" in b for b in scans) == 1
    assert "GreaterThan(available,0.0)" in text and "GreaterThan(quantity,0.0)" in text
    assert text.count("Window (") == 1
    assert text.count("Join LeftOuter") == 2


@pytest.mark.parametrize("monthly", [demand.monthly_from_daily, backtest.monthly_at_month_starts])
def test_sales_are_shuffled_before_they_are_copied_for_each_day(spark, monthly):
    daily = spark.createDataFrame([("A", d("2026-01-05"), 2.0)], "sku string, date date, units double")
    plan = _plan(demand.monthly_baseline(monthly(daily, [d("2026-02-01"), d("2026-03-01")])))
    partitionings = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert len(partitionings) == 1
    assert re.fullmatch(r"sku#\d+", partitionings[0])


def test_horizon_factor_shuffles_each_product_once(spark):
    terms = "as_of date, sku string, lead_time_days long, safety_days long"
    products = [("A", 40, 5), ("A", 40, 5), ("B", 400, 5), ("C", None, 5), ("D", 40, None), ("E", -40, 5)]
    base = spark.createDataFrame([(d("2026-11-20"), *p) for p in products], terms)
    index = [(d("2026-11-20"), "A", month, float(month)) for month in (1, 2, 11)]
    index = spark.createDataFrame(index, "as_of date, sku string, month int, index double")
    factor = demand.horizon_factor(base, index)
    # November, December without an index, January
    assert {r["sku"]: r["seasonal_factor"] for r in factor.collect()} == {"A": pytest.approx(13 / 3), "B": 1.0}
    assert "month" not in " ".join(re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(factor)))
