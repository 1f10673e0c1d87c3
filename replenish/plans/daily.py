"""The whole daily sequence as one job.

Order: not-null checks, sales, returns, stock, both marts, checks again,
receipt detection. The first failure stops the run (an exception), and every
step writes under the run folder, so a failed run leaves the stored tables as
they were and can simply be run again.

Stored facts are never copied: the run appends new sale and return lines and
the new stock day to folders of its own, and later steps read the stored
table together with what this run added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators import cleaning, demand
from replenish.plans.context import Context, business_day
from replenish.plans.landing import LandingChain
from replenish.plans.planning import PlanChain, quality_checks
from replenish.plans.receipts import ReceiptChain, run_detection
from replenish.runtime import new_run_dir, stored
from replenish.sinks import append_facts, publish_mart, read_if_exists, write_stock_snapshot
from replenish.sources.tables import empty_table


def _with_added(stored: DataFrame, added: DataFrame | None) -> DataFrame:
    return stored if added is None else stored.unionByName(added.select(*stored.columns))


def _stock_with_new_days(stored: DataFrame, new: DataFrame | None) -> DataFrame:
    """Stored snapshots with the run's days replacing any stored rows of the
    same days."""
    if new is None:
        return stored
    days = new.select("snapshot_date").distinct()
    kept = stored.join(F.broadcast(days), "snapshot_date", "left_anti")
    return kept.unionByName(new.select(*stored.columns))


def _checked(report: DataFrame) -> int:
    """The number of checks, once all of them have passed."""
    report = stored(report, "checks")
    cleaning.require_passed(report)
    return report.count()


def daily_batch_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily sequence and return one row per step with the rows it
    wrote. The business day of the marts and of receipt detection is the
    newest stock day after the stock load."""
    run = out_dir or new_run_dir(spark, "daily")
    ctx = Context(spark, tables_dir)
    steps: list[tuple[str, int]] = []

    steps.append(("checks_before", _checked(quality_checks(ctx))))

    landing = LandingChain(ctx)
    sales_path, returns_path = f"{run}/raw_sales_added", f"{run}/returns"
    # finding the new documents probes the whole sales history, so it is done once
    batch = stored(landing.sales_batch, "sales-batch")
    orphans = cleaning.orphan_skus(batch, ctx.tables.products, ctx.as_of)
    steps.append(("sales", append_facts(batch.select(*cleaning.SALES_COLUMNS), sales_path, ["account", "document_id"])))
    steps.append(("orphan_skus", append_facts(orphans, f"{run}/orphan_skus", ["detected_on", "sku"])))
    stored_returns = read_if_exists(spark, returns_path, "returns")
    steps.append(("returns", append_facts(landing.return_lines, returns_path, ["account", "document_id"])))

    stock_path = f"{run}/stock_levels_added"
    steps.append(("stock", write_stock_snapshot(landing.stock_snapshot, stock_path)))

    sales = _with_added(ctx.tables.raw_sales, read_if_exists(spark, sales_path, "raw_sales"))
    returns = read_if_exists(spark, returns_path, "returns")
    returns = returns if returns is not None else (stored_returns or empty_table(spark, "returns"))
    stock_levels = _stock_with_new_days(ctx.tables.stock_levels, read_if_exists(spark, stock_path, "stock_levels"))
    day = business_day(stock_levels)
    after = ctx.replaced(as_of=day, raw_sales=sales, stock_levels=stock_levels)

    # both marts start from the same SKU-days, so the sales are read and summed once
    chain = PlanChain(after, daily=stored(demand.daily_sales(sales), "sku-days"))
    chain.store_months()
    plan = publish_mart(chain.plan, f"{run}/purchase_plan", "purchase_plan")
    steps.append(("purchase_plan", plan.count()))
    light = publish_mart(chain.traffic_light, f"{run}/stock_traffic_light", "stock_traffic_light")
    steps.append(("stock_traffic_light", light.count()))

    steps.append(("checks_after", _checked(quality_checks(after, returns))))

    state = run_detection(ReceiptChain(after, returns=returns), f"{run}/order_state")
    steps.append(("order_lines", state["order_lines"].count()))
    steps.append(("invoice_ledger", state["invoice_ledger"].count()))

    return spark.createDataFrame(
        [(i + 1, name, rows, run) for i, (name, rows) in enumerate(steps)],
        "step int, name string, rows bigint, run_dir string",
    )
