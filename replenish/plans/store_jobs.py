"""Jobs on one store: each reads what the jobs before it wrote and publishes its own rows.

Every job may be run again: documents, stock days and orders that are in the store already
are not added twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators import cleaning, demand, master_data, reconcile
from replenish.operators import orders as O
from replenish.plans.landing import LandingChain
from replenish.plans.planning import PlanChain
from replenish.plans.receipts import ReceiptChain, lines_with_state
from replenish.runtime import new_run_dir, stored
from replenish.sources import landed
from replenish.store import Store


def open_store(spark: SparkSession, tables_dir: str, root: str | None, job: str) -> Store:
    """A store that starts as the tables of a folder, in ``root`` or a new folder."""
    return Store.create(spark, root or new_run_dir(spark, job), tables_dir)


SALES_DAYS = "sales_days"


def _changed_days(store: Store, batch: DataFrame) -> DataFrame | None:
    """The months of the stored SKU-days that a batch of sales touches, with the batch in
    them; None if it touches none."""
    new = stored(demand.sales_days(batch), "new-sales-days")
    months = [r["month"] for r in new.select(F.trunc("date", "month").alias("month")).distinct().collect()]
    if not months:
        return None
    old = [store.read_months(SALES_DAYS, m, _month_end(m)) for m in months]
    for days in filter(None, old):
        new = new.unionByName(days)
    return new.groupBy("date", "sku").agg(*[F.sum(c).alias(c) for c in demand.SALES_DAY_SUMS])


def _month_end(start: dt.date) -> dt.date:
    return (start.replace(day=28) + dt.timedelta(4)).replace(day=1) - dt.timedelta(1)


def fill_sales_days(store: Store) -> None:
    """Build the stored SKU-days from the whole sales history, if the store has none."""
    if SALES_DAYS not in store.parts:
        store.commit(months={SALES_DAYS: demand.sales_days(store.read("raw_sales"))})


def plan_chain(store: Store, as_of=None) -> PlanChain:
    """The planning steps over the store, with demand from the stored SKU-days."""
    fill_sales_days(store)
    daily = demand.daily_from_sales_days(store.read(SALES_DAYS)) if store.parts[SALES_DAYS] else None
    return PlanChain(store.context(as_of), daily=daily)


def build_planning_tables(store: Store, as_of=None) -> dict[str, DataFrame]:
    """Publish the purchase plan and the stock traffic light together, in place of the last
    ones, unless the master data has duplicate keys."""
    chain = plan_chain(store, as_of)
    master_data.require_unique_keys(chain.t)
    return store.commit(
        replace={"purchase_plan": chain.plan, "stock_traffic_light": chain.traffic_light}
    )


def load_sales(store: Store) -> DataFrame:
    """Append the sale lines of landed documents that the store lacks, and the SKUs among
    them that the product master lacks; returns the lines.

    Where the store has SKU-days, the months that the lines belong to are brought up to date
    in the same version.
    """
    run = store.context()
    batch = stored(LandingChain(run).sales_batch, "sales-batch")
    orphans = cleaning.orphan_skus(batch, run.tables.products, run.as_of)
    if "orphan_skus" in store.parts:
        orphans = cleaning.new_documents(orphans, store.read("orphan_skus"), ["detected_on", "sku"])
    lines = batch.select(*cleaning.SALES_COLUMNS)
    days = _changed_days(store, lines) if SALES_DAYS in store.parts else None
    written = store.commit(
        append={"raw_sales": lines, "orphan_skus": orphans},
        months={SALES_DAYS: days} if days is not None else None,
    )
    return written["raw_sales"]


def load_returns(store: Store) -> DataFrame:
    """Append the lines of landed credit notes that the store lacks; returns them."""
    run = store.context()
    lines = cleaning.new_documents(LandingChain(run).return_lines, run.tables.returns)
    return store.commit(append={"returns": lines})["returns"]


def load_stock(store: Store) -> DataFrame:
    """Store the landed stock download as its day's snapshot, in place of an earlier one of
    the same day; returns the snapshot."""
    run = store.context()
    snapshot = stored(LandingChain(run).stock_snapshot, "stock-snapshot")
    levels = run.tables.stock_levels
    days = F.broadcast(snapshot.select("snapshot_date").distinct())  # one sync has one day
    if levels.join(days, "snapshot_date", "left_semi").isEmpty():
        store.commit(append={"stock_levels": snapshot})
    else:
        others = levels.join(days, "snapshot_date", "left_anti").select(*levels.columns)
        store.commit(replace={"stock_levels": others.unionByName(snapshot)})
    return snapshot


def detect_receipts(store: Store, as_of=None) -> None:
    """Credit the day's deliveries to the open orders and record their invoices, with the
    returned units that the store holds."""
    run = store.context(as_of)
    chain = ReceiptChain(run, returns=run.tables.returns)
    chain.caching = True
    try:
        store.commit(replace=chain.new_state())
    finally:
        chain.release()


def create_orders(
    store: Store, request: Callable[[DataFrame], DataFrame], as_of=None
) -> DataFrame:
    """Place the orders that ``request`` asks for, given the day's purchase plan; returns
    the new lines. Order ids that exist already are not created again."""
    chain = plan_chain(store, as_of)
    run, t = chain.ctx, chain.t
    plan = stored(chain.plan, "order-plan")
    created, _, orders, lines = O.create_orders(
        t.purchase_orders, t.order_lines, request(plan), plan, run.as_of
    )
    written = store.commit(
        replace={"purchase_orders": orders, "order_lines": lines, "created_lines": created}
    )
    return written["created_lines"]


def run_consecutive_days(store: Store, request: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Two business days: the first loads documents, detects deliveries and places orders,
    the second starts with its stock download and detects deliveries against those orders.

    The first day is the newest stock day in the store. Returns every order line at the
    end with the state of its order.
    """
    first = store.context().as_of
    load_sales(store)
    load_returns(store)
    detect_receipts(store, first)
    create_orders(store, request, first)
    load_stock(store)
    detect_receipts(store)
    return lines_with_state(store.read("purchase_orders"), store.read("order_lines"))


def reconcile_documents(store: Store) -> DataFrame:
    """Repair stored sales and returns from the later listing, and return what was done:
    target, account, document_id, listed_units, stored_units, action.

    Only documents that the listing has with a readable body are touched. Running it again
    finds nothing to do.
    """
    run = store.context()
    documents = landed.documents(run.tables.erp_relisting)
    documents = stored(
        documents.filter(F.col("document_id").isNotNull() & F.col("detail").isNotNull()),
        "listed-documents",
    )
    scope = documents.select(*cleaning.DOCUMENT_KEY).distinct()
    sides = {
        "sales": ("raw_sales", cleaning.dedupe_sales_lines(cleaning.sales_lines(documents))),
        "returns": ("returns", cleaning.return_lines(documents)),
    }
    report, changed = None, {}
    for target, (name, listed) in sides.items():
        old = store.read(name)
        actions = stored(reconcile.compare_documents(listed, old, scope), f"{target}-actions")
        if not actions.filter(F.col("action") != reconcile.KEEP).isEmpty():
            changed[name] = reconcile.repaired(old, listed, actions)
        rows = actions.select(F.lit(target).alias("target"), *actions.columns)
        report = rows if report is None else report.unionByName(rows)
    # the repair may change any day, so the SKU-days are summed anew
    sales = changed.get("raw_sales")
    days = {SALES_DAYS: demand.sales_days(sales)} if sales and SALES_DAYS in store.parts else {}
    store.commit(replace=changed | days)
    return report


def load_sales_documents(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The landed sale lines that were added to a store of the tables."""
    return load_sales(open_store(spark, tables_dir, out_dir, "load-sales"))


def refresh_daily_sales(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Units per SKU and day in a store of the tables: filled from the sales history, then
    brought up to date by loading the landed documents."""
    store = open_store(spark, tables_dir, out_dir, "daily-sales")
    fill_sales_days(store)
    load_sales(store)
    return store.read(SALES_DAYS).select("date", "sku", *demand.SALES_DAY_SUMS)


def load_return_documents(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """All landed return lines; those that a store of the tables lacked are added to it."""
    store = open_store(spark, tables_dir, out_dir, "load-returns")
    load_returns(store)
    return LandingChain(store.context()).return_lines


def load_stock_download(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The landed stock download, now the snapshot of its day in a store of the tables."""
    return load_stock(open_store(spark, tables_dir, out_dir, "load-stock"))


def log_orphan_skus(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The orphan SKUs that loading the landed sales added to the log."""
    store = open_store(spark, tables_dir, out_dir, "orphan-skus")
    load_sales(store)
    return store.read("orphan_skus")


def reconcile_documents_with_erp(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The repair of a store that starts as the tables of a folder."""
    return reconcile_documents(open_store(spark, tables_dir, out_dir, "reconcile"))
