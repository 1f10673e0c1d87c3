"""Order reports and order-change jobs.

The change jobs take a DataFrame of commands (what the purchasing screens
send) and write the new orders and lines together as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.operators import orders as O
from replenish.operators import reports
from replenish.plans.context import Context
from replenish.plans.planning import PlanChain
from replenish.runtime import ensure_checkpoint_dir, new_run_dir
from replenish.sinks import write_state


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its line count and ordered and received units."""
    t = Context(spark, tables_dir).tables
    return reports.order_summary(t.purchase_orders, t.order_lines)


def on_order_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units still expected per SKU from open orders."""
    t = Context(spark, tables_dir).tables
    return reports.on_order_units(t.purchase_orders, t.order_lines)


def pending_order_lines(spark: SparkSession, tables_dir: str, order_id: str | None = None) -> DataFrame:
    """Lines of open orders with the units still pending."""
    t = Context(spark, tables_dir).tables
    return reports.pending_order_lines(t.purchase_orders, t.order_lines, order_id)


def colliding_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids held by more than one header."""
    t = Context(spark, tables_dir).tables
    return reports.colliding_order_ids(t.purchase_orders, t.order_lines)


def overdue_open_orders(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Open orders past their expected arrival, with the units still pending."""
    ctx = Context(spark, tables_dir, as_of)
    return reports.overdue_open_orders(ctx.tables.purchase_orders, ctx.tables.order_lines, ctx.as_of)


def create_purchase_orders(
    spark: SparkSession,
    tables_dir: str,
    requests: DataFrame,
    as_of=None,
    out_dir: str | None = None,
    plan: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Turn requested quantities of the purchase plan into new orders.

    Writes the orders and lines with the accepted orders appended, plus the
    rejected ids, as a new state; returns ``(created, rejected)`` read back.
    ``plan`` may pass a plan already built for the same day. The plan
    columns the orders need are checkpointed first: the four tables are
    then computed from that written copy, not from the plan's whole lineage.
    """
    ctx = Context(spark, tables_dir, as_of)
    ensure_checkpoint_dir(spark)
    plan = plan if plan is not None else PlanChain(ctx).plan
    needed = plan.select("sku", "supplier", "product_name", "net_cost", "lead_time_days").checkpoint()
    created, rejected, orders, lines = O.create_orders(
        ctx.tables.purchase_orders, ctx.tables.order_lines, requests, needed, ctx.as_of
    )
    state = write_state(
        {
            "purchase_orders": orders,
            "order_lines": lines,
            "created_lines": created,
            "rejected_order_ids": rejected,
        },
        out_dir or new_run_dir(spark, "create_purchase_orders"),
    )
    return state["created_lines"], state["rejected_order_ids"]


def change_order_state(
    spark: SparkSession, tables_dir: str, changes: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Apply state changes, write the new state and return every order with
    its lines after the change."""
    t = Context(spark, tables_dir).tables
    orders, lines = O.set_order_state(t.purchase_orders, t.order_lines, changes)
    state = write_state(
        {"purchase_orders": orders, "order_lines": lines},
        out_dir or new_run_dir(spark, "change_order_state"),
    )
    o, ln = state["purchase_orders"], state["order_lines"]
    return o.join(ln, "order_id", "left").select(
        "order_id", "supplier", "state", "sku", "ordered", "received"
    )


def delete_purchase_orders(
    spark: SparkSession, tables_dir: str, ids: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Delete orders with all their lines; return the remaining lines."""
    t = Context(spark, tables_dir).tables
    orders, lines = O.delete_orders(t.purchase_orders, t.order_lines, ids)
    state = write_state(
        {"purchase_orders": orders, "order_lines": lines},
        out_dir or new_run_dir(spark, "delete_purchase_orders"),
    )
    return state["order_lines"]


def receive_counted_units(
    spark: SparkSession, tables_dir: str, counts: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Add counted units to lines, set touched orders received or partly
    received, write the new state and return the touched lines."""
    t = Context(spark, tables_dir).tables
    touched, orders, lines = O.receive_counted(t.purchase_orders, t.order_lines, counts)
    state = write_state(
        {"purchase_orders": orders, "order_lines": lines, "touched_lines": touched},
        out_dir or new_run_dir(spark, "receive_counted_units"),
    )
    return state["touched_lines"]
