"""Reports behind the purchasing screens and the order-generation endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish import config as C
from replenish.functions import key, round_half_away, sequence_number, supplier_id_key
from replenish.operators.planning import PLAN_COLUMNS


def for_supplier(plan: DataFrame, supplier: str | None) -> DataFrame:
    """One supplier's rows, or all for ``'TODOS'``."""
    if supplier is None or supplier == C.ALL_SUPPLIERS:
        return plan
    return plan.filter(F.col("supplier") == F.lit(supplier))


def purchase_catalog(plan: DataFrame, supplier: str | None = C.NO_SUPPLIER) -> DataFrame:
    """One supplier's plan rows (``'TODOS'`` for all) in buying order: most
    urgent first, then largest quantities, then SKU; ``position`` is the
    1-based place in that order."""
    rows = for_supplier(plan, supplier)
    order = [
        F.col("priority").asc_nulls_first(),
        F.col("units_to_order").desc_nulls_last(),
        F.col("sku").asc_nulls_first(),
    ]
    numbered = sequence_number(rows, [], order, "position")
    return numbered.select(
        "position",
        "supplier",
        "sku",
        "product_name",
        "stock",
        "units_to_order",
        "status",
        "priority",
        "net_cost",
    )


def purchase_catalog_json(plan: DataFrame, supplier: str | None = C.ALL_SUPPLIERS) -> DataFrame:
    """The order-generation payload: selected plan rows ordered by supplier,
    priority, quantity (descending) and SKU, each as one JSON object of the
    23 plan columns with nulls written out and dates as ISO text."""
    rows = for_supplier(plan, supplier)
    order = [
        F.col("supplier").asc_nulls_first(),
        F.col("priority").asc_nulls_first(),
        F.col("units_to_order").desc_nulls_last(),
        F.col("sku").asc_nulls_first(),
    ]
    numbered = sequence_number(rows, [], order, "position")
    payload = F.to_json(
        F.struct(*[F.col(c) for c in PLAN_COLUMNS]), {"ignoreNullFields": "false"}
    )
    return numbered.select("position", "supplier", "sku", payload.alias("json"))


def supplier_sku_counts(active: DataFrame) -> DataFrame:
    """Planned products per supplier, for the supplier picker."""
    return active.groupBy("supplier").agg(F.count(F.lit(1)).alias("skus"))


def supplier_order_proposals(plan: DataFrame) -> DataFrame:
    """Per supplier, the order the plan proposes: lines, units, value net of
    VAT and the number of urgent (priority 1) lines."""
    rows = plan.filter(F.col("units_to_order") > 0)
    return rows.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_to_order").cast("bigint").alias("units"),
        round_half_away(F.sum(F.col("units_to_order") * F.col("net_cost")), 2).alias("value"),
        F.count_if(F.col("priority") == 1).alias("urgent_lines"),
    )


def critical_shortages(plan: DataFrame) -> DataFrame:
    """Products that run out before a new order could arrive, with the units
    to buy."""
    return plan.filter(F.col("status") == F.lit(C.STATUS_CRITICAL)).select(
        "supplier",
        "sku",
        "product_name",
        "stock",
        "projected_rate",
        "lead_time_days",
        "days_of_stock",
        "units_to_order",
    )


def open_order_ids(purchase_orders: DataFrame) -> DataFrame:
    """Distinct ids of orders in an open state (exact text)."""
    return (
        purchase_orders.filter(F.col("state").isin(*C.OPEN_ORDER_STATES))
        .select("order_id")
        .distinct()
    )


def open_lines(purchase_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order lines whose id has an open header, each line once."""
    return order_lines.join(open_order_ids(purchase_orders), "order_id", "left_semi")


def order_summary(purchase_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Each distinct order header with its line count and ordered and
    received units; an order without lines gives 0, null, null.

    Lines are summed per order id before the join, so an id held by several
    headers does not multiply its lines.
    """
    headers = purchase_orders.select(
        "order_id", "supplier", "ordered_on", "expected_on", "state", "total_units"
    ).distinct()
    per_order = order_lines.groupBy("order_id").agg(
        F.count("sku").alias("line_count"),
        F.sum("ordered").alias("units_ordered"),
        F.sum("received").alias("units_received"),
    )
    return headers.join(per_order, "order_id", "left").select(
        "order_id",
        "supplier",
        "ordered_on",
        "expected_on",
        "state",
        "total_units",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.col("units_ordered").cast("bigint").alias("units_ordered"),
        F.col("units_received").cast("bigint").alias("units_received"),
    )


def on_order_units(purchase_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units still expected per SKU from open orders: ordered minus received
    over lines with a received count; not clamped, null when no line has one."""
    lines = open_lines(purchase_orders, order_lines)
    pending = F.when(F.col("received").isNotNull(), F.col("ordered") - F.col("received"))
    return lines.groupBy(key("sku").alias("sku")).agg(
        F.sum(pending).cast("bigint").alias("units_on_order")
    )


def catalog_with_on_order(plan: DataFrame, on_order: DataFrame) -> DataFrame:
    """Plan rows with the units already on order beside the suggestion; the
    suggestion itself is not reduced."""
    return plan.join(on_order, "sku", "left").select(
        "supplier",
        "sku",
        "status",
        "units_to_order",
        F.coalesce(F.col("units_on_order"), F.lit(0)).cast("bigint").alias("units_on_order"),
    )


def pending_order_lines(
    purchase_orders: DataFrame, order_lines: DataFrame, order_id: str | None = None
) -> DataFrame:
    """Lines of open orders (optionally of one order) with units pending."""
    lines = open_lines(purchase_orders, order_lines)
    if order_id is not None:
        lines = lines.filter(F.col("order_id") == F.lit(order_id))
    return lines.select(
        "order_id",
        "sku",
        "product_name",
        "ordered",
        "received",
        (F.col("ordered") - F.col("received")).alias("pending"),
    )


def colliding_order_ids(purchase_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order ids held by more than one header, which breaks updates by id:
    headers, distinct suppliers and lines under each such id."""
    ids = (
        purchase_orders.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("headers"),
            F.count_distinct("supplier").alias("suppliers"),
        )
        .filter(F.col("headers") > 1)
    )
    lines = order_lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return ids.join(lines, "order_id", "left").select(
        "order_id",
        "headers",
        "suppliers",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def overdue_open_orders(purchase_orders: DataFrame, order_lines: DataFrame, as_of) -> DataFrame:
    """Open orders whose expected arrival is before the business day, with
    the days they are late, their line count and the units still pending
    (ordered minus received per line, never below 0, missing received as 0).

    Lines are summed per order id before the join, so an id held by several
    headers does not multiply them.
    """
    day = F.lit(as_of).cast("date")
    headers = (
        purchase_orders.filter(
            F.col("state").isin(*C.OPEN_ORDER_STATES) & (F.col("expected_on") < day)
        )
        .select("order_id", "supplier", "ordered_on", "expected_on", "state")
        .distinct()
    )
    pending = F.greatest(F.col("ordered") - F.coalesce(F.col("received"), F.lit(0)), F.lit(0))
    per_order = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(pending).alias("units_pending")
    )
    return headers.join(per_order, "order_id", "left").select(
        "order_id",
        "supplier",
        "ordered_on",
        "expected_on",
        "state",
        F.datediff(day, F.col("expected_on")).cast("int").alias("days_overdue"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.col("units_pending"), F.lit(0)).cast("bigint").alias("units_pending"),
    )


# A lead time above this many days is treated as a data error.
MAX_PLAUSIBLE_LEAD_DAYS = 365


def supplier_terms_audit(base: DataFrame, product_sources: DataFrame, supplier_terms: DataFrame) -> DataFrame:
    """Suppliers whose terms keep products out of a sound plan: a missing or
    zero lead time, one above a year, or missing safety days; with the
    number of active products planned with them.

    Products reach a supplier through their sources (ids compared before the
    first dot), as in the planning base.
    """
    lead, safety = F.col("lead_time_days"), F.col("safety_days")
    issues = F.array_compact(
        F.array(
            F.when(lead.isNull(), F.lit("missing_lead_time")),
            F.when(lead == 0, F.lit("zero_lead_time")),
            F.when(lead > MAX_PLAUSIBLE_LEAD_DAYS, F.lit("lead_time_over_a_year")),
            F.when(safety.isNull(), F.lit("missing_safety_days")),
        )
    )
    flagged = supplier_terms.select(
        "supplier_id",
        "supplier_name",
        "lead_time_days",
        "safety_days",
        supplier_id_key("supplier_id").alias("supplier_key"),
        issues.alias("issues"),
    ).filter(F.size("issues") > 0)
    planned = base.select("sku").distinct().join(
        product_sources.select(key("sku").alias("sku"), supplier_id_key("supplier_id").alias("supplier_key")),
        "sku",
    )
    counts = planned.groupBy("supplier_key").agg(F.count_distinct("sku").alias("active_products"))
    return flagged.join(counts, "supplier_key", "left").select(
        "supplier_id",
        "supplier_name",
        "lead_time_days",
        "safety_days",
        F.array_join("issues", ", ").alias("issues"),
        F.coalesce(F.col("active_products"), F.lit(0)).cast("bigint").alias("active_products"),
    )
