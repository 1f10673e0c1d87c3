"""Receipt detection: infer supplier deliveries from two signals, stock rises
and new purchase invoices, and bring purchase orders up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish import config as C
from replenish.config import TOLERANCE
from replenish.functions import key, running_sum, sequence_number, trim_ws, truncate_to_long
from replenish.operators.reports import open_order_ids


def net_stock_rises(delta: DataFrame, returns: DataFrame, returns_day) -> DataFrame:
    """Stock rises less the customer returns booked on ``returns_day`` (the
    day before): what remains above 0 may be a supplier delivery."""
    returned = (
        returns.filter(F.col("date") == F.lit(returns_day).cast("date"))
        .groupBy(key("sku").alias("sku"))
        .agg(F.sum("quantity").alias("returned"))
    )
    out = delta.join(returned, "sku", "left").withColumn(
        "returned", F.coalesce(F.col("returned"), F.lit(0.0))
    )
    return out.withColumn("net_rise", F.col("gross_rise") - F.col("returned")).filter(
        F.col("net_rise") > TOLERANCE
    )


def filter_purchase_invoices(latest: DataFrame) -> DataFrame:
    """Invoices of spare parts delivered to an allowed warehouse: the
    warehouse key is allowed, the category is null (an empty text is not) and
    the type is not a credit or debit note (exact text; a null type passes)."""
    excluded = F.coalesce(F.col("doc_type").isin(*C.EXCLUDED_PURCHASE_TYPES), F.lit(False))
    return latest.filter(
        key("warehouse").isin(*C.WAREHOUSES.values())
        & F.col("category").isNull()
        & ~excluded
    ).select(
        "file_id",
        "row_number",
        trim_ws("invoice_number").alias("invoice_number"),
        trim_ws("supplier_name").alias("supplier"),
    )


def unprocessed_invoices(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (invoice, supplier) pairs not yet in the ledger (exact text)."""
    seen = ledger.select("invoice_number", "supplier")
    return (
        invoices.select("invoice_number", "supplier")
        .distinct()
        .join(seen, ["invoice_number", "supplier"], "left_anti")
    )


def open_order_lines(purchase_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Lines of open orders with the order's supplier and date; received is 0
    when missing. When an id has several open headers, the earliest order
    (then the smallest supplier) supplies them."""
    headers = (
        purchase_orders.filter(F.col("state").isin(*C.OPEN_ORDER_STATES))
        .groupBy("order_id")
        .agg(F.min(F.struct("ordered_on", "supplier")).alias("h"))
        .select("order_id", "h.ordered_on", "h.supplier")
    )
    return order_lines.join(headers, "order_id", "inner").select(
        "order_id",
        "supplier",
        "ordered_on",
        key("sku").alias("sku"),
        "ordered",
        F.coalesce(F.col("received"), F.lit(0)).cast("bigint").alias("received"),
    )


def delivering_supplier_lines(open_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Open lines whose supplier (by key) sent a new invoice."""
    suppliers = invoices.select(key("supplier").alias("supplier_key")).distinct()
    return open_lines.join(
        suppliers, key(open_lines["supplier"]) == suppliers["supplier_key"], "left_semi"
    )


def match_receipts(
    open_lines: DataFrame,
    invoices: DataFrame,
    rises: DataFrame,
    *,
    any_invoice: bool,
    any_rise: bool,
) -> DataFrame:
    """Units offered to each candidate open line.

    With rises, candidates are the open lines of rising SKUs (only of
    invoicing suppliers when any invoice exists) and each is offered its
    SKU's net rise. With invoices but no rise, every line of an invoicing
    supplier is offered the ordered quantity of its SKU's oldest candidate.
    With neither signal nothing is matched. Both tests are global to the run.
    """
    cols = ["order_id", "sku", "ordered_on", "ordered", "received"]
    if any_rise:
        lines = delivering_supplier_lines(open_lines, invoices) if any_invoice else open_lines
        r = rises.select("sku", F.col("net_rise").alias("units"))
        return lines.join(r, "sku", "inner").select(*cols, "units")
    if any_invoice:
        lines = delivering_supplier_lines(open_lines, invoices)
        oldest = lines.groupBy("sku").agg(
            F.min_by("ordered", F.struct("ordered_on", "order_id", "ordered")).alias("units")
        )
        return lines.join(oldest, "sku", "inner").select(
            *cols, F.col("units").cast("double").alias("units")
        )
    return open_lines.select(*cols, F.lit(None).cast("double").alias("units")).limit(0)


def apply_receipts_each(matches: DataFrame) -> DataFrame:
    """Credit the whole offered units to every matched line, capped at the
    ordered quantity and truncated toward zero."""
    received = F.coalesce(F.col("received"), F.lit(0))
    new = truncate_to_long(F.least(received + F.col("units"), F.col("ordered")))
    return matches.withColumn("new_received", new).withColumn(
        "changed", F.col("new_received") != received
    )


def apply_receipts_fifo(matches: DataFrame) -> DataFrame:
    """Share each SKU's offered units among its lines, oldest order first.

    Each line takes min(pending, what is left), never below 0, so the total
    credited per SKU never exceeds the units offered. "What is left" is the
    offer minus the pending units of the lines before, from a running sum
    that spreads a busy SKU over many tasks.
    """
    received = F.coalesce(F.col("received"), F.lit(0))
    need = F.greatest(F.col("ordered") - received, F.lit(0)).cast("double")
    order = [
        F.col("ordered_on").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("ordered").asc_nulls_first(),
        F.col("received").asc_nulls_first(),
    ]
    with_before = running_sum(matches, need, ["sku"], order, "need_before", exclusive=True)
    left = F.greatest(F.col("units") - F.col("need_before"), F.lit(0.0))
    grant = F.least(need, left)
    return with_before.withColumn(
        "new_received", truncate_to_long(received + grant)
    ).withColumn("changed", F.col("new_received") != received).drop("need_before")


def touched_orders(applied: DataFrame) -> DataFrame:
    """Ids of orders with at least one changed line."""
    return applied.filter(F.col("changed")).select("order_id").distinct()


def settle_orders(order_lines: DataFrame, applied: DataFrame, *, shared: bool = False) -> DataFrame:
    """Lines of touched orders after the update, with the order's new state.

    A line takes its new received count where matched, else its stored count
    (missing as 0). An order whose received total reaches 95 % of a positive
    ordered total becomes ``Recibido`` and every line is filled; otherwise it
    goes back to ``En camino``. The 95 % test is done in integers
    (20 x received >= 19 x ordered), so it is exact.

    Matched lines are found again by order, SKU key and their ordered and
    stored received counts: lines equal in all of these receive the same
    update, so one result row per such group is joined back. Where the offer was
    ``shared`` among the lines, equal lines may receive different counts: they
    are numbered, and the largest count goes to the first.
    """
    touched = touched_orders(applied)
    same = ["order_id", "sku_key", "ordered", "received_before"]
    updates = applied.select(
        "order_id",
        F.col("sku").alias("sku_key"),
        "ordered",
        F.col("received").alias("received_before"),
        "new_received",
    )
    if shared:
        updates = sequence_number(updates, same, [F.col("new_received").desc()], "copy")
    else:
        updates = updates.groupBy(*same).agg(F.max("new_received").alias("new_received"))
    lines = order_lines.join(touched, "order_id", "left_semi").select(
        "*",
        key("sku").alias("sku_key"),
        F.coalesce(F.col("received"), F.lit(0)).cast("bigint").alias("received_before"),
    )
    if shared:
        order = [F.col("product_name").asc_nulls_first(), F.col("net_cost").asc_nulls_first()]
        lines = sequence_number(lines, same, order, "copy")
        same = [*same, "copy"]
    lines = lines.join(updates, same, "left").withColumn(
        "received", F.coalesce(F.col("new_received"), F.col("received_before"))
    )
    totals = lines.groupBy("order_id").agg(
        F.sum("ordered").alias("t_ordered"), F.sum("received").alias("t_received")
    )
    closes = (F.col("t_ordered") > 0) & (
        F.lit(C.CLOSE_DENOMINATOR) * F.col("t_received")
        >= F.lit(C.CLOSE_NUMERATOR) * F.col("t_ordered")
    )
    states = totals.select(
        "order_id",
        F.when(closes, F.lit(C.RECEIVED)).otherwise(F.lit(C.IN_TRANSIT)).alias("state"),
    )
    out = lines.join(states, "order_id", "inner")
    received = F.when(F.col("state") == F.lit(C.RECEIVED), F.col("ordered")).otherwise(
        F.col("received")
    )
    return out.select(
        "order_id",
        "sku",
        "product_name",
        "ordered",
        received.cast("bigint").alias("received"),
        "net_cost",
        "state",
    )


def record_invoices(
    invoices: DataFrame,
    touched_headers: DataFrame,
    *,
    file_id: str | None,
    processed_on,
    any_changed: bool,
) -> DataFrame:
    """Ledger rows for the run's new invoices, when any line was updated.

    Each invoice lists the sorted distinct ids of touched orders of its
    supplier (by key), joined by ``', '`` and cut to 200 characters. Only the
    smallest ids can reach those 200 characters, so each supplier keeps at
    most ``limit // 3 + 2`` ids (every id takes at least one character plus
    the separator, one empty id aside); the top-k filter runs partially
    before the shuffle, so a supplier with many orders stays cheap.
    """
    if not any_changed:
        return invoices.select(
            "invoice_number",
            "supplier",
            F.lit(processed_on).cast("date").alias("processed_on"),
            F.lit(file_id).cast("string").alias("file_id"),
            F.lit("").alias("orders"),
        ).limit(0)
    keep = C.LEDGER_ORDERS_LENGTH // 3 + 2
    ids = touched_headers.select(key("supplier").alias("supplier_key"), "order_id").distinct()
    w = Window.partitionBy("supplier_key").orderBy(F.col("order_id").asc())
    first_ids = ids.withColumn("n", F.row_number().over(w)).filter(F.col("n") <= keep)
    lists = first_ids.groupBy("supplier_key").agg(
        F.substring(
            F.array_join(F.array_sort(F.collect_list("order_id")), C.LEDGER_ORDERS_SEPARATOR),
            1,
            C.LEDGER_ORDERS_LENGTH,
        ).alias("orders")
    )
    inv = invoices.select("invoice_number", "supplier", key("supplier").alias("supplier_key"))
    return inv.join(lists, "supplier_key", "left").select(
        "invoice_number",
        "supplier",
        F.lit(processed_on).cast("date").alias("processed_on"),
        F.lit(file_id).cast("string").alias("file_id"),
        F.coalesce(F.col("orders"), F.lit("")).alias("orders"),
    )


def apply_settlement(
    purchase_orders: DataFrame, order_lines: DataFrame, settled: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The new (orders, lines) state: settled lines replace their order's
    lines and settled orders take their new state; everything else is kept."""
    states = settled.select("order_id", F.col("state").alias("new_state")).distinct()
    orders = purchase_orders.join(states, "order_id", "left").select(
        "order_id",
        "supplier",
        "ordered_on",
        "expected_on",
        F.coalesce(F.col("new_state"), F.col("state")).alias("state"),
        "total_units",
        "notes",
    )
    kept = order_lines.join(states, "order_id", "left_anti")
    lines = kept.unionByName(settled.drop("state"))
    return orders, lines


__all__ = [
    "apply_receipts_each",
    "apply_receipts_fifo",
    "apply_settlement",
    "delivering_supplier_lines",
    "filter_purchase_invoices",
    "match_receipts",
    "net_stock_rises",
    "open_order_ids",
    "open_order_lines",
    "record_invoices",
    "settle_orders",
    "touched_orders",
    "unprocessed_invoices",
]
