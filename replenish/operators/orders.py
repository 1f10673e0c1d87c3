"""Purchase-order changes as set operations over tables of commands.

Each function takes the current ``(orders, lines)`` state and a DataFrame of
commands and returns the new state; nothing is updated in place, so a job can
write the result as a new version and a rerun from the same state gives the
same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish import config as C
from replenish.functions import key

ORDER_COLUMNS = [
    "order_id",
    "supplier",
    "ordered_on",
    "expected_on",
    "state",
    "total_units",
    "notes",
]
LINE_COLUMNS = ["order_id", "sku", "product_name", "ordered", "received", "net_cost"]


def order_slug(supplier) -> F.Column:
    """The supplier's first letters or digits (any script), upper-cased."""
    letters = F.regexp_replace(supplier, r"[^\p{L}\p{N}]", "")
    return F.upper(F.substring(letters, 1, C.ORDER_SLUG_LENGTH))


def order_id_for(supplier, as_of) -> F.Column:
    """``OC-<yyyyMMdd>-<slug>`` for an order placed on ``as_of``."""
    day = F.date_format(F.lit(as_of).cast("date"), "yyyyMMdd")
    return F.concat(F.lit(C.ORDER_ID_PREFIX + "-"), day, F.lit("-"), order_slug(supplier))


def new_orders(requests: DataFrame, plan: DataFrame, as_of) -> DataFrame:
    """One row per requested line (quantity > 0) of the orders the requests
    produce, one order per plan supplier, with the order's header fields.

    The arrival date is ``as_of`` plus the lead time of the supplier's
    lowest-position request, 15 days when that is missing or 0.
    """
    asked = requests.filter(F.col("quantity") > 0).select(
        "position", key("sku").alias("sku"), F.col("quantity").cast("bigint").alias("quantity")
    )
    items = asked.join(
        plan.select("sku", "supplier", "product_name", "net_cost", "lead_time_days"), "sku", "inner"
    )
    per_order = items.groupBy("supplier").agg(
        F.min_by("lead_time_days", "position").alias("lead"),
        F.sum("quantity").alias("total_units"),
    )
    lead = F.when(F.coalesce(F.col("lead"), F.lit(0)) == 0, F.lit(C.NEW_ORDER_LEAD_DAYS)).otherwise(
        F.col("lead")
    )
    headers = per_order.select(
        order_id_for(F.col("supplier"), as_of).alias("order_id"),
        "supplier",
        F.lit(as_of).cast("date").alias("ordered_on"),
        F.date_add(F.lit(as_of).cast("date"), lead.cast("int")).alias("expected_on"),
        F.lit(C.IN_TRANSIT).alias("state"),
        F.col("total_units").cast("bigint").alias("total_units"),
    )
    return items.join(headers, "supplier", "inner").select(
        "order_id",
        "supplier",
        "sku",
        F.substring("product_name", 1, C.ORDER_LINE_NAME_LENGTH).alias("product_name"),
        F.col("quantity").alias("ordered"),
        F.lit(0).cast("bigint").alias("received"),
        F.coalesce(F.col("net_cost"), F.lit(0.0)).alias("net_cost"),
        "ordered_on",
        "expected_on",
        "state",
        "total_units",
    )


def rejected_order_ids(created: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Ids of new orders that cannot be stored: the id already exists, or two
    suppliers produce the same id on one day."""
    per_id = created.groupBy("order_id").agg(F.count_distinct("supplier").alias("suppliers"))
    clash = per_id.filter(F.col("suppliers") > 1).select("order_id", F.lit("shared_by_suppliers").alias("reason"))
    existing = (
        per_id.join(purchase_orders.select("order_id").distinct(), "order_id", "left_semi")
        .select("order_id", F.lit("already_exists").alias("reason"))
    )
    return clash.unionByName(existing)


def create_orders(
    purchase_orders: DataFrame,
    order_lines: DataFrame,
    requests: DataFrame,
    plan: DataFrame,
    as_of,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Turn requests into orders. Returns ``(created, rejected, orders,
    lines)``: the accepted new lines with their header fields, the rejected
    ids, and the new state with the accepted orders appended."""
    produced = new_orders(requests, plan, as_of)
    rejected = rejected_order_ids(produced, purchase_orders)
    created = produced.join(rejected.select("order_id"), "order_id", "left_anti")
    headers = created.select(
        "order_id", "supplier", "ordered_on", "expected_on", "state", "total_units"
    ).distinct().withColumn("notes", F.lit(""))
    orders = purchase_orders.select(*ORDER_COLUMNS).unionByName(headers.select(*ORDER_COLUMNS))
    lines = order_lines.select(*LINE_COLUMNS).unionByName(created.select(*LINE_COLUMNS))
    return created, rejected, orders, lines


def set_order_state(
    purchase_orders: DataFrame, order_lines: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Set the state of every header named by a change. ``Recibido`` also
    fills every line of the order; going back to ``En camino`` leaves the
    quantities alone. When several changes name one order, ``Recibido`` wins.
    """
    per_id = changes.groupBy("order_id").agg(
        F.max((F.col("state") == F.lit(C.RECEIVED)).cast("int")).alias("to_received"),
        F.first("state", ignorenulls=True).alias("any_state"),
    )
    target = per_id.select(
        "order_id",
        F.when(F.col("to_received") == 1, F.lit(C.RECEIVED))
        .otherwise(F.col("any_state"))
        .alias("new_state"),
    )
    orders = purchase_orders.join(target, "order_id", "left").select(
        "order_id",
        "supplier",
        "ordered_on",
        "expected_on",
        F.coalesce(F.col("new_state"), F.col("state")).alias("state"),
        "total_units",
        "notes",
    )
    fill = target.filter(F.col("new_state") == F.lit(C.RECEIVED)).select(
        "order_id", F.lit(True).alias("fill")
    )
    lines = order_lines.join(fill, "order_id", "left").select(
        "order_id",
        "sku",
        "product_name",
        "ordered",
        F.when(F.col("fill"), F.col("ordered")).otherwise(F.col("received")).alias("received"),
        "net_cost",
    )
    return orders, lines


def delete_orders(
    purchase_orders: DataFrame, order_lines: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove the named orders with all their lines."""
    gone = ids.select("order_id").distinct()
    return (
        purchase_orders.join(gone, "order_id", "left_anti"),
        order_lines.join(gone, "order_id", "left_anti"),
    )


def receive_counted(
    purchase_orders: DataFrame, order_lines: DataFrame, counts: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add counted units to order lines, uncapped, and set each touched order
    to ``Recibido`` at 95 % of its ordered units, else ``Recibido parcial``;
    lines are not filled.

    ``counts`` has ``order_id``, ``sku``, ``ordered``, ``received`` (the
    line's stored values, which identify it) and ``quantity``. Returns
    ``(touched_lines, orders, lines)``.
    """
    c = counts.select(
        "order_id",
        "sku",
        "ordered",
        F.col("received").alias("received_before"),
        "quantity",
    ).groupBy("order_id", "sku", "ordered", "received_before").agg(
        F.max("quantity").alias("quantity")
    )
    touched = c.select("order_id").distinct()
    lines = order_lines.join(
        c,
        (order_lines["order_id"] == c["order_id"])
        & (order_lines["sku"] == c["sku"])
        & (order_lines["ordered"] == c["ordered"])
        & order_lines["received"].eqNullSafe(c["received_before"]),
        "left",
    ).select(
        order_lines["order_id"],
        order_lines["sku"],
        "product_name",
        order_lines["ordered"],
        F.when(
            c["quantity"].isNotNull(), F.coalesce(order_lines["received"], F.lit(0)) + c["quantity"]
        )
        .otherwise(order_lines["received"])
        .cast("bigint")
        .alias("received"),
        "net_cost",
    )
    totals = lines.join(touched, "order_id", "left_semi").groupBy("order_id").agg(
        F.sum("ordered").alias("t_ordered"), F.sum("received").alias("t_received")
    )
    closes = F.lit(C.CLOSE_DENOMINATOR) * F.coalesce(F.col("t_received"), F.lit(0)) >= F.lit(
        C.CLOSE_NUMERATOR
    ) * F.col("t_ordered")
    states = totals.select(
        "order_id",
        F.when(closes, F.lit(C.RECEIVED)).otherwise(F.lit(C.PARTLY_RECEIVED)).alias("new_state"),
    )
    orders = purchase_orders.join(states, "order_id", "left").select(
        "order_id",
        "supplier",
        "ordered_on",
        "expected_on",
        F.coalesce(F.col("new_state"), F.col("state")).alias("state"),
        "total_units",
        "notes",
    )
    touched_lines = lines.join(states, "order_id", "inner").select(
        "order_id", "sku", "ordered", "received", F.col("new_state").alias("state")
    )
    return touched_lines, orders, lines
