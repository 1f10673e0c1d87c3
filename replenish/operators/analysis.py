"""Analyses of the stored history: money tied up in stock, run-out days, real
supplier lead times and what moved the stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish import config as C
from replenish.functions import key, round_half_away
from replenish.operators.receipts import open_order_lines
from replenish.operators.stock import snapshot_pairs

# Run-out days are looked for this many days ahead.
FORECAST_DAYS = 365
# The ledger cuts its list of order ids at this length.
LEDGER_ORDERS_LENGTH = 200


def overstock_report(projected: DataFrame) -> DataFrame:
    """Products stocked above what their projected demand needs over lead time,
    safety days and the extra cover, with the excess in units and net cost.

    A product without demand is excess in full; one of unknown cost has value 0.
    """
    lead = F.coalesce(F.col("lead_time_days"), F.lit(C.DEFAULT_LEAD_TIME_DAYS))
    safety = F.coalesce(F.col("safety_days"), F.lit(C.DEFAULT_SAFETY_DAYS))
    net_cost = round_half_away(F.col("cost") / F.lit(C.VAT_DIVISOR), 2)
    return (
        projected.withColumn(
            "target_stock", F.col("projected_rate") * (lead + safety + C.EXTRA_COVER_DAYS)
        )
        .withColumn("excess_units", F.col("stock") - F.col("target_stock"))
        .filter(F.col("excess_units") > C.TOLERANCE)
        .select(
            "supplier",
            "sku",
            "product_name",
            "stock",
            "projected_rate",
            "status",
            "target_stock",
            "excess_units",
            (F.col("excess_units") * F.coalesce(net_cost, F.lit(0.0))).alias("excess_value"),
        )
    )


def expected_arrivals(purchase_orders: DataFrame, order_lines: DataFrame, as_of) -> DataFrame:
    """(sku, day, units) still to come on open orders; ``day`` counts from
    ``as_of``. Late and undated orders are expected on the next day."""
    expected = (
        purchase_orders.filter(F.col("state").isin(*C.OPEN_ORDER_STATES))
        .groupBy("order_id")
        .agg(F.min("expected_on").alias("expected_on"))
    )
    days = F.datediff("expected_on", F.lit(as_of).cast("date"))
    return (
        open_order_lines(purchase_orders, order_lines)
        .join(expected, "order_id")
        .groupBy("sku", F.greatest(F.coalesce(days, F.lit(1)), F.lit(1)).alias("day"))
        .agg(F.sum(F.greatest(F.col("ordered") - F.col("received"), F.lit(0))).alias("units"))
    )


def stockout_forecast(projected: DataFrame, arrivals: DataFrame, as_of) -> DataFrame:
    """The first day, up to a year ahead, on which each selling product's stock
    and arrivals no longer cover its projected demand, and the next arrival
    after that day.

    Between two arrivals the stock falls evenly, so each such stretch gives its
    own first day without stock by a division. A SKU has at most one stretch for
    each day with arrivals.
    """
    selling = projected.filter("projected_rate > 0").select(
        "supplier", "sku", "stock", "projected_rate"
    )
    start = selling.select("sku", F.lit(1).alias("day"), F.lit(0).cast("long").alias("units"))
    by_day = start.unionByName(arrivals).groupBy("sku", "day").agg(F.sum("units").alias("units"))
    in_order = Window.partitionBy("sku").orderBy("day")
    stretches = by_day.select(
        "sku",
        "day",
        "units",
        F.sum("units").over(in_order).alias("arrived"),
        F.lead("day").over(in_order).alias("next_day"),
    )
    rows = selling.join(stretches, "sku").withColumn("out", _first_day_out())
    rows = rows.withColumn("out", F.min("out").over(Window.partitionBy("sku")))
    found = rows.groupBy("supplier", "sku", "stock", "projected_rate", "out").agg(
        F.sum("units").alias("units_on_order"),
        F.min(F.when((F.col("units") > 0) & (F.col("day") > F.col("out")), F.col("day"))).alias("next"),
    )
    today = F.lit(as_of).cast("date")
    return found.select(
        "supplier",
        "sku",
        "stock",
        "projected_rate",
        "units_on_order",
        F.date_add(today, F.col("out")).alias("stockout_on"),
        F.date_add(today, F.col("next")).alias("next_arrival"),
    )


def _first_day_out() -> Column:
    """First day of a stretch without stock, or null. The days beside the quotient
    are tried too, since it may be rounded."""
    held = F.col("stock") + F.col("arrived")
    quotient = F.ceil(F.least(held / F.col("projected_rate"), F.lit(2.0 * FORECAST_DAYS)))
    near = [F.greatest(F.col("day"), (quotient + k).cast("int")) for k in (-1, 0, 1)]
    end = F.least(F.coalesce("next_day", F.lit(FORECAST_DAYS + 1)), F.lit(FORECAST_DAYS + 1))
    return F.array_min(
        F.filter(
            F.array(*near),
            lambda t: (t < end) & (held - F.col("projected_rate") * t <= C.TOLERANCE),
        )
    )


def supplier_lead_times(invoice_ledger: DataFrame, supplier_terms: DataFrame) -> DataFrame:
    """Per supplier, the planned lead time beside the days its orders really took
    from the date in the order id to the first invoice in the ledger.

    Names are compared without apostrophes, which part of the ledger lost. Order
    ids that carry no valid date, or that the ledger may have cut, don't count.
    """
    ids = F.split("orders", ", ")
    whole = F.when(
        F.length("orders") >= LEDGER_ORDERS_LENGTH, F.slice(ids, 1, F.size(ids) - 1)
    ).otherwise(ids)
    date = F.regexp_extract("order_id", r"^OC-([0-9]{8})-", 1)
    ordered_on = F.try_to_timestamp(date, F.lit("yyyyMMdd")).cast("date")
    deliveries = (
        invoice_ledger.select(_name("supplier"), "processed_on", F.explode(whole).alias("order_id"))
        .groupBy("name", "order_id")
        .agg(F.min("processed_on").alias("processed_on"))
        .withColumn("days", F.datediff("processed_on", ordered_on))
        .filter("days IS NOT NULL")
    )
    taken = deliveries.groupBy("name").agg(
        F.count("*").alias("deliveries"),
        F.median("days").alias("median_days"),
        F.max("days").cast("long").alias("longest_days"),
    )
    return supplier_terms.withColumn("name", _name("supplier_name")).join(taken, "name", "left").select(
        "supplier_id",
        "supplier_name",
        F.col("lead_time_days").alias("planned_days"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        "median_days",
        "longest_days",
    )


def _name(column: str) -> Column:
    return F.replace(key(column), F.lit("'"), F.lit("")).alias("name")


def stock_movement_reconciliation(
    stock_levels: DataFrame, raw_sales: DataFrame, returns: DataFrame
) -> DataFrame:
    """Per stored day and SKU, the stock of the snapshot before, the units sold and
    returned since, today's stock and what they leave unexplained.

    Snapshots are taken in the morning, so a day's sales count after its snapshot.
    Sales and returns loaded twice count once. The table of calendar days between
    snapshots is broadcast: it has one row per day of stored stock.
    """
    pairs = snapshot_pairs(stock_levels)
    between = F.sequence("previous_date", F.date_sub("snapshot_date", 1))
    days = F.broadcast(pairs.select("snapshot_date", F.explode(between).alias("date")))
    stock = stock_levels.groupBy("snapshot_date", "sku").agg(F.sum("available").alias("available"))
    opening = stock.withColumnRenamed("snapshot_date", "previous_date").join(
        F.broadcast(pairs), "previous_date"
    )
    closing = stock.join(F.broadcast(pairs), "snapshot_date")
    sold = raw_sales.filter(~F.coalesce("is_quote", F.lit(False))).join(days, "date").distinct()
    returned = returns.join(days, "date").distinct()
    parts = {"opening": opening, "closing": closing, "sold": sold, "returned": returned}
    moves = None
    for name, rows in parts.items():
        units = "available" if name in ("opening", "closing") else "quantity"
        part = rows.filter("sku IS NOT NULL").select(
            "snapshot_date",
            key("sku").alias("sku"),
            *[(F.col(units) if other == name else F.lit(0.0)).alias(other) for other in parts],
        )
        moves = part if moves is None else moves.unionByName(part)
    sums = moves.groupBy("snapshot_date", "sku").agg(
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in parts]
    )
    return sums.join(F.broadcast(pairs), "snapshot_date").select(
        "snapshot_date",
        "previous_date",
        "sku",
        "opening",
        "sold",
        "returned",
        "closing",
        (F.col("closing") - F.col("opening") + F.col("sold") - F.col("returned")).alias("unexplained"),
    )
