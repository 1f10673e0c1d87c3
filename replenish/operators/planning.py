"""Replenishment planning: the purchase plan and the stock traffic light."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish import config as C
from replenish.functions import (
    at_most,
    is_blank,
    key,
    round_half_away,
    round_to_long,
    sequence_number,
    supplier_id_key,
    trim_ws,
)

PLAN_COLUMNS = [
    "supplier",
    "sku",
    "product_name",
    "category",
    "stock",
    "daily_rate",
    "projected_rate",
    "units_90d",
    "direct_units_90d",
    "bundle_units_90d",
    "seasonal_factor",
    "lead_time_days",
    "safety_days",
    "days_of_stock",
    "units_to_order",
    "warehouse_detail",
    "net_cost",
    "peak_units",
    "peak_month",
    "sales_rank",
    "status",
    "priority",
    "computed_at",
]

TRAFFIC_LIGHT_COLUMNS = [
    "sku",
    "stock",
    "daily_demand",
    "total_units",
    "selling_days",
    "days_of_stock",
    "lead_time_days",
    "safety_days",
    "reorder_point",
    "suggested_units",
    "colour",
    "supplier_id",
    "planning_state",
    "supplier_name",
    "last_sync",
    "last_sale",
    "computed_at",
]


def supplier_terms_by_product(product_sources: DataFrame, supplier_terms: DataFrame) -> DataFrame:
    """Per SKU key: supplier id and planning state from the product sources,
    with the supplier's name, lead time and safety days.

    Supplier ids match on the text before the first dot (``'12.0'`` is
    ``'12'``; where both have terms, the shorter id's count). The terms table
    has one row per supplier and is small, so the planner broadcasts it.
    """
    sources = product_sources.select(
        key("sku").alias("sku"),
        "supplier_id",
        "planning_state",
        supplier_id_key("supplier_id").alias("supplier_key"),
    )
    fields = ("supplier_name", "lead_time_days", "safety_days")
    terms = (
        supplier_terms.groupBy(supplier_id_key("supplier_id").alias("supplier_key"))
        .agg(F.min_by(F.struct(*fields), F.struct("supplier_id", *fields)).alias("first"))
        .select("supplier_key", *(f"first.{c}" for c in fields))
    )
    return sources.join(terms, "supplier_key", "left").drop("supplier_key")


def planned_supplier() -> Column:
    """The supplier a product is planned with."""
    blank = F.when(is_blank("supplier"), F.lit(C.NO_SUPPLIER))
    return blank.otherwise(trim_ws("supplier"))


def planning_base(
    products: DataFrame,
    demand: DataFrame,
    product_sources: DataFrame,
    supplier_terms: DataFrame,
    breakdown: DataFrame,
    days,
) -> DataFrame:
    """One row per business day and active product (state ``Activo``, kind
    ``Producto``, exact) with supplier, stock, 90-day demand, lead time,
    safety days and cost. Missing stock, demand and cost become 0; lead
    time, safety days and the warehouse list stay null.

    ``demand`` is keyed by (``as_of``, ``sku``) and ``breakdown`` by
    (``snapshot_date``, ``sku``); ``days`` lists the business days.
    """
    day_list = [F.lit(d).cast("date") for d in days]
    as_of = day_list[0] if len(day_list) == 1 else F.explode(F.array(*day_list))
    active = products.filter(
        (F.col("state") == F.lit(C.ACTIVE_STATE)) & (F.col("kind") == F.lit(C.PRODUCT_KIND))
    ).select(
        as_of.alias("as_of"),
        planned_supplier().alias("supplier"),
        key("sku").alias("sku"),
        "product_name",
        "category",
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )
    terms = supplier_terms_by_product(product_sources, supplier_terms).select(
        "sku", "lead_time_days", "safety_days"
    )
    stock = breakdown.withColumnRenamed("snapshot_date", "as_of")
    joined = (
        active.join(demand, ["as_of", "sku"], "left")
        .join(terms, "sku", "left")
        .join(stock, ["as_of", "sku"], "left")
    )
    zero = F.lit(0.0)
    return joined.select(
        "as_of",
        "supplier",
        "sku",
        "product_name",
        "category",
        F.coalesce(F.col("stock"), zero).alias("stock"),
        F.coalesce(F.col("daily_rate"), zero).alias("daily_rate"),
        F.coalesce(F.col("units_90d"), zero).alias("units_90d"),
        F.coalesce(F.col("direct_units_90d"), zero).alias("direct_units_90d"),
        F.coalesce(F.col("bundle_units_90d"), zero).alias("bundle_units_90d"),
        "last_sale",
        "lead_time_days",
        "safety_days",
        "warehouse_detail",
        "cost",
    )


def planned_terms(products: DataFrame, product_sources: DataFrame, supplier_terms: DataFrame, days) -> DataFrame:
    """Per business day and active product: supplier, lead time, safety days.

    The horizon factor needs only these, so it reads this narrow table
    rather than the whole planning base with its demand and stock joins.
    """
    day_list = [F.lit(d).cast("date") for d in days]
    as_of = day_list[0] if len(day_list) == 1 else F.explode(F.array(*day_list))
    active = products.filter(
        (F.col("state") == F.lit(C.ACTIVE_STATE)) & (F.col("kind") == F.lit(C.PRODUCT_KIND))
    ).select(as_of.alias("as_of"), planned_supplier().alias("supplier"), key("sku").alias("sku"))
    terms = supplier_terms_by_product(product_sources, supplier_terms).select(
        "sku", "lead_time_days", "safety_days"
    )
    return active.join(terms, "sku", "left")


def project_replenishment(base: DataFrame, factor: DataFrame) -> DataFrame:
    """Projected daily demand (rate x seasonal factor), units to order for
    the lead time plus safety days, and days of stock left.

    Units are 0 without a lead time and null when only the safety days are
    missing; days of stock are null without demand and negative when stock is.
    """
    f = factor.select("as_of", "sku", "seasonal_factor")
    p = F.col("daily_rate") * F.col("seasonal_factor")
    lead, safety = F.col("lead_time_days"), F.col("safety_days")
    need = round_half_away(F.col("projected_rate") * (lead + safety) - F.col("stock"))
    units = (
        F.when(lead.isNull(), F.lit(0))
        .when(safety.isNull(), F.lit(None))
        .otherwise(F.greatest(F.lit(0.0), need))
        .cast("bigint")
    )
    days = F.when(F.col("projected_rate") != 0, round_to_long(F.col("stock") / F.col("projected_rate")))
    return (
        base.join(f, ["as_of", "sku"], "left")
        .withColumn("seasonal_factor", F.coalesce(F.col("seasonal_factor"), F.lit(1.0)))
        .withColumn("projected_rate", p)
        .withColumn("units_to_order", units)
        .withColumn("days_of_stock", days.cast("bigint"))
    )


def classify_stock_status(projected: DataFrame) -> DataFrame:
    """Seven-way status and priority 1-7; the first matching test wins.

    A missing lead time is tested first for the status but only after the
    five demand and stock tests for the priority, so such rows often get 3, 4
    or 5. A comparison with a null never holds.
    """
    p, stock = F.col("projected_rate"), F.col("stock")
    lead, safety = F.col("lead_time_days"), F.col("safety_days")
    critical = (p > 0) & at_most(stock, p * lead)
    reorder = (p > 0) & at_most(stock, p * (lead + safety))
    ok = p > 0
    out_no_sales = (p == 0) & (stock == 0)
    idle = (p == 0) & (stock > 0)

    def chain(pairs, default):
        expr = None
        for cond, value in pairs:
            cond = F.coalesce(cond, F.lit(False))
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return expr.otherwise(default)

    status = chain(
        [
            (lead.isNull(), F.lit(C.STATUS_MISSING_DATA)),
            (critical, F.lit(C.STATUS_CRITICAL)),
            (reorder, F.lit(C.STATUS_REORDER)),
            (ok, F.lit(C.STATUS_OK)),
            (out_no_sales, F.lit(C.STATUS_OUT_NO_SALES)),
            (idle, F.lit(C.STATUS_IDLE)),
        ],
        F.lit(C.STATUS_REVIEW),
    )
    priority = chain(
        [
            (critical, F.lit(1)),
            (reorder, F.lit(2)),
            (ok, F.lit(3)),
            (out_no_sales, F.lit(4)),
            (idle, F.lit(5)),
            (lead.isNull(), F.lit(6)),
        ],
        F.lit(7),
    )
    return projected.withColumn("status", status).withColumn("priority", priority.cast("int"))


def supplier_sales_rank(planned: DataFrame) -> DataFrame:
    """Position within the supplier (and business day) by 90-day units,
    descending, then SKU.

    A catch-all supplier such as ``SIN PROVEEDOR`` can hold a large share of
    the catalogue, so the numbering does not use a single-task window.
    """
    ranked = sequence_number(
        planned,
        ["as_of", "supplier"],
        [F.col("units_90d").desc_nulls_last(), F.col("sku").asc_nulls_first()],
        "sales_rank",
    )
    return ranked.withColumn("sales_rank", F.col("sales_rank").cast("int"))


def net_cost() -> Column:
    """The cost without VAT."""
    return round_half_away(F.col("cost") / F.lit(C.VAT_DIVISOR), 2)


def purchase_plan(ranked: DataFrame, peak: DataFrame) -> DataFrame:
    """The purchase plan: planning base, projection, status and rank, with
    last year's peak month and the cost net of VAT; the 23 plan columns
    after the business day ``as_of``."""
    return (
        ranked.join(peak, ["as_of", "sku"], "left")
        .withColumn("peak_units", F.coalesce(F.col("peak_units"), F.lit(0.0)))
        .withColumn("seasonal_factor", round_half_away("seasonal_factor", 2))
        .withColumn("net_cost", net_cost())
        .withColumn("computed_at", F.current_timestamp())
        .select("as_of", *PLAN_COLUMNS)
    )


def stock_traffic_light(
    totals: DataFrame,
    velocity: DataFrame | None,
    product_sources: DataFrame,
    supplier_terms: DataFrame,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per SKU with positive stock: all-time demand, days of stock, reorder
    point, suggested quantity and a colour. Lead time defaults to 30 days and
    safety to 15; the product master is not consulted.

    ``by`` names extra key columns (such as the business day ``as_of``);
    they lead the output. ``velocity`` is None when ``totals`` already carry
    the velocity columns."""
    terms = supplier_terms_by_product(product_sources, supplier_terms)
    rows = totals
    if velocity is not None:
        v = velocity.select(*by, "sku", "daily_demand", "total_units", "selling_days", "last_sale")
        rows = rows.join(v, [*by, "sku"], "left")
    rows = rows.join(terms, "sku", "left")
    d = F.coalesce(F.col("daily_demand"), F.lit(0.0))
    lead = F.coalesce(F.col("lead_time_days"), F.lit(C.DEFAULT_LEAD_TIME_DAYS))
    safety = F.coalesce(F.col("safety_days"), F.lit(C.DEFAULT_SAFETY_DAYS))
    stock = F.col("stock")
    colour = (
        F.when(d == 0, F.lit(C.COLOUR_IDLE))
        .when(F.coalesce(at_most(stock, d * lead), F.lit(False)), F.lit(C.COLOUR_RED))
        .when(F.coalesce(at_most(stock, d * (lead + safety)), F.lit(False)), F.lit(C.COLOUR_YELLOW))
        .otherwise(F.lit(C.COLOUR_GREEN))
    )
    return rows.select(
        *by,
        "sku",
        "stock",
        d.alias("daily_demand"),
        F.coalesce(F.col("total_units"), F.lit(0.0)).alias("total_units"),
        F.coalesce(F.col("selling_days"), F.lit(0)).cast("bigint").alias("selling_days"),
        F.when(d == 0, F.lit(C.NO_DEMAND_DAYS))
        .otherwise(round_to_long(stock / d))
        .cast("bigint")
        .alias("days_of_stock"),
        lead.cast("bigint").alias("lead_time_days"),
        safety.cast("bigint").alias("safety_days"),
        round_to_long(d * (lead + safety)).alias("reorder_point"),
        F.greatest(F.lit(0), round_to_long(d * (lead + safety + C.EXTRA_COVER_DAYS) - stock))
        .cast("bigint")
        .alias("suggested_units"),
        colour.alias("colour"),
        "supplier_id",
        "planning_state",
        "supplier_name",
        "last_sync",
        "last_sale",
        F.current_timestamp().alias("computed_at"),
    )
