"""Stock roll-ups and day-over-day stock changes.

The three roll-ups differ in input and output on purpose: the consolidated
view and the breakdown count every row of the day (negatives included), the
positive totals only staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from replenish.config import LIST_SEPARATOR, TOLERANCE
from replenish.functions import key, round_to_long


def _sorted_list(entry, sort_struct) -> F.Column:
    """``' | '``-joined entries sorted by ``sort_struct``; null when empty.

    Per SKU the list holds one entry per stock row of the day, so its length
    is bounded by the number of accounts times warehouses (plus repeats).
    """
    items = F.array_sort(F.collect_list(F.when(entry.isNotNull(), F.struct(sort_struct, entry.alias("t")))))
    joined = F.array_join(F.transform(items, lambda x: x["t"]), LIST_SEPARATOR)
    return F.when(F.size(items) > 0, joined)


def stock_consolidated(today: DataFrame) -> DataFrame:
    """Per SKU over all of the day's rows: on-hand, reserved and available
    totals, last sync, and ``account/warehouse:units`` per location."""
    units = round_to_long("available")
    entry = F.when(
        F.col("available").isNotNull(),
        F.concat(F.col("account"), F.lit("/"), F.col("warehouse"), F.lit(":"), units.cast("string")),
    )
    return (
        today.filter(F.col("sku").isNotNull())
        .groupBy(key("sku").alias("sku"))
        .agg(
            F.sum("on_hand").alias("on_hand"),
            F.sum("reserved").alias("reserved"),
            F.sum("available").alias("available"),
            F.max("synced_at").alias("last_sync"),
            _sorted_list(entry, F.struct("account", "warehouse", units.alias("u"))).alias("locations"),
        )
    )


def stock_breakdown(today: DataFrame) -> DataFrame:
    """Per SKU, the day's available total (negatives included) and a
    ``warehouse:units`` list sorted by warehouse, then units."""
    return stock_breakdown_by_day(today).drop("snapshot_date")


def stock_breakdown_by_day(levels: DataFrame) -> DataFrame:
    """``stock_breakdown`` for every snapshot day of ``levels`` at once."""
    units = round_to_long("available")
    entry = F.when(
        F.col("available").isNotNull(),
        F.concat(F.col("warehouse"), F.lit(":"), units.cast("string")),
    )
    return (
        levels.filter(F.col("sku").isNotNull())
        .groupBy("snapshot_date", key("sku").alias("sku"))
        .agg(
            F.sum("available").alias("stock"),
            _sorted_list(entry, F.struct("warehouse", units.alias("u"))).alias("warehouse_detail"),
        )
    )


def stock_positive_totals(staged_stock: DataFrame) -> DataFrame:
    """Per SKU of the staged (positive) stock: available, on-hand and
    reserved totals and last sync."""
    return staged_stock.groupBy(key("sku").alias("sku")).agg(
        F.sum("available").alias("stock"),
        F.sum("on_hand").alias("on_hand"),
        F.sum("reserved").alias("reserved"),
        F.max("synced_at").alias("last_sync"),
    )


def positive_totals_by_day(stock_levels: DataFrame) -> DataFrame:
    """Per stored snapshot day (``as_of``) and SKU: the positive-stock
    totals of that day, as ``stock_positive_totals`` gives for one day."""
    staged = stock_levels.filter(F.col("sku").isNotNull() & (F.col("available") > 0))
    return staged.groupBy(F.col("snapshot_date").alias("as_of"), key("sku").alias("sku")).agg(
        F.sum("available").alias("stock"),
        F.sum("on_hand").alias("on_hand"),
        F.sum("reserved").alias("reserved"),
        F.max("synced_at").alias("last_sync"),
    )


def previous_snapshot_day(stock_levels: DataFrame, day):
    """The latest snapshot date before ``day`` (missing days are skipped), or
    None. One aggregated value comes back to the driver."""
    row = (
        stock_levels.filter(F.col("snapshot_date") < F.lit(day).cast("date"))
        .agg(F.max("snapshot_date").alias("d"))
        .first()
    )
    return row["d"] if row else None


def stock_delta(stock_levels: DataFrame, today, yesterday) -> DataFrame:
    """Per SKU, available today minus yesterday summed over all warehouses
    (a move between warehouses nets out); only rises, and no differences
    that the summing of fractions alone makes.

    Both days are read in one scan and summed per side in a single
    aggregation, so no join is needed and each side counts once.
    """
    t = F.lit(today).cast("date")
    days = [t] if yesterday is None else [t, F.lit(yesterday).cast("date")]
    rows = stock_levels.filter(F.col("snapshot_date").isin(*days) & F.col("sku").isNotNull())
    is_today = F.col("snapshot_date") == t
    out = rows.groupBy(key("sku").alias("sku")).agg(
        F.coalesce(F.sum(F.when(is_today, F.col("available"))), F.lit(0.0)).alias("stock_today"),
        F.coalesce(F.sum(F.when(~is_today, F.col("available"))), F.lit(0.0)).alias("stock_yesterday"),
    )
    return out.withColumn("gross_rise", F.col("stock_today") - F.col("stock_yesterday")).filter(
        F.col("gross_rise") > TOLERANCE
    )


def snapshot_pairs(stock_levels: DataFrame) -> DataFrame:
    """Each snapshot date with the latest earlier one: one row per stored day."""
    days = stock_levels.select("snapshot_date").distinct()
    w = Window.orderBy("snapshot_date")
    return days.select(
        "snapshot_date", F.lag("snapshot_date").over(w).alias("previous_date")
    ).filter(F.col("previous_date").isNotNull())


def stock_rise_history(stock_levels: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Day-over-day rises per SKU for every pair of consecutive snapshots.

    Sums per (day, SKU) are taken once; each day's sums then play "today"
    for their own pair and "previous" for the next day's pair. Rather than a
    full outer join, both roles are unioned and summed again, which keeps
    each SKU on either side. The pair table has one row per snapshot day and
    is broadcast, so no shuffle groups rows by date alone.
    """
    pairs = snapshot_pairs(stock_levels) if pairs is None else pairs
    sums = (
        stock_levels.filter(F.col("sku").isNotNull())
        .groupBy("snapshot_date", key("sku").alias("sku"))
        .agg(F.sum("available").alias("available"))
    )
    p = F.broadcast(pairs)
    as_today = sums.join(p, "snapshot_date").select(
        "snapshot_date",
        "previous_date",
        "sku",
        F.col("available").alias("t"),
        F.lit(None).cast("double").alias("p"),
    )
    as_previous = sums.join(
        p.withColumnRenamed("snapshot_date", "next_date"),
        sums["snapshot_date"] == F.col("previous_date"),
    ).select(
        F.col("next_date").alias("snapshot_date"),
        "previous_date",
        "sku",
        F.lit(None).cast("double").alias("t"),
        F.col("available").alias("p"),
    )
    both = as_today.unionByName(as_previous)
    out = both.groupBy("snapshot_date", "previous_date", "sku").agg(
        F.coalesce(F.sum("t"), F.lit(0.0)).alias("stock_today"),
        F.coalesce(F.sum("p"), F.lit(0.0)).alias("stock_previous"),
    )
    return out.withColumn("gross_rise", F.col("stock_today") - F.col("stock_previous")).filter(
        F.col("gross_rise") > TOLERANCE
    )


def approx_warehouse_sku_counts(stock_levels: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct SKUs per snapshot day and warehouse, with the
    exact row count. HyperLogLog++ sketches merge on the map side, so the
    state per group stays a few kilobytes however many rows it has."""
    return stock_levels.groupBy("snapshot_date", "warehouse_id").agg(
        F.approx_count_distinct(key("sku"), relative_sd).cast("double").alias("sku_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )
