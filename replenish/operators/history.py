"""Repairs and audits over the whole stored sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions import truncate_to_long
from replenish.operators.cleaning import SALES_COLUMNS


#: About how many sales rows a task groups at once.
_ROWS_PER_TASK = 500_000


def deduplicate_sales_history(sales: DataFrame) -> DataFrame:
    """One copy of each repeated sales row (all columns equal, nulls equal to
    nulls) with the number of copies.

    Most rows have no copy, so counting them before they are shuffled would only
    hold them in memory. They are dealt first, to more tasks the more rows there are.
    """
    tasks = sales.count() // _ROWS_PER_TASK + 1
    # copies meet without the quantity too, whose zeros may differ in sign
    dealt = sales.repartition(tasks, *(c for c in SALES_COLUMNS if c != "quantity"))
    return dealt.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def orphan_skus_all_history(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every SKU of the stored history that the product master lacks (exact
    text), with units sold (truncated), line count and first and last sale.

    The history is summed per SKU first (map-side partial aggregation, so a
    best seller leaves each task as one row), and only those per-SKU rows
    meet the product master. Spark would move an anti join below the sum, where every
    line is shuffled and sorted if the products turn out too many to broadcast.
    """
    per_sku = (
        sales.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    known = products.select("sku", F.lit(True).alias("known")).distinct()
    return per_sku.join(known, "sku", "left").filter(F.col("known").isNull()).select(
        "sku",
        truncate_to_long("units").alias("units_sold"),
        "lines",
        "first_date",
        "last_date",
    )
