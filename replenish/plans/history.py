"""Jobs over the whole stored sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.operators import history
from replenish.plans.context import Context
from replenish.runtime import new_run_dir


def deduplicate_sales_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair the sales history after repeated loads: one copy per repeated
    row with its count, written as a new version (never over the table being
    read) and returned from there."""
    t = Context(spark, tables_dir).tables
    path = out_dir or f"{new_run_dir(spark, 'sales_history')}/raw_sales_deduplicated"
    history.deduplicate_sales_history(t.raw_sales).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def orphan_skus_all_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs of the stored history that the product master lacks."""
    t = Context(spark, tables_dir).tables
    return history.orphan_skus_all_history(t.raw_sales, t.products)
