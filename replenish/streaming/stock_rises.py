"""Stock rises emitted as each new stock snapshot arrives.

The stream delivers whole snapshot days in date order. Each micro-batch sums
its days per SKU, compares every day with the one before it (the last day of
the previous batch comes from the carried totals) and appends the rises.
The carried totals are the per-SKU sums of the newest day seen, written per
batch, so a restarted batch reads the same totals it read the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions import key
from replenish.operators import stock
from replenish.runtime import new_run_dir
from replenish.sinks import read_if_exists
from replenish.streaming.common import (
    EPOCH,
    file_stream,
    latest_epoch,
    run_until_caught_up,
    write_epoch,
)

RISE_COLUMNS = ["snapshot_date", "previous_date", "sku", "stock_today", "stock_previous", "gross_rise"]


class StockRises:
    def __init__(self, root: str):
        self.totals_path = f"{root}/carried_totals"
        self.rises_path = f"{root}/rises"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        sums = (
            batch.filter(F.col("sku").isNotNull())
            .groupBy("snapshot_date", key("sku").alias("sku"))
            .agg(F.sum("available").alias("available"))
        )
        carried_epoch = latest_epoch(spark, self.totals_path, before=epoch)
        if carried_epoch is not None:
            carried = read_if_exists(spark, self.totals_path).filter(F.col(EPOCH) == carried_epoch)
            sums = sums.unionByName(carried.select("snapshot_date", "sku", "available"))
        sums = sums.persist()
        try:
            days = sums.select("snapshot_date").distinct()
            if days.isEmpty():
                return
            levels = sums.select("snapshot_date", "sku", F.col("available"))
            rises = stock.stock_rise_history(levels)
            write_epoch(rises.select(*RISE_COLUMNS), self.rises_path, epoch)
            newest = days.agg(F.max("snapshot_date").alias("d")).first()["d"]
            write_epoch(
                sums.filter(F.col("snapshot_date") == F.lit(newest)), self.totals_path, epoch
            )
        finally:
            sums.unpersist()

    def emitted(self, spark: SparkSession) -> DataFrame:
        rises = read_if_exists(spark, self.rises_path)
        if rises is None:
            return spark.createDataFrame(
                [],
                "snapshot_date date, previous_date date, sku string, stock_today double, "
                "stock_previous double, gross_rise double",
            )
        return rises.select(*RISE_COLUMNS)


def stock_rises_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the stock snapshot files under ``source`` not yet seen and
    return all rises emitted so far; progress lives under ``root``."""
    job = StockRises(root)
    stream = file_stream(spark, "stock_levels", source, max_files_per_trigger)
    run_until_caught_up(stream, job.handle, f"{root}/checkpoint")
    return job.emitted(spark)


def stream_stock_rises(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the tables folder's stock snapshots into day-over-day rises."""
    root = out_dir or new_run_dir(spark, "stream_stock_rises")
    return stock_rises_stream(spark, f"{tables_dir.rstrip('/')}/stock_levels.parquet", root)
