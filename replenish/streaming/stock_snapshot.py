"""Loading landed stock pages as a stream, keeping the day's snapshot current.

Pages of one download may arrive in any order and split over micro-batches.
The first surviving item per account, warehouse and SKU (by page, then
position) must win even when its page comes later, so each batch merges its
items with the snapshot the previous batch published and publishes the
result as a new version; readers take the newest version. A batch that
brings nothing publishes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.functions import utc_date
from replenish.operators import cleaning
from replenish.runtime import new_run_dir
from replenish.sinks import read_if_exists
from replenish.sources import landed
from replenish.sources.tables import SCHEMAS
from replenish.streaming.common import EPOCH, file_stream, latest_epoch, run_until_caught_up, write_epoch

CANDIDATE_COLUMNS = [
    "account",
    "warehouse_id",
    "warehouse",
    "page",
    "position",
    "synced_at",
    "sku",
    "on_hand",
    "reserved",
    "available",
]


class StockSnapshotStream:
    def __init__(self, root: str):
        self.versions_path = f"{root}/snapshot_versions"

    def _published(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        epoch = latest_epoch(spark, self.versions_path, before=before)
        if epoch is None:
            return None
        return read_if_exists(spark, self.versions_path).filter(F.col(EPOCH) == epoch)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = cleaning.stock_rows(landed.stock_page_items(batch)).select(*CANDIDATE_COLUMNS)
        rows = rows.persist()
        try:
            if rows.isEmpty():
                return
            previous = self._published(spark, before=epoch)
            if previous is not None:
                rows = rows.unionByName(previous.select(*CANDIDATE_COLUMNS))
            cols = [c for c in CANDIDATE_COLUMNS if c not in ("account", "warehouse_id")]
            merged = (
                rows.groupBy("account", "warehouse_id", F.upper("sku").alias("sku_key"))
                .agg(F.min_by(F.struct(*cols), F.struct("page", "position")).alias("r"))
                .select("account", "warehouse_id", "r.*")
                .select(*CANDIDATE_COLUMNS)
            )
            write_epoch(merged, self.versions_path, epoch)
        finally:
            rows.unpersist()

    def published(self, spark: SparkSession) -> DataFrame:
        current = self._published(spark)
        if current is None:
            return spark.createDataFrame([], SCHEMAS["stock_levels"])
        return current.select(
            utc_date("synced_at").alias("snapshot_date"), *cleaning.STOCK_COLUMNS[1:]
        )


def stock_snapshot_stream(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the stock page files under ``source`` not yet seen and return
    the current published snapshot; progress lives under ``root``."""
    job = StockSnapshotStream(root)
    stream = file_stream(spark, "stock_pages", source, max_files_per_trigger)
    run_until_caught_up(stream, job.handle, f"{root}/checkpoint")
    return job.published(spark)


def stream_stock_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the tables folder's stock pages into the day's snapshot."""
    root = out_dir or new_run_dir(spark, "stream_stock_snapshot")
    return stock_snapshot_stream(spark, f"{tables_dir.rstrip('/')}/stock_pages.parquet", root)
