"""Continuous loading of landed ERP documents into sale lines.

A document may be listed on several search pages, and the first listing
(lowest page, then position) decides its lines, even when that listing
arrives in a later micro-batch. The loader therefore keeps, per batch, the
listings that beat every earlier one (``winners``) and the lines built from
them (``lines``), both append-only and tagged with the batch id. The loaded
sales are the lines of each document's best listing: a later, better listing
supersedes the lines of an earlier one, so the result never depends on how
the stream was split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators import cleaning
from replenish.plans.context import Context
from replenish.plans.landing import LandingChain
from replenish.runtime import new_run_dir
from replenish.sinks import read_if_exists
from replenish.sources import landed
from replenish.sources.tables import empty_table
from replenish.streaming.common import (
    file_stream,
    read_before,
    run_until_caught_up,
    write_epoch,
)

KEYS = ["account", "id"]


class SalesIngest:
    """The state folders of one continuous sales loader."""

    def __init__(self, ctx: Context, root: str):
        self.ctx = ctx
        self.root = root
        self.winners_path = f"{root}/winners"
        self.lines_path = f"{root}/lines"

    def handle(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        best = landed.first_listed_entries(batch).drop("document_id")
        earlier = read_before(spark, self.winners_path, epoch)
        if earlier is not None:
            prior = earlier.groupBy(*KEYS).agg(F.min(F.struct("page", "position")).alias("p"))
            best = best.join(prior, KEYS, "left").filter(
                F.col("p").isNull() | (F.struct("page", "position") < F.col("p"))
            ).drop("p")
        best = best.persist()
        try:
            write_epoch(best.select(*KEYS, "page", "position"), self.winners_path, epoch)
            rows = best.select(*batch.columns)
            chain = LandingChain(self.ctx, erp_documents=rows)
            lines = chain.sales_batch
            entries = rows.select(
                F.col("account").alias("of_account"),
                F.col("id").try_cast("bigint").alias("of_id"),
                F.coalesce("number", F.lit("")).alias("of_number"),
                F.col("page").alias("entry_page"),
                F.col("position").alias("entry_position"),
            )
            # documents without a readable id are known by their number
            same = (
                (lines["account"] == entries["of_account"])
                & (lines["number"] == entries["of_number"])
                & lines["document_id"].eqNullSafe(entries["of_id"])
            )
            lines = lines.join(entries, same).drop("of_account", "of_id", "of_number")
            write_epoch(lines, self.lines_path, epoch)
        finally:
            best.unpersist()

    def loaded(self) -> DataFrame:
        """Sale lines of each document's best listing over all batches."""
        spark = self.ctx.spark
        lines = read_if_exists(spark, self.lines_path)
        winners = read_if_exists(spark, self.winners_path)
        if lines is None or winners is None:
            return empty_table(spark, "raw_sales")
        best = winners.groupBy(*KEYS).agg(F.min(F.struct("page", "position")).alias("b")).select(
            "account",
            F.col("id").try_cast("bigint").alias("document_id"),
            F.col("b.page").alias("entry_page"),
            F.col("b.position").alias("entry_position"),
        )
        same = [lines[c].eqNullSafe(best[c]) for c in best.columns]
        return lines.join(best, same, "left_semi").select(*cleaning.SALES_COLUMNS)


def ingest_sales_stream(
    spark: SparkSession,
    tables_dir: str,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every landed file under ``source`` that is not yet processed and
    return the loaded sale lines. Progress lives under ``root``: calling it
    again after a stop resumes where it left off."""
    ingest = SalesIngest(Context(spark, tables_dir), root)
    stream = file_stream(spark, "erp_documents", source, max_files_per_trigger)
    run_until_caught_up(stream, ingest.handle, f"{root}/checkpoint")
    return ingest.loaded()


def stream_sales_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the tables folder's ERP landing into sale lines."""
    root = out_dir or new_run_dir(spark, "stream_sales_ingest")
    source = f"{tables_dir.rstrip('/')}/erp_documents.parquet"
    return ingest_sales_stream(spark, tables_dir, source, root)
