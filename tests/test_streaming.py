"""The streaming loaders give the batch jobs' result whatever the split into
micro-batches, including a stop and restart, and a later batch that brings
an earlier page."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from replenish.plans import landing, receipts
from replenish.streaming.sales_ingest import ingest_sales_stream
from replenish.streaming.stock_rises import stock_rises_stream
from replenish.streaming.stock_snapshot import stock_snapshot_stream
from tests.compare import assert_same_rows, spark_rows


def _land(table, folder: str, index: int) -> None:
    """Write one landed file; file streams pick files up in arrival order."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/part-{index:03d}.parquet")
    time.sleep(0.05)


def _split_by_page(path: str, parts: int):
    t = pq.read_table(path)
    page_mod = pa.array([p % parts for p in t["page"].to_pylist()])
    # Files arrive with the highest pages first, so later files bring
    # earlier listings.
    return [t.filter(pc.equal(page_mod, parts - 1 - i)) for i in range(parts)]


def test_sales_stream_equals_batch_load(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.01"
    pieces = _split_by_page(f"{folder}/erp_documents.parquet", 3)
    src = f"{scratch}/landing"
    _land(pieces[0], src, 0)
    _land(pieces[1], src, 1)
    ingest_sales_stream(spark, folder, src, f"{scratch}/state", max_files_per_trigger=1)
    _land(pieces[2], src, 2)
    # Entries seen before arrive again in a later file.
    _land(pieces[0].slice(0, 3), src, 3)
    got = ingest_sales_stream(spark, folder, src, f"{scratch}/state", max_files_per_trigger=1)
    expected = landing.ingest_sales_documents(spark, folder)
    assert_same_rows(spark_rows(got, expected.columns), spark_rows(expected, expected.columns), "sales stream")


def test_stock_snapshot_stream_equals_batch_load(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.01"
    pieces = _split_by_page(f"{folder}/stock_pages.parquet", 4)
    src = f"{scratch}/pages"
    _land(pieces[0], src, 0)
    _land(pieces[1], src, 1)
    stock_snapshot_stream(spark, src, f"{scratch}/state", max_files_per_trigger=1)
    _land(pieces[2], src, 2)
    _land(pieces[3], src, 3)
    got = stock_snapshot_stream(spark, src, f"{scratch}/state", max_files_per_trigger=1)
    expected = landing.ingest_stock_snapshot(spark, folder)
    assert_same_rows(spark_rows(got, expected.columns), spark_rows(expected, expected.columns), "snapshot stream")


def test_empty_stock_stream_publishes_nothing(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.01"
    t = pq.read_table(f"{folder}/stock_pages.parquet").slice(0, 0)
    src = f"{scratch}/pages"
    _land(t, src, 0)
    got = stock_snapshot_stream(spark, src, f"{scratch}/state")
    assert got.count() == 0
    assert not os.path.exists(f"{scratch}/state/snapshot_versions")


def test_stock_rise_stream_equals_history(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.01"
    t = pq.read_table(f"{folder}/stock_levels.parquet")
    days = sorted(set(t["snapshot_date"].to_pylist()))
    src = f"{scratch}/levels"
    groups = [days[0:1], days[1:3], days[3:4], days[4:]]
    for i, group in enumerate(groups[:2]):
        _land(t.filter(pc.is_in(t["snapshot_date"], value_set=pa.array(group, t["snapshot_date"].type))), src, i)
    stock_rises_stream(spark, src, f"{scratch}/state", max_files_per_trigger=1)
    for i, group in enumerate(groups[2:], start=2):
        _land(t.filter(pc.is_in(t["snapshot_date"], value_set=pa.array(group, t["snapshot_date"].type))), src, i)
    got = stock_rises_stream(spark, src, f"{scratch}/state", max_files_per_trigger=1)
    expected = receipts.stock_rise_history(spark, folder)
    assert_same_rows(spark_rows(got, expected.columns), spark_rows(expected, expected.columns), "rise stream")


def test_rerun_batch_after_restart_is_idempotent(spark, tables_root, scratch):
    from replenish.plans.context import Context
    from replenish.sources.tables import Tables
    from replenish.streaming.sales_ingest import SalesIngest
    from replenish.streaming.stock_rises import StockRises

    folder = f"{tables_root}/sf0.01"
    t = Tables(spark, folder)
    ingest = SalesIngest(Context(spark, folder), f"{scratch}/sales")
    ingest.handle(t.erp_documents, 0)
    once = spark_rows(ingest.loaded(), ["account", "document_id", "sku", "quantity"])
    # The same batch again, as after a stop before its commit was recorded.
    ingest.handle(t.erp_documents, 0)
    assert_same_rows(spark_rows(ingest.loaded(), ["account", "document_id", "sku", "quantity"]), once, "rerun")

    rises = StockRises(f"{scratch}/rises")
    rises.handle(t.stock_levels, 0)
    first = spark_rows(rises.emitted(spark), ["snapshot_date", "sku", "gross_rise"])
    rises.handle(t.stock_levels, 0)
    assert_same_rows(spark_rows(rises.emitted(spark), ["snapshot_date", "sku", "gross_rise"]), first, "rerun")
