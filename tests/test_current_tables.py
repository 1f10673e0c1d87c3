"""Jobs called again in one session see the tables as they are by then."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from replenish.operators import cleaning, planning, stock
from replenish.plans import planning as plans
from replenish.plans import receipts
from replenish.sources import landed
from tests.builders import d, table
from tests.test_edge_cases import entry
from tests.test_worked_examples import stock as stock_row


@pytest.fixture()
def tables(tables_root, scratch):
    return shutil.copytree(
        f"{tables_root}/sf0.001", f"{scratch}/tables", copy_function=shutil.copyfile
    )


def replace(tables: str, name: str, keep) -> None:
    """Rewrite a table, as another program would."""
    rows = pq.read_table(f"{tables}/{name}.parquet")
    shutil.copytree(tables, f"{tables}-before-{name}", copy_function=shutil.copyfile)
    pq.write_table(keep(rows), f"{tables}/{name}.parquet")


def test_order_jobs_follow_closed_orders(spark, tables):
    jobs = [receipts.open_order_lines, receipts.apply_receipts_fifo, receipts.match_receipts]
    assert all(job(spark, tables).count() for job in jobs[:1])
    for job in jobs:
        job(spark, tables).count()
    replace(tables, "purchase_orders", lambda rows: rows.slice(0, 0))
    assert [job(spark, tables).count() for job in jobs] == [0, 0, 0]


def test_detection_reopens_no_closed_order(spark, tables):
    receipts.detect_receipts(spark, tables).count()

    def closed(rows):
        at = rows.column_names.index("state")
        return rows.set_column(at, "state", [["Recibido"] * len(rows)])

    replace(tables, "purchase_orders", closed)
    states = receipts.detect_receipts(spark, tables).select("state").distinct().collect()
    assert {row["state"] for row in states} <= {"Recibido", None}


def test_plan_jobs_follow_the_products(spark, tables):
    jobs = [plans.supplier_sales_rank, plans.supplier_sku_counts, plans.purchase_catalog_export]
    assert all(job(spark, tables).count() for job in jobs)
    replace(tables, "products", lambda rows: rows.slice(0, 0))
    assert [job(spark, tables).count() for job in jobs] == [0, 0, 0]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_document_without_id_keeps_its_items(spark):
    row = entry(1, "FCA", items=[("a-1", "2")]) | {"id": None}
    landing = table(spark, "erp_documents", [row])
    documents = landed.documents(landing)
    lines = cleaning.sales_lines(documents)
    assert [(r["document_id"], r["sku"], r["quantity"]) for r in lines.collect()] == [(None, "a-1", 2.0)]
    assert cleaning.landing_rejects(documents).count() == 0
    assert cleaning.new_documents(lines, lines).count() == 0


def test_documents_without_ids_keep_apart(spark):
    """Two documents with text ids keep their own items, and a later one still loads."""
    rows = [
        entry(1, "FCA", items=[("a-1", "2")]) | {"id": "X1", "number": "N1"},
        entry(2, "FCA", items=[("a-1", "3")], position=1) | {"id": "X2", "number": "N2"},
    ]
    lines = cleaning.sales_lines(landed.documents(table(spark, "erp_documents", rows)))
    lines = cleaning.dedupe_sales_lines(lines)
    assert sorted((r["number"], r["quantity"]) for r in lines.collect()) == [("N1", 2.0), ("N2", 3.0)]
    first, second = lines.filter("number = 'N1'"), lines.filter("number = 'N2'")
    assert cleaning.new_documents(lines, first).collect() == second.collect()


def test_only_plain_decimals_are_numbers(spark):
    items = [(f"s{i}", q) for i, q in enumerate(["5d", "nan", "1e3", "Infinity", " 2.50 ", ".5", "+3"])]
    landing = table(spark, "erp_documents", [entry(1, "FCA", items=items)])
    lines = cleaning.sales_lines(landed.documents(landing))
    assert {r["sku"]: r["quantity"] for r in lines.collect()} == {"s4": 2.5, "s5": 0.5, "s6": 3.0}


def test_transfer_of_fractions_is_no_rise(spark):
    rows = [
        stock_row("A", 0.3, day="2026-10-15", wid=101),
        stock_row("A", 0.1, day="2026-10-16", wid=102),
        stock_row("A", 0.2, day="2026-10-16", wid=205),
    ]
    levels = table(spark, "stock_levels", rows)
    assert stock.stock_delta(levels, d("2026-10-16"), d("2026-10-15")).count() == 0
    assert stock.stock_rise_history(levels).count() == 0


def test_supplier_ids_that_differ_in_form_are_one_supplier(spark):
    sources = table(spark, "product_sources", [{"sku": "a", "supplier_id": "12.0"}])
    terms = table(
        spark,
        "supplier_terms",
        [
            {"supplier_id": "12.0", "supplier_name": "B", "lead_time_days": 9},
            {"supplier_id": "12", "supplier_name": "A", "lead_time_days": 5},
        ],
    )
    found = planning.supplier_terms_by_product(sources, terms).collect()
    assert [(r["sku"], r["supplier_name"], r["lead_time_days"]) for r in found] == [("A", "A", 5)]
