"""Every job with reference SQL returns the same rows as the SQL, on the
regular tables and on the small tables with nulls and repeated keys."""

from __future__ import annotations

import pytest

from replenish.plans import history, landing, orders, planning, receipts
from replenish.plans.sql import QUERIES
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows

JOBS = {
    "build_purchase_plan": planning.purchase_plan,
    "build_stock_traffic_light": lambda s, d: planning.PlanChain(planning.Context(s, d)).traffic_light,
    "stock_traffic_light_history": planning.stock_traffic_light_history,
    "clean_sales": planning.clean_sales,
    "clean_stock": planning.clean_stock,
    "stock_consolidated": planning.stock_consolidated,
    "stock_breakdown": planning.stock_breakdown,
    "stock_positive_totals": planning.stock_positive_totals,
    "sales_velocity": planning.sales_velocity,
    "bundle_demand": planning.bundle_demand,
    "trailing_demand": planning.trailing_demand,
    "monthly_sales": planning.monthly_sales,
    "monthly_baseline": planning.monthly_baseline,
    "seasonal_index": planning.seasonal_index,
    "horizon_factor": planning.horizon_factor,
    "prior_year_peak": planning.prior_year_peak,
    "planning_base": planning.planning_base,
    "project_replenishment": planning.project_replenishment,
    "classify_stock_status": planning.classify_stock_status,
    "supplier_sales_rank": planning.supplier_sales_rank,
    "critical_shortages": planning.critical_shortages,
    "supplier_order_proposals": planning.supplier_order_proposals,
    "supplier_sku_counts": planning.supplier_sku_counts,
    "purchase_catalog": planning.purchase_catalog,
    "catalog_with_on_order": planning.catalog_with_on_order,
    "order_summary": orders.order_summary,
    "on_order_units": orders.on_order_units,
    "pending_order_lines": orders.pending_order_lines,
    "colliding_order_ids": orders.colliding_order_ids,
    "overdue_open_orders": orders.overdue_open_orders,
    "supplier_terms_audit": planning.supplier_terms_audit,
    "deduplicate_sales_history": lambda s, d: history.deduplicate_sales_history(s, d),
    "orphan_skus_all_history": history.orphan_skus_all_history,
    "stock_rise_history": receipts.stock_rise_history,
    "document_headers": landing.document_headers,
    "document_details": landing.document_details,
    "classify_documents": landing.classify_documents,
    "sales_lines": landing.sales_lines,
    "dedupe_sales_lines": landing.dedupe_sales_lines,
    "ingest_sales_documents": landing.ingest_sales_documents,
    "ingest_return_documents": landing.ingest_return_documents,
    "clean_returns": landing.clean_returns,
    "orphan_sku_audit": landing.orphan_sku_audit,
    "stock_page_items": landing.stock_page_items,
    "stock_rows": landing.stock_rows,
    "warehouse_load_summary": landing.warehouse_load_summary,
    "ingest_stock_snapshot": landing.ingest_stock_snapshot,
    "latest_purchase_export": landing.latest_purchase_export,
    "filter_purchase_invoices": receipts.filter_purchase_invoices,
    "unprocessed_invoices": receipts.unprocessed_invoices,
    "open_order_lines": receipts.open_order_lines,
    "delivering_supplier_lines": receipts.delivering_supplier_lines,
    "stock_delta": receipts.stock_delta,
    "net_stock_rises": receipts.net_stock_rises,
    "match_receipts": receipts.match_receipts,
    "apply_receipts_each": receipts.apply_receipts_each,
    "apply_receipts_fifo": receipts.apply_receipts_fifo,
    "quality_gate_checks": planning.quality_gate_checks,
    "settle_orders": receipts.settle_orders,
    "record_invoices": receipts.record_invoices,
    "detect_receipts": receipts.detect_receipts,
}

# Estimates are compared by their own tolerance, not row for row.
APPROXIMATE = {"approx_warehouse_sku_counts"}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, tables_root, name, folder):
    path = f"{tables_root}/{folder}"
    df = JOBS[name](spark, path)
    columns = [c for c in df.columns if c != "computed_at"]
    con = duckdb_over(path)
    assert_same_rows(
        spark_rows(df, columns), duck_rows(con, QUERIES[name], columns), f"{name} on {folder}"
    )


# The sf0.1 landing is the only one with credit notes: check the landing and
# receipt jobs that depend on returns there as well.
WITH_RETURNS = [
    "ingest_return_documents",
    "clean_returns",
    "net_stock_rises",
    "match_receipts",
    "apply_receipts_each",
    "apply_receipts_fifo",
    "quality_gate_checks",
    "classify_documents",
    "sales_lines",
    "ingest_sales_documents",
    "orphan_sku_audit",
    "document_headers",
    "settle_orders",
    "record_invoices",
    "detect_receipts",
]


@pytest.mark.parametrize("name", WITH_RETURNS)
def test_matches_reference_sql_with_returns(spark, tables_root, name):
    path = f"{tables_root}/sf0.1"
    df = JOBS[name](spark, path)
    columns = [c for c in df.columns if c != "computed_at"]
    con = duckdb_over(path)
    assert_same_rows(
        spark_rows(df, columns), duck_rows(con, QUERIES[name], columns), f"{name} on sf0.1"
    )


def test_every_reference_query_is_checked():
    assert set(QUERIES) - set(JOBS) <= APPROXIMATE


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_sku_counts_within_five_percent(spark, tables_root, folder):
    path = f"{tables_root}/{folder}"
    got = {
        (r["snapshot_date"].isoformat(), r["warehouse_id"]): (r["sku_estimate"], r["rows"])
        for r in receipts.approx_warehouse_sku_counts(spark, path).collect()
    }
    con = duckdb_over(path)
    exact = duck_rows(con, QUERIES["approx_warehouse_sku_counts"], ["snapshot_date", "warehouse_id", "sku_estimate", "rows"])
    assert len(got) == len(exact)
    for day, wid, n, rows in exact:
        est, got_rows = got[(day, wid)]
        assert got_rows == rows
        assert abs(est - n) <= 0.05 * n
