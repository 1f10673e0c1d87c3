"""Hand-worked examples of the analysis jobs. All rows are made up for the tests."""

from __future__ import annotations

from replenish.operators import analysis
from replenish.plans import analysis as jobs
from tests.builders import d, table

AS_OF = d("2026-03-15")


def test_overstock_counts_units_above_the_target(spark):
    rows = [
        ("S", "A", "a", 200.0, 1.0, "ok", 20, 10, 12.1),  # target 60
        ("S", "B", "b", 75.0, 1.0, "ok", None, None, 12.1),  # target 75: no excess
        ("S", "C", "c", 5.0, 0.0, "idle", 20, 10, None),  # no demand, no cost
    ]
    columns = (
        "supplier string, sku string, product_name string, stock double, projected_rate double,"
        " status string, lead_time_days long, safety_days long, cost double"
    )
    found = analysis.overstock_report(spark.createDataFrame(rows, columns)).collect()
    assert {r["sku"]: (r["target_stock"], r["excess_units"], r["excess_value"]) for r in found} == {
        "A": (60.0, 140.0, 1400.0),
        "C": (0.0, 5.0, 0.0),
    }


def test_stockout_waits_for_arrivals_in_time(spark):
    plan = spark.createDataFrame(
        [("S", s, stock, rate) for s, stock, rate in [
            ("A", 10.0, 1.0), ("B", 10.0, 1.0), ("C", 0.3, 0.1), ("D", -4.0, 2.0), ("E", 400.0, 1.0), ("F", 5.0, 0.0)
        ]],
        "supplier string, sku string, stock double, projected_rate double",
    )
    orders = [
        {"order_id": "1", "supplier": "S", "ordered_on": AS_OF, "expected_on": d("2026-03-20"), "state": "En camino"},
        {"order_id": "2", "supplier": "S", "ordered_on": AS_OF, "expected_on": d("2026-03-30"), "state": "En camino"},
        {"order_id": "3", "supplier": "S", "ordered_on": AS_OF, "expected_on": None, "state": "Recibido parcial"},
        {"order_id": "4", "supplier": "S", "ordered_on": AS_OF, "expected_on": AS_OF, "state": "Recibido"},
    ]
    lines = [
        {"order_id": "1", "sku": "a", "ordered": 5, "received": 2},
        {"order_id": "2", "sku": "A", "ordered": 7, "received": None},
        {"order_id": "2", "sku": "B", "ordered": 7, "received": 9},
        {"order_id": "3", "sku": "D", "ordered": 10, "received": 0},
        {"order_id": "4", "sku": "B", "ordered": 50, "received": 0},
    ]
    arrivals = analysis.expected_arrivals(
        table(spark, "purchase_orders", orders), table(spark, "order_lines", lines), AS_OF
    )
    found = analysis.stockout_forecast(plan, arrivals, AS_OF).collect()
    assert {r["sku"]: (r["units_on_order"], r["stockout_on"], r["next_arrival"]) for r in found} == {
        "A": (10, d("2026-03-28"), d("2026-03-30")),
        "B": (0, d("2026-03-25"), None),
        "C": (0, d("2026-03-18"), None),
        "D": (10, d("2026-03-18"), None),
        "E": (0, None, None),
    }


def test_lead_times_run_from_order_id_to_first_invoice(spark):
    cut = "OC-20260101-X, " + "y" * 171 + ", OC-20260102-"
    assert len(cut) == 200
    ledger = [
        {"supplier": "O'Neil ", "processed_on": d("2026-01-11"), "orders": "OC-20260101-A, OC-20260105-A"},
        {"supplier": "ONEIL", "processed_on": d("2026-01-20"), "orders": "OC-20260101-A, OC-20261301-A, old"},
        {"supplier": "Cut", "processed_on": d("2026-01-04"), "orders": cut},
    ]
    terms = [
        {"supplier_id": "1", "supplier_name": "o'neil", "lead_time_days": 5},
        {"supplier_id": "2", "supplier_name": "Cut"},
        {"supplier_id": "3", "supplier_name": "None"},
    ]
    found = analysis.supplier_lead_times(
        table(spark, "invoice_ledger", ledger), table(spark, "supplier_terms", terms)
    )
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in found.collect()) == [
        ("1", 5, 2, 8.0, 10), ("2", None, 1, 3.0, 3), ("3", None, 0, None, None)
    ]


def test_movements_explain_stock_changes(spark):
    def stock(day, sku, available, warehouse=1):
        return {"snapshot_date": d(day), "sku": sku, "available": available, "warehouse_id": warehouse}

    levels = [
        stock("2026-03-01", "A", 10.0), stock("2026-03-01", "b", 3.0), stock("2026-03-01", None, 3.0),
        stock("2026-03-03", "a", 4.0), stock("2026-03-03", "A", 8.0, 2),
    ]
    sale = {"date": d("2026-03-02"), "sku": "A", "quantity": 3.0, "is_quote": False}
    sales = [
        sale, sale, {**sale, "document_id": 2, "quantity": 1.0}, {**sale, "is_quote": True},
        {**sale, "date": d("2026-03-03")}, {**sale, "sku": "C", "date": d("2026-03-01")},
    ]
    back = {"date": d("2026-03-01"), "sku": "a ", "quantity": 1.0}
    found = analysis.stock_movement_reconciliation(
        table(spark, "stock_levels", levels), table(spark, "raw_sales", sales), table(spark, "returns", [back, back])
    )
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        ("A", 10.0, 4.0, 1.0, 12.0, 5.0), ("B", 3.0, 0.0, 0.0, 0.0, -3.0), ("C", 0.0, 3.0, 0.0, 0.0, 3.0)
    ]


def test_jobs_read_the_stored_tables(spark, tables_root):
    for folder in ("sf0.001", "odd"):
        path = f"{tables_root}/{folder}"
        for job in (
            jobs.overstock_report, jobs.stockout_forecast, jobs.supplier_lead_times, jobs.stock_movement_reconciliation
        ):
            assert job(spark, path).count() > 0, job.__name__
