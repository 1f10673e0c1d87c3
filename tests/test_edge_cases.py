"""Edge cases of classification, cleaning, stock, receipts and orders, each on
a few rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from replenish.operators import cleaning, orders, receipts, stock
from replenish.operators.demand import horizon_factor, prior_year_peak
from replenish.plans.planning import PlanChain
from replenish.plans.receipts import ReceiptChain
from replenish.sources import landed
from tests.builders import context, d, table, ts
from tests.test_worked_examples import sale
from tests.test_worked_examples import stock as stock_row


def entry(doc_id, doc_type, state="Emitido", items=(), page=1, position=0, issued="2026-10-15T10:00:00-03:00"):
    return {
        "account": "MAIN",
        "page": page,
        "position": position,
        "id": str(doc_id),
        "doc_type": doc_type,
        "state": state,
        "issued_at": issued,
        "registered_at": "2026-10-16T10:00:00-03:00",
        "number": f"N{doc_id}",
        "origin": "Web",
        "detail": None if items is None else {"doc_type": None, "origin": None, "items": [
            {"code": c, "quantity": q, "name": c} for c, q in items
        ]},
    }


def test_document_classes(spark):
    rows = [
        entry(1, "FCA"), entry(2, "NDB"), entry(3, "TK"), entry(4, "cot"), entry(5, "NCA"),
        entry(6, "TKX"), entry(7, ""), entry(8, None), entry(9, " fca ", state="anulado"),
        entry(10, "NCA", state="ANULADO"), entry(11, "FCB", state=None),
    ]
    headers = landed.document_headers(table(spark, "erp_documents", rows))
    got = {r["document_id"]: r["doc_class"] for r in cleaning.classify_documents(headers).collect()}
    assert got == {
        1: "sale", 2: "sale", 3: "sale", 4: "sale", 5: "return", 6: "ignored", 7: "ignored",
        8: "ignored", 9: "ignored", 10: "return", 11: "sale",
    }


def test_first_listing_wins_and_local_date_is_kept(spark):
    rows = [
        entry(1, "FCA", items=[("A", "1")], page=2, position=0, issued="2026-10-15T23:30:00-03:00"),
        entry(1, "FCA", items=[("B", "1")], page=1, position=5, issued="2026-10-15T23:30:00-03:00"),
        entry(2, "FCA", items=[("A", "1")], issued="15/10/2026"),
        entry(3, "FCA", items=[("A", "1")], issued=""),
    ]
    erp = table(spark, "erp_documents", rows)
    headers = {r["document_id"]: r for r in landed.document_headers(erp).collect()}
    assert (headers[1]["page"], headers[1]["date"]) == (1, d("2026-10-15"))
    assert headers[2]["date"] is None
    assert headers[3]["date"] == d("2026-10-16")
    lines = cleaning.sales_lines(landed.documents(erp))
    assert {r["sku"] for r in lines.filter(F.col("document_id") == 1).collect()} == {"B"}


def test_repeated_sku_keeps_first_quantity(spark):
    erp = table(spark, "erp_documents", [entry(1, "FCA", items=[(" ab-1 ", "3"), ("ab-1", "4"), ("", "5"), ("C", "abc"), ("D", "0")])])
    lines = cleaning.dedupe_sales_lines(
        cleaning.sales_lines(landed.documents(erp))
    ).collect()
    assert [(r["sku"], r["quantity"]) for r in lines] == [("ab-1", 3.0)]


def test_reject_reasons(spark):
    erp = table(
        spark,
        "erp_documents",
        [
            entry(1, "FCA", items=[("", "2"), ("A", "abc"), ("B", "-1")]),
            entry(2, "NCA", items=None, issued="garbage"),
            entry(3, "NCA", items=[("C", "0")]),
        ],
    )
    got = {
        (r["document_id"], r["item_position"], r["reason"])
        for r in cleaning.landing_rejects(landed.documents(erp)).collect()
    }
    assert got == {
        (1, 0, "blank_code"), (1, 1, "bad_quantity"), (1, 2, "not_positive"),
        (2, None, "no_detail"), (2, None, "no_date"), (3, 0, "not_positive"),
    }


def test_case_variants_make_one_plan_row(spark):
    ctx = context(
        spark,
        d("2026-03-15"),
        raw_sales=[sale("ab-1", 5, "2026-03-01"), sale("AB-1", 4, "2026-03-02"), sale("AB-1", 7, "2026-03-20")],
        products=[{"kind": "Producto", "sku": "AB-1", "state": "Activo", "cost": 1.0, "supplier": "S"}],
        stock_levels=[stock_row("ab-1", 3, day="2026-03-15")],
    )
    rows = PlanChain(ctx).plan.collect()
    assert [(r["sku"], r["units_90d"], r["stock"]) for r in rows] == [("AB-1", 9.0, 3.0)]


def test_long_lead_time_averages_twelve_months(spark):
    day = d("2026-03-15")
    base = spark.createDataFrame([(day, "A", 400, 0)], "as_of date, sku string, lead_time_days bigint, safety_days bigint")
    index = spark.createDataFrame(
        [(day, "A", m, float(m)) for m in range(1, 13)], "as_of date, sku string, month int, index double"
    )
    got = horizon_factor(base, index).collect()[0]["seasonal_factor"]
    assert got == sum(range(1, 13)) / 12


def test_peak_tie_goes_to_earlier_month(spark):
    sales = table(spark, "raw_sales", [sale("A", 5, "2025-07-01"), sale("A", 5, "2025-03-01"), sale("A", 2, "2025-01-01")])
    r = prior_year_peak(sales, d("2026-03-15")).collect()[0]
    assert (r["peak_month"], r["peak_units"]) == (3, 5.0)


def test_stock_rows_and_first_item_wins(spark):
    pages = table(
        spark,
        "stock_pages",
        [
            {"account": "MAIN", "warehouse_id": 101, "page": 2, "synced_at": ts("2026-10-17T08:00:00"),
             "items": [{"code": "a1", "on_hand": "5", "reserved": "0", "available": "5"}]},
            {"account": "MAIN", "warehouse_id": 101, "page": 1, "synced_at": ts("2026-10-17T08:00:00"),
             "items": [{"code": "x", "on_hand": "0", "reserved": "0", "available": "0"},
                       {"code": " A1 ", "on_hand": "0", "reserved": "2", "available": "-2"},
                       {"code": "", "on_hand": "-1", "reserved": None, "available": "12.0"}]},
            {"account": "MAIN", "warehouse_id": 900, "page": 1, "synced_at": ts("2026-10-17T08:00:00"),
             "items": [{"code": "Z", "on_hand": "1", "reserved": "0", "available": "1"}]},
        ],
    )
    snap = cleaning.dedupe_stock(cleaning.stock_rows(landed.stock_page_items(pages))).collect()
    got = {(r["sku"], r["available"], r["warehouse"], r["snapshot_date"]) for r in snap}
    assert got == {("A1", -2.0, "CENTRAL ROSALES", d("2026-10-17")), ("", 12.0, "CENTRAL ROSALES", d("2026-10-17"))}


def test_half_units_round_away_from_zero_in_lists(spark):
    rows = table(spark, "stock_levels", [stock_row("A", 2.5, "W1"), stock_row("A", -2.5, "W2", wid=102)])
    r = stock.stock_breakdown(rows).collect()[0]
    assert (r["stock"], r["warehouse_detail"]) == (0.0, "W1:3 | W2:-3")


def test_transfer_between_warehouses_is_no_rise(spark):
    levels = table(
        spark,
        "stock_levels",
        [stock_row("X", 10, "W1", "2026-03-14"), stock_row("X", 10, "W2", "2026-03-14", wid=102),
         stock_row("X", 20, "W1", "2026-03-15")],
    )
    assert stock.stock_delta(levels, d("2026-03-15"), d("2026-03-14")).count() == 0


def _orders_ctx(spark, levels, received=0, ordered=100, exports=()):
    orders_rows = [{"order_id": "PO1", "supplier": "O'Neil", "ordered_on": d("2026-01-01"), "state": "En camino", "total_units": ordered}]
    lines = [{"order_id": "PO1", "sku": "x", "product_name": "X", "ordered": ordered, "received": received}]
    return context(
        spark, d("2026-03-15"), stock_levels=levels, purchase_orders=orders_rows, order_lines=lines,
        purchase_exports=list(exports),
    )


def test_net_rise_of_one_is_matched(spark):
    levels = [stock_row("X", 10, "W1", "2026-03-14"), stock_row("X", 11, "W1", "2026-03-15")]
    chain = ReceiptChain(_orders_ctx(spark, levels, received=94))
    r = chain.settled.collect()[0]
    assert (r["received"], r["state"]) == (100, "Recibido")


def test_no_rise_and_no_invoice_changes_nothing(spark):
    levels = [stock_row("X", 10, "W1", "2026-03-14"), stock_row("X", 10, "W1", "2026-03-15")]
    chain = ReceiptChain(_orders_ctx(spark, levels))
    assert chain.matches.count() == 0
    state = chain.new_state()
    assert [(r["received"]) for r in state["order_lines"].collect()] == [0]
    assert state["invoice_ledger"].count() == 0


def test_automatic_close_at_95_percent(spark):
    for received_before, rise, expected in [(90, 5, (100, "Recibido")), (90, 4, (94, "En camino"))]:
        levels = [stock_row("X", 10, "W1", "2026-03-14"), stock_row("X", 10 + rise, "W1", "2026-03-15")]
        r = ReceiptChain(_orders_ctx(spark, levels, received=received_before)).settled.collect()[0]
        assert (r["received"], r["state"]) == expected


def test_counted_close_at_95_percent(spark):
    orders_df = table(spark, "purchase_orders", [{"order_id": "PO1", "supplier": "S", "state": "En camino", "ordered_on": d("2026-01-01"), "total_units": 100}])
    for counted, expected in [(95, (95, "Recibido")), (94, (94, "Recibido parcial"))]:
        lines_df = table(spark, "order_lines", [{"order_id": "PO1", "sku": "A", "ordered": 100, "received": None}])
        counts = spark.createDataFrame([("PO1", "A", 100, None, counted)], "order_id string, sku string, ordered bigint, received bigint, quantity bigint")
        touched, _, _ = orders.receive_counted(orders_df, lines_df, counts)
        r = touched.collect()[0]
        assert (r["received"], r["state"]) == expected


def _export(invoice, supplier, doc_type="FCA", category=None, warehouse="central rosales "):
    return {
        "file_id": "F1", "file_name": "f.xlsx", "file_created": ts("2026-03-15T07:00:00"), "row_number": 1,
        "warehouse": warehouse, "category": category, "doc_type": doc_type, "invoice_number": invoice,
        "supplier_name": supplier,
    }


def test_invoice_filters(spark):
    rows = [
        _export("1", "A", doc_type=None), _export("2", "A", doc_type="NCA"), _export("3", "A", doc_type="nca"),
        _export("4", "A", category=""), _export("5", "A", warehouse="OFICINA"),
    ]
    latest = landed.latest_purchase_export(table(spark, "purchase_exports", [dict(r, row_number=i) for i, r in enumerate(rows)]))
    got = {r["invoice_number"] for r in receipts.filter_purchase_invoices(latest).collect()}
    assert got == {"1", "3"}


def test_invoice_recorded_once(spark):
    levels = [stock_row("X", 10, "W1", "2026-03-14"), stock_row("X", 10, "W1", "2026-03-15")]
    ctx = _orders_ctx(spark, levels, exports=[_export(" 0001 ", "O'Neil ")])
    first = ReceiptChain(ctx).new_state()
    ledger = first["invoice_ledger"].collect()
    assert [(r["invoice_number"], r["supplier"], r["orders"]) for r in ledger] == [("0001", "O'Neil", "PO1")]
    again = ReceiptChain(ctx, purchase_orders=first["purchase_orders"], order_lines=first["order_lines"],
                         invoice_ledger=first["invoice_ledger"])
    assert again.new_invoices.count() == 0
    assert again.new_state()["invoice_ledger"].count() == 1


def test_new_order_id_and_collision(spark):
    plan = spark.createDataFrame(
        [("Ñandú & Cía. S.A. 99", "A", "Name", 10.0, None), ("Ñandú & Cía. S.A. 99", "B", "Name", None, 20)],
        "supplier string, sku string, product_name string, net_cost double, lead_time_days bigint",
    )
    requests = spark.createDataFrame([(2, "A", 3), (1, "B", 4), (3, "C", 0)], "position bigint, sku string, quantity bigint")
    empty_orders = table(spark, "purchase_orders", [])
    created, rejected, new_orders, _ = orders.create_orders(empty_orders, table(spark, "order_lines", []), requests, plan, d("2026-03-15"))
    rows = created.collect()
    assert {r["order_id"] for r in rows} == {"OC-20260315-ÑANDÚCÍASA"}
    assert {r["expected_on"] for r in rows} == {d("2026-04-04")}
    assert {(r["sku"], r["net_cost"], r["total_units"]) for r in rows} == {("A", 10.0, 7), ("B", 0.0, 7)}
    assert rejected.count() == 0
    _, rejected_again, _, _ = orders.create_orders(new_orders, table(spark, "order_lines", []), requests, plan, d("2026-03-15"))
    assert [r["order_id"] for r in rejected_again.collect()] == ["OC-20260315-ÑANDÚCÍASA"]


def test_state_change_fills_lines_only_when_received(spark):
    orders_df = table(spark, "purchase_orders", [
        {"order_id": "P1", "supplier": "S", "state": "En camino"},
        {"order_id": "P2", "supplier": "S", "state": "Recibido"},
    ])
    lines_df = table(spark, "order_lines", [
        {"order_id": "P1", "sku": "A", "ordered": 10, "received": 2},
        {"order_id": "P2", "sku": "B", "ordered": 10, "received": 10},
    ])
    changes = spark.createDataFrame([("P1", "Recibido"), ("P2", "En camino")], "order_id string, state string")
    o, ln = orders.set_order_state(orders_df, lines_df, changes)
    assert {r["order_id"]: r["state"] for r in o.collect()} == {"P1": "Recibido", "P2": "En camino"}
    assert {r["order_id"]: r["received"] for r in ln.collect()} == {"P1": 10, "P2": 10}
