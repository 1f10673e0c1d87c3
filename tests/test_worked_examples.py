"""Hand-computed examples of the purchase plan, the traffic light and
receipt detection on a handful of products.

Business day 2026-03-15; the demand window starts on 2025-12-15. Supplier 1
has lead time 20 and safety 10 (a horizon of March and April); supplier 2
has lead time 10 and no safety days. Bundle K holds 3 A and 1 B and sold 5
on 2026-03-01.
"""

from __future__ import annotations

import pytest

from replenish.plans.planning import PlanChain, traffic_light_history
from replenish.plans.receipts import ReceiptChain
from tests.builders import context, d, table, ts

AS_OF = d("2026-03-15")


def sale(sku, qty, day, quote=False, doc=1):
    return {
        "date": d(day),
        "account": "MAIN",
        "document_id": doc,
        "number": "n",
        "doc_type": "COT" if quote else "FCA",
        "is_quote": quote,
        "origin": "Web",
        "sku": sku,
        "product_name": sku,
        "quantity": float(qty),
    }


def stock(sku, available, warehouse="W1", day="2026-03-15", wid=101):
    return {
        "snapshot_date": d(day),
        "synced_at": ts(f"{day}T08:00:00"),
        "account": "MAIN",
        "warehouse_id": wid,
        "warehouse": warehouse,
        "sku": sku,
        "on_hand": float(available),
        "reserved": 0.0,
        "available": float(available),
    }


def example(spark):
    sales = [
        sale("A", 90, "2025-04-10"),
        sale("A", 15, "2025-12-14"),
        sale("A", 15, "2025-12-15"),
        sale("A", 30, "2026-02-10", quote=True),
        sale("A", 30, "2026-03-05"),
        sale("C", 90, "2026-01-20"),
        sale("D", 45, "2026-01-20"),
        sale("E", 9, "2026-01-20"),
        sale("H", 10, "2025-10-01"),
        sale("H", 10, "2025-10-10"),
        sale("K", 5, "2026-03-01"),
    ]
    levels = [
        stock("A", 10, "W1"),
        stock("A", 2, "W2", wid=102),
        stock("C", 25),
        stock("D", 6),
        stock("E", 1),
        stock("F", 7),
        stock("G", -3),
        stock("H", 500),
    ]
    products = [
        {"kind": "Producto", "sku": s, "product_name": s, "state": "Activo", "cost": 121.0, "supplier": "Acme"}
        for s in "ABCDEFGH"
    ]
    sources = [
        {"sku": s, "supplier_id": i, "planning_state": "Activo"}
        for s, i in [("A", "1.0"), ("B", "1"), ("C", "1"), ("D", "2"), ("F", "1"), ("G", "1"), ("H", "1")]
    ]
    terms = [
        {"supplier_id": "1", "supplier_name": "Acme", "lead_time_days": 20, "safety_days": 10},
        {"supplier_id": "2", "supplier_name": "Beta", "lead_time_days": 10, "safety_days": None},
    ]
    bundles = [
        {"bundle_sku": "K", "component_sku": "A", "units": 3.0},
        {"bundle_sku": "K", "component_sku": "B", "units": 1.0},
    ]
    return context(
        spark,
        AS_OF,
        raw_sales=sales,
        stock_levels=levels,
        products=products,
        product_sources=sources,
        supplier_terms=terms,
        bundle_parts=bundles,
    )


PLAN = {
    # sku: units_90d, seasonal_factor, units_to_order, days_of_stock, status, priority, rank, peak month, peak units
    "A": (90.0, 1.33, 28, 9, "CRITICO", 1, 1, 4, 90.0),
    "B": (0.0, 1.0, 0, None, "AGOTADO SIN VENTAS", 4, 5, None, 0.0),
    "C": (90.0, 1.0, 5, 25, "REORDEN", 2, 2, None, 0.0),
    "D": (45.0, 1.0, None, 12, "OK", 3, 3, None, 0.0),
    "E": (9.0, 1.0, 0, 10, "FALTAN DATOS", 3, 4, None, 0.0),
    "F": (0.0, 1.0, 0, None, "SIN MOVIMIENTO", 5, 6, None, 0.0),
    "G": (0.0, 1.0, 3, None, "REVISAR", 7, 7, None, 0.0),
    "H": (0.0, 1.0, 0, None, "SIN MOVIMIENTO", 5, 8, 10, 20.0),
}


def test_purchase_plan(spark):
    rows = {r["sku"]: r for r in PlanChain(example(spark)).plan.collect()}
    assert set(rows) == set(PLAN)
    for sku, expected in PLAN.items():
        r = rows[sku]
        got = (
            r["units_90d"],
            r["seasonal_factor"],
            r["units_to_order"],
            r["days_of_stock"],
            r["status"],
            r["priority"],
            r["sales_rank"],
            r["peak_month"],
            r["peak_units"],
        )
        assert got == expected, sku
        assert r["net_cost"] == 100.0
    assert rows["A"]["direct_units_90d"] == 75.0 and rows["A"]["bundle_units_90d"] == 15.0
    assert rows["A"]["projected_rate"] == pytest.approx(4 / 3)
    assert rows["A"]["warehouse_detail"] == "W1:10 | W2:2"


LIGHT = {
    # sku: daily_demand, days_of_stock, reorder_point, suggested_units, colour
    "A": (0.45, 27, 14, 15, "AMARILLO"),
    "C": (90.0, 0, 2700, 5375, "ROJO"),
    "D": (45.0, 0, 1125, 2469, "ROJO"),
    "E": (9.0, 0, 405, 674, "ROJO"),
    "F": (0.0, 999, 0, 0, "SIN_MOVIMIENTO"),
    "H": (2.0, 250, 60, 0, "VERDE"),
}


def test_traffic_light(spark):
    rows = {r["sku"]: r for r in PlanChain(example(spark)).traffic_light.collect()}
    assert set(rows) == set(LIGHT)
    for sku, expected in LIGHT.items():
        r = rows[sku]
        got = (r["daily_demand"], r["days_of_stock"], r["reorder_point"], r["suggested_units"], r["colour"])
        assert got == expected, sku


def receipts_example(spark):
    levels = [
        stock("X", 10, "W1", "2026-03-14"),
        stock("X", 10, "W2", "2026-03-14", wid=102),
        stock("X", 40, "W1", "2026-03-15"),
        stock("X", 10, "W2", "2026-03-15", wid=102),
    ]
    orders = [
        {"order_id": "PO1", "supplier": "Acme", "ordered_on": d("2026-01-01"), "state": "En camino", "total_units": 20},
        {"order_id": "PO2", "supplier": "Acme", "ordered_on": d("2026-02-01"), "state": "En camino", "total_units": 50},
    ]
    lines = [
        {"order_id": "PO1", "sku": "X", "product_name": "X", "ordered": 20, "received": 0},
        {"order_id": "PO2", "sku": "X", "product_name": "X", "ordered": 50, "received": 0},
    ]
    ctx = context(spark, AS_OF, stock_levels=levels, purchase_orders=orders, order_lines=lines)
    returns = table(
        spark,
        "returns",
        [{"date": d("2026-03-14"), "account": "MAIN", "document_id": 9, "doc_type": "NCA", "sku": "X", "quantity": 2.0}],
    )
    return ReceiptChain(ctx, returns=returns)


def test_receipts_each(spark):
    chain = receipts_example(spark)
    rise = chain.rises.collect()[0]
    assert (rise["gross_rise"], rise["net_rise"]) == (30.0, 28.0)
    settled = {r["order_id"]: (r["received"], r["state"]) for r in chain.settled.collect()}
    assert settled == {"PO1": (20, "Recibido"), "PO2": (28, "En camino")}


def test_receipts_fifo(spark):
    chain = receipts_example(spark)
    got = {r["order_id"]: r["new_received"] for r in chain.applied_fifo.collect()}
    assert got == {"PO1": 20, "PO2": 8}


def test_replay_days_equal_single_day_plans(spark):
    ctx = example(spark)
    days = [d("2026-03-14"), d("2026-03-15")]
    extra = table(spark, "stock_levels", [stock("A", 1, day="2026-03-14"), stock("C", 90, day="2026-03-14")])
    ctx = ctx.replaced(stock_levels=ctx.tables.stock_levels.unionByName(extra))
    cols = ["sku", "stock", "projected_rate", "units_to_order", "status", "priority", "sales_rank", "peak_units"]
    both = PlanChain(ctx, days=days).dated_plan
    for day in days:
        single = {tuple(r) for r in PlanChain(ctx.replaced(as_of=day)).plan.select(*cols).collect()}
        replayed = {tuple(r) for r in both.filter(both.as_of == day).select(*cols).collect()}
        assert single == replayed, day


def test_traffic_light_history(spark):
    """Each stored day sees its own stock and only the sales dated up to it.

    Day 14 holds A twice (once under a padded lower-case SKU) and B; day 15
    holds A, B, D, a negative C and a row without SKU. A's sale on the 15th
    and every quote or later sale are invisible to day 14.
    """
    ctx = context(
        spark,
        d("2026-03-15"),
        raw_sales=[
            sale("A", 10, "2026-03-01"),
            sale("A", 100, "2026-03-10", quote=True),
            sale("D", 2, "2026-03-14"),
            sale("A", 20, "2026-03-15"),
            sale("B", 5, "2026-03-15"),
            sale("A", 50, "2026-03-20"),
        ],
        stock_levels=[
            stock("A", 10, "W1", day="2026-03-14"),
            stock(" a ", 5, "W2", day="2026-03-14", wid=102),
            stock("B", 4, day="2026-03-14"),
            stock("A", 50, day="2026-03-15"),
            stock("B", 4, day="2026-03-15"),
            stock("C", -3, day="2026-03-15"),
            stock("D", 1000, day="2026-03-15"),
            stock(None, 9, day="2026-03-15"),
        ],
        product_sources=[
            {"sku": "A", "supplier_id": "1", "planning_state": "Activo"},
            {"sku": "D", "supplier_id": "1", "planning_state": "Activo"},
        ],
        supplier_terms=[
            {"supplier_id": "1", "supplier_name": "Acme", "lead_time_days": 20, "safety_days": 10},
        ],
    )
    rows = {
        (str(r["as_of"]), r["sku"]): (
            r["stock"],
            r["daily_demand"],
            r["selling_days"],
            r["days_of_stock"],
            r["reorder_point"],
            r["suggested_units"],
            r["colour"],
            None if r["last_sale"] is None else str(r["last_sale"]),
        )
        for r in traffic_light_history(ctx).collect()
    }
    assert rows == {
        ("2026-03-14", "A"): (15.0, 10.0, 1, 2, 300, 585, "ROJO", "2026-03-01"),
        ("2026-03-14", "B"): (4.0, 0.0, 0, 999, 0, 0, "SIN_MOVIMIENTO", None),
        ("2026-03-15", "A"): (50.0, 2.0, 2, 25, 60, 70, "AMARILLO", "2026-03-15"),
        ("2026-03-15", "B"): (4.0, 5.0, 1, 1, 225, 371, "ROJO", "2026-03-15"),
        ("2026-03-15", "D"): (1000.0, 2.0, 1, 500, 60, 0, "VERDE", "2026-03-14"),
    }
