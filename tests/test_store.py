"""The versioned store, jobs that build on each other, and the repair of documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from replenish.operators import demand
from replenish.operators.master_data import DuplicateKeys
from replenish.plans import planning, store_jobs
from replenish.plans.planning import PlanChain
from replenish.store import Store, StoreConflict
from tests.builders import d, table
from tests.test_edge_cases import entry


@pytest.fixture()
def folder(tables_root):
    return f"{tables_root}/sf0.001"


def orders_of(plan):
    """Requests for every product that the plan wants to buy."""
    return plan.filter("units_to_order > 0").selectExpr("sales_rank position", "sku", "units_to_order quantity")


def test_versions_appear_whole_and_once(spark, folder, scratch):
    store = Store.create(spark, scratch, folder)
    late = Store(spark, scratch)
    before = store.read("returns").count()
    row = table(spark, "returns", [{"account": "MAIN", "document_id": 1, "sku": "A", "quantity": 1.0}])
    store.commit(append={"returns": row})
    assert Store(spark, scratch).read("returns").count() == store.read("returns").count() == before + 1
    assert late.read("returns").count() == before
    with pytest.raises(StoreConflict):
        late.commit(append={"returns": row})
    store.commit(append={"returns": row.limit(0)})
    assert (store.version, Store(spark, scratch).version) == (1, 1)
    with pytest.raises(FileNotFoundError):
        Store(spark, f"{scratch}/elsewhere")


def test_second_day_builds_on_the_first(spark, folder, scratch):
    store = Store.create(spark, scratch, folder)
    names = ("raw_sales", "returns", "purchase_orders", "order_lines", "invoice_ledger", "stock_levels")
    before = {n: store.read(n).count() for n in names}
    lines = store_jobs.run_consecutive_days(store, orders_of)
    after = {n: store.read(n).count() for n in names}
    assert lines.columns == ["order_id", "sku", "ordered", "received", "state"]
    assert after["raw_sales"] > before["raw_sales"] and after["invoice_ledger"] > before["invoice_ledger"]
    created = store.read("created_lines").count()
    assert created > 0 and after["order_lines"] == before["order_lines"] + created
    assert store.context().as_of == d("2026-10-17")

    for load in (store_jobs.load_sales, store_jobs.load_returns, store_jobs.load_stock):
        load(store)
    assert store_jobs.create_orders(store, orders_of, d("2026-10-16")).count() == 0
    assert {n: store.read(n).count() for n in names} == after


def test_repair_leaves_nothing_to_repair(spark, folder, scratch):
    store = Store.create(spark, scratch, folder)
    first = store_jobs.reconcile_documents(store)
    actions = {r["action"] for r in first.select("action").distinct().collect()}
    assert {"keep", "add", "remove", "replace"} >= actions > {"keep"}
    again = store_jobs.reconcile_documents(store)
    assert {r["action"] for r in again.select("action").distinct().collect()} == {"keep"}
    assert again.agg(F.sum(F.abs(F.col("listed_units") - F.col("stored_units")))).first()[0] == 0
    assert store.version == 1


def test_repair_of_each_kind(spark, scratch):
    """Made-up documents: kept although loaded twice, changed, voided, new, unreadable."""
    listing = [
        entry(1, "FCA", items=[("A", "2"), ("B", "1")]),
        entry(2, "FCA", items=[("A", "5")], position=1),
        entry(3, "FCA", state="ANULADO", items=[("A", "1")], position=2),
        entry(4, "FCA", items=[("C", "3")], position=3),
        entry(5, "FCA", items=None, position=4),
        entry("x", "FCA", items=[("C", "3")], position=5),
        entry(6, "NCA", items=[("A", "-2"), ("A", "-2")], position=6),
    ]
    day = d("2026-10-15")

    def sale(doc, sku, quantity):
        return {"date": day, "account": "MAIN", "document_id": doc, "sku": sku, "quantity": quantity}

    sales = [sale(1, "A", 2.0), sale(1, "B", 1.0), sale(1, "A", 2.0), sale(2, "A", 4.0), sale(3, "A", 1.0), sale(5, "A", 9.0), sale(7, "A", 9.0)]
    tables = {"erp_relisting": listing, "raw_sales": sales, "returns": [], "stock_levels": [{"snapshot_date": day}]}
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{scratch}/tables/{name}.parquet")
    store = Store.create(spark, f"{scratch}/store", f"{scratch}/tables")
    found = {tuple(r) for r in store_jobs.reconcile_documents(store).collect()}
    assert found == {
        ("sales", "MAIN", 1, 3.0, 3.0, "keep"),
        ("sales", "MAIN", 2, 5.0, 4.0, "replace"),
        ("sales", "MAIN", 3, 0.0, 1.0, "remove"),
        ("sales", "MAIN", 4, 3.0, 0.0, "add"),
        ("returns", "MAIN", 6, 2.0, 0.0, "add"),
    }
    rows = store.read("raw_sales").select("document_id", "sku", "quantity").collect()
    assert sorted(map(tuple, rows)) == [(1, "A", 2.0), (1, "A", 2.0), (1, "B", 1.0), (2, "A", 5.0), (4, "C", 3.0), (5, "A", 9.0), (7, "A", 9.0)]
    assert store.read("returns").count() == 2


def test_stored_days_follow_every_load(spark, folder, scratch):
    """After any load the SKU-days equal those of the whole history, and only the months of
    the load are written again; the plan from them is the plan from the sales."""
    store = Store.create(spark, scratch, folder)
    store_jobs.fill_sales_days(store)
    before = set(store.parts["sales_days"])
    late = {"date": d("2024-02-29"), "account": "MAIN", "document_id": 5, "sku": " ace-000000", "quantity": 2.0}
    store_jobs.load_sales(store)
    kept = before & set(store.parts["sales_days"])
    assert 0 < len(before - kept) <= 3

    days = store_jobs._changed_days(store, table(spark, "raw_sales", [late, late, late | {"sku": None}]))
    store.commit(append={"raw_sales": table(spark, "raw_sales", [late, late])}, months={"sales_days": days})
    columns = ["date", "sku", *demand.SALES_DAY_SUMS]
    expected = demand.sales_days(store.read("raw_sales")).select(*columns)
    found = store.read("sales_days").select(*columns)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    one_day = store.read_months("sales_days", d("2024-02-29"), d("2024-02-29"))
    assert one_day.filter("sku = 'ACE-000000'").first()["lines"] >= 2
    assert {p.rsplit("month=", 1)[1][:7] for p in one_day.inputFiles()} == {"2024-02"}

    tables = store_jobs.build_planning_tables(store)
    plain = PlanChain(store.context())
    for name, rows in (("purchase_plan", plain.plan), ("stock_traffic_light", plain.traffic_light)):
        same = [c for c in rows.columns if c != "computed_at"]
        assert tables[name].select(*same).exceptAll(rows.select(*same)).isEmpty()
        assert "raw_sales" not in store_jobs.plan_chain(store).plan._jdf.queryExecution().toString()


def test_duplicate_keys_stop_the_planning_tables(spark, scratch):
    rows = {
        "products": [{"sku": "a", "state": "Activo", "kind": "Producto"}, {"sku": "A "}, {"sku": "b", "state": "Activo", "kind": "Producto"}],
        "product_sources": [{"sku": "A", "supplier_id": "1.0"}, {"sku": "c", "supplier_id": "9"}, {"sku": "d"}],
        "supplier_terms": [{"supplier_id": "1"}],
        "bundle_parts": [{"bundle_sku": "a", "component_sku": " B"}, {"bundle_sku": "a", "component_sku": "x"}, {"bundle_sku": "b", "component_sku": "X"}],
        "stock_levels": [{"snapshot_date": d("2026-10-16")}],
        "raw_sales": [],
    }
    for name, given in rows.items():
        table(spark, name, given).write.parquet(f"{scratch}/tables/{name}.parquet")
    found = {tuple(r) for r in planning.master_data_audit(spark, f"{scratch}/tables").collect()}
    assert found == {
        ("products", "duplicate key", "A", 2, True),
        ("products", "no source", "B", 1, False),
        ("product_sources", "unknown supplier", "C", 1, False),
        ("product_sources", "unknown supplier", "D", 1, False),
        ("bundle_parts", "unknown component", "X", 2, False),
    }
    store = Store.create(spark, f"{scratch}/store", f"{scratch}/tables")
    with pytest.raises(DuplicateKeys, match="products A"):
        store_jobs.build_planning_tables(store)
    assert "purchase_plan" not in store.parts
    for job in (planning.build_purchase_plan, planning.build_stock_traffic_light):
        with pytest.raises(DuplicateKeys):
            job(spark, f"{scratch}/tables", publish_to=f"{scratch}/published")
