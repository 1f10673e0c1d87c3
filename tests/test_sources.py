"""Landed files in other formats read back into the same tables."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from replenish.sinks import export_json
from replenish.operators.reports import purchase_catalog_json
from replenish.plans.planning import purchase_plan
from replenish.sources import landed
from replenish.sources.tables import Tables
from tests.compare import assert_same_rows, spark_rows


def test_json_landing_reads_like_the_table(spark, tables_root, scratch):
    t = Tables(spark, f"{tables_root}/sf0.01")
    for name in ("erp_documents", "stock_pages"):
        src = t.read(name)
        src.write.json(f"{scratch}/{name}")
        back = landed.read_landed_json(spark, name, f"{scratch}/{name}")
        cols = [c for c in src.columns]
        assert_same_rows(spark_rows(back, cols), spark_rows(src, cols), name)


def test_malformed_json_line_is_dropped(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    with open(f"{folder}/part-0.json", "w") as out:
        # A landing line cut short, made up for the test.
        out.write('{"account": "MAIN", "page": 1, "position": 0, "id": "7", "doc_type": "FCA"\n')
        out.write('{"account": "MAIN", "page": 1, "position": 1, "id": "8", "doc_type": "FCA", '
                  '"issued_at": "2026-10-15T10:00:00-03:00", "detail": {"items": [{"code": "A", "quantity": "2"}]}}\n')
    erp = landed.read_landed_json(spark, "erp_documents", folder)
    headers = landed.document_headers(erp)
    assert [r["document_id"] for r in headers.collect()] == [8]


def test_newest_csv_export_wins(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(folder)
    header = "row_number,warehouse,category,doc_type,invoice_number,supplier_name,issued_on,amount\n"
    with open(f"{folder}/compras_1.csv", "w") as out:
        out.write(header + "1,DEPOSITO SUR,,FCA,0001-1,Acme,01/10/2026,10\n")
    time.sleep(1.1)
    with open(f"{folder}/compras_2.csv", "w") as out:
        out.write(header + "1,DEPOSITO SUR,,FCA,0001-2,Acme,02/10/2026,20\n2,OFICINA,,FCB,0001-3,Beta,02/10/2026,5\n")
    rows = landed.latest_purchase_export(landed.read_purchase_export_files(spark, folder)).collect()
    assert {(r["file_id"], r["invoice_number"]) for r in rows} == {("compras_2.csv", "0001-2"), ("compras_2.csv", "0001-3")}


def test_catalog_json_export_round_trip(spark, tables_root, scratch):
    plan = purchase_plan(spark, f"{tables_root}/sf0.001")
    payload = purchase_catalog_json(plan)
    export_json(payload, f"{scratch}/catalog")
    back = spark.read.json(f"{scratch}/catalog")
    assert back.count() == plan.count()
    parsed = back.select(F.from_json("json", plan.schema).alias("p")).select("p.*")
    cols = [c for c in plan.columns if c != "computed_at"]
    assert_same_rows(spark_rows(parsed, cols), spark_rows(plan, cols), "catalog json")
    nulls = back.filter(F.col("json").contains('"peak_month":null')).count()
    assert nulls == plan.filter(F.col("peak_month").isNull()).count()
