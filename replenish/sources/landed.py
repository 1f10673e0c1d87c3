"""Flatten the raw landings: ERP document search, stock pages, purchase exports.

All leaves arrive as text and stay text here; typing happens in the cleaning
operators, so one unreadable number never fails a whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import WAREHOUSES
from replenish.functions import leading_iso_date
from replenish.sources.tables import SCHEMAS


def first_listed_entries(erp_documents: DataFrame) -> DataFrame:
    """One search entry per (account, id): the one listed first by
    (page, position). A document listed again on a later page is ignored.

    ``min_by`` is a partial aggregate, so a document id repeated many times
    is combined on the map side before the shuffle.
    """
    order = F.struct("page", "position")
    entry = F.struct(*[c for c in erp_documents.columns if c not in ("account", "id")])
    return (
        erp_documents.groupBy("account", "id")
        .agg(F.min_by(entry, order).alias("e"))
        .select("account", "id", "e.*")
        .withColumn("document_id", F.col("id").try_cast("bigint"))
    )


def document_date(issued_at: str = "issued_at", registered_at: str = "registered_at"):
    """Business date of a document: the issue date when given, else the
    registration date; the local date as written, null when not ISO."""
    issued = F.col(issued_at)
    text = F.when(issued.isNotNull() & (issued != F.lit("")), issued).otherwise(
        F.col(registered_at)
    )
    return leading_iso_date(text)


def documents(erp_documents: DataFrame) -> DataFrame:
    """One row per landed document: the header of its first listing with its date, and
    ``detail``, the body fetched for that listing (null when empty or unreadable).

    Header and body come from one entry, so documents whose id is no number keep their
    own items. Late documents keep their own (old) date; nothing is filtered by date.
    """
    return first_listed_entries(erp_documents).select(
        "account",
        "document_id",
        "doc_type",
        "state",
        "number",
        "origin",
        document_date().alias("date"),
        "page",
        "position",
        "detail",
    )


def document_headers(erp_documents: DataFrame) -> DataFrame:
    """One header per landed document, first listing wins, with its date."""
    return documents(erp_documents).drop("detail")


def document_details(erp_documents: DataFrame) -> DataFrame:
    """One fetched body per landed document, skipping empty or unreadable ones."""
    return (
        documents(erp_documents)
        .filter(F.col("detail").isNotNull())
        .select(
            "account",
            "document_id",
            F.col("detail.doc_type").alias("doc_type"),
            F.col("detail.origin").alias("origin"),
            F.col("detail.items").alias("items"),
        )
    )


def warehouse_name(warehouse_id: str = "warehouse_id"):
    """Name of an allowed warehouse, null for others."""
    pairs = []
    for wid, name in WAREHOUSES.items():
        pairs += [F.lit(wid).cast("bigint"), F.lit(name)]
    return F.element_at(F.create_map(*pairs), F.col(warehouse_id))


def stock_page_items(stock_pages: DataFrame) -> DataFrame:
    """One row per item of the allowed warehouses' stock pages, texts unchanged,
    tagged with account, warehouse, page, position in page and sync time."""
    allowed = stock_pages.filter(F.col("warehouse_id").isin(list(WAREHOUSES)))
    return allowed.select(
        "account",
        "warehouse_id",
        warehouse_name().alias("warehouse"),
        "page",
        "synced_at",
        F.posexplode("items").alias("position", "item"),
    ).select(
        "account",
        "warehouse_id",
        "warehouse",
        "page",
        F.col("position").cast("bigint").alias("position"),
        "synced_at",
        F.col("item.code").alias("code"),
        F.col("item.on_hand").alias("on_hand"),
        F.col("item.reserved").alias("reserved"),
        F.col("item.available").alias("available"),
    )


def latest_purchase_export(purchase_exports: DataFrame) -> DataFrame:
    """Rows of the newest export file only: greatest ``file_created``, ties to
    the greatest ``file_id``.

    The newest file is found with one global aggregate (a single row) and
    joined back; the one-row side is broadcast.
    """
    newest = purchase_exports.agg(
        F.max(F.struct("file_created", "file_id")).alias("n")
    ).select(F.col("n.file_id").alias("newest_file_id"))
    return purchase_exports.join(
        F.broadcast(newest), F.col("file_id") == F.col("newest_file_id"), "left_semi"
    ).select(
        "file_id",
        "row_number",
        "warehouse",
        "category",
        "doc_type",
        "invoice_number",
        "supplier_name",
    )


# Envelope fields every landed row carries; a line without them is unreadable.
LANDED_KEYS = {
    "erp_documents": ("account", "page", "position"),
    "stock_pages": ("account", "warehouse_id", "page", "synced_at"),
}


def read_landed_json(spark, name: str, path: str):
    """Read landed newline-delimited JSON of ``erp_documents`` or
    ``stock_pages`` with the table's fixed schema, every leaf as text.

    A fixed schema means no inference pass over the files and quoted and
    bare numbers both arrive as text. A malformed line does not fail the
    load: it reads as nulls and is dropped for lacking its envelope fields.
    """
    rows = spark.read.schema(SCHEMAS[name]).option("mode", "PERMISSIVE").json(path)
    keep = None
    for c in LANDED_KEYS[name]:
        cond = F.col(c).isNotNull()
        keep = cond if keep is None else keep & cond
    return rows.filter(keep)


EXPORT_COLUMNS = [
    ("row_number", "bigint"),
    ("warehouse", "string"),
    ("category", "string"),
    ("doc_type", "string"),
    ("invoice_number", "string"),
    ("supplier_name", "string"),
    ("issued_on", "string"),
    ("amount", "string"),
]


def read_purchase_export_files(spark, folder: str):
    """Rows of the purchase spreadsheets exported as CSV files to ``folder``,
    tagged with their file: ``file_id`` and ``file_name`` are the file's
    name, ``file_created`` its modification time. Every field stays text
    except the row number, so the result has the ``purchase_exports``
    columns and feeds ``latest_purchase_export`` directly.
    """
    schema = ", ".join(f"{n} {t}" for n, t in EXPORT_COLUMNS)
    rows = spark.read.schema(schema).option("header", "true").csv(folder)
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return rows.select(
        name.alias("file_id"),
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_created"),
        *[n for n, _ in EXPORT_COLUMNS],
    )
