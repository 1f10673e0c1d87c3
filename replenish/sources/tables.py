"""Typed readers for the stored tables and the landed inputs.

Each table has one fixed schema. Reading with it (rather than inferring)
keeps every job's types stable and lets Spark prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DOCUMENT_ITEM = _schema(("code", S), ("quantity", S), ("name", S))
STOCK_ITEM = _schema(("code", S), ("on_hand", S), ("reserved", S), ("available", S))

SCHEMAS: dict[str, T.StructType] = {
    # Landed ERP document search entries, with the fetched body in ``detail``.
    "erp_documents": _schema(
        ("account", S),
        ("page", L),
        ("position", L),
        ("total_items", L),
        ("id", S),
        ("doc_type", S),
        ("state", S),
        ("issued_at", S),
        ("registered_at", S),
        ("number", S),
        ("origin", S),
        (
            "detail",
            _schema(
                ("doc_type", S), ("origin", S), ("items", T.ArrayType(DOCUMENT_ITEM))
            ),
        ),
    ),
    # Landed stock download, one row per page of items.
    "stock_pages": _schema(
        ("account", S),
        ("warehouse_id", L),
        ("page", L),
        ("synced_at", TS),
        ("items", T.ArrayType(STOCK_ITEM)),
    ),
    # Rows of the purchase spreadsheets exported to the shared folder.
    "purchase_exports": _schema(
        ("file_id", S),
        ("file_name", S),
        ("file_created", TS),
        ("row_number", L),
        ("warehouse", S),
        ("category", S),
        ("doc_type", S),
        ("invoice_number", S),
        ("supplier_name", S),
        ("issued_on", S),
        ("amount", S),
    ),
    "raw_sales": _schema(
        ("date", DT),
        ("account", S),
        ("document_id", L),
        ("number", S),
        ("doc_type", S),
        ("is_quote", B),
        ("origin", S),
        ("sku", S),
        ("product_name", S),
        ("quantity", D),
    ),
    "returns": _schema(
        ("date", DT),
        ("account", S),
        ("document_id", L),
        ("doc_type", S),
        ("sku", S),
        ("quantity", D),
    ),
    "stock_levels": _schema(
        ("snapshot_date", DT),
        ("synced_at", TS),
        ("account", S),
        ("warehouse_id", L),
        ("warehouse", S),
        ("sku", S),
        ("on_hand", D),
        ("reserved", D),
        ("available", D),
    ),
    "products": _schema(
        ("kind", S),
        ("sku", S),
        ("product_name", S),
        ("state", S),
        ("cost", D),
        ("category", S),
        ("sub_category", S),
        ("supplier", S),
        ("list_price", D),
        ("stock_on_file", D),
    ),
    "product_sources": _schema(
        ("sku", S), ("supplier_id", S), ("planning_state", S), ("ancestor_sku", S)
    ),
    "supplier_terms": _schema(
        ("supplier_id", S),
        ("supplier_name", S),
        ("lead_time_days", L),
        ("safety_days", L),
    ),
    "bundle_parts": _schema(
        ("bundle_sku", S),
        ("bundle_state", S),
        ("bundle_name", S),
        ("bundle_cost", D),
        ("units", D),
        ("component_sku", S),
        ("component_name", S),
        ("currency", S),
    ),
    "purchase_orders": _schema(
        ("order_id", S),
        ("supplier", S),
        ("ordered_on", DT),
        ("expected_on", DT),
        ("state", S),
        ("total_units", L),
        ("notes", S),
    ),
    "order_lines": _schema(
        ("order_id", S),
        ("sku", S),
        ("product_name", S),
        ("ordered", L),
        ("received", L),
        ("net_cost", D),
    ),
    "invoice_ledger": _schema(
        ("invoice_number", S),
        ("supplier", S),
        ("processed_on", DT),
        ("file_id", S),
        ("orders", S),
    ),
    "orphan_skus": _schema(
        ("detected_on", DT),
        ("sku", S),
        ("product_name", S),
        ("account", S),
        ("units_sold", L),
    ),
}

# A later listing of the same documents has the columns of the first.
SCHEMAS["erp_relisting"] = SCHEMAS["erp_documents"]


def table_path(root: str, name: str) -> str:
    """Location of a table under a tables folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Scan one table at ``path`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the table's schema (a missing ledger, say)."""
    return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """The stored and landed tables of one tables folder, read lazily.

    Every attribute is a plain scan; filters and projections applied by the
    jobs reach the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, table_path(self.root, name))

    def replaced(self, **tables: DataFrame) -> "Tables":
        """A copy in which the named tables are the given DataFrames (a new
        version written by an earlier step, say)."""
        copy = Tables(self.spark, self.root)
        copy.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("spark", "root")})
        copy.__dict__.update(tables)
        return copy

    @cached_property
    def erp_documents(self) -> DataFrame:
        return self.read("erp_documents")

    @cached_property
    def erp_relisting(self) -> DataFrame:
        return self.read("erp_relisting")

    @cached_property
    def stock_pages(self) -> DataFrame:
        return self.read("stock_pages")

    @cached_property
    def purchase_exports(self) -> DataFrame:
        return self.read("purchase_exports")

    @cached_property
    def raw_sales(self) -> DataFrame:
        return self.read("raw_sales")

    @cached_property
    def returns(self) -> DataFrame:
        return self.read("returns")

    @cached_property
    def stock_levels(self) -> DataFrame:
        return self.read("stock_levels")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def product_sources(self) -> DataFrame:
        return self.read("product_sources")

    @cached_property
    def supplier_terms(self) -> DataFrame:
        return self.read("supplier_terms")

    @cached_property
    def bundle_parts(self) -> DataFrame:
        return self.read("bundle_parts")

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.read("purchase_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    @cached_property
    def invoice_ledger(self) -> DataFrame:
        return self.read("invoice_ledger")
