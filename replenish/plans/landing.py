"""Loading jobs: ERP documents into sales and returns, stock pages into the
day's snapshot, and the newest purchase export."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from replenish.operators import cleaning
from replenish.plans.context import Context
from replenish.sources import landed


class LandingChain:
    """Every step from the raw landings to loadable rows."""

    def __init__(self, ctx: Context, erp_documents: DataFrame | None = None, stock_pages: DataFrame | None = None):
        self.ctx = ctx
        self.t = ctx.tables
        self._erp = erp_documents
        self._pages = stock_pages

    @cached_property
    def erp(self) -> DataFrame:
        return self._erp if self._erp is not None else self.t.erp_documents

    @cached_property
    def pages(self) -> DataFrame:
        return self._pages if self._pages is not None else self.t.stock_pages

    @cached_property
    def documents(self) -> DataFrame:
        return landed.documents(self.erp)

    @cached_property
    def headers(self) -> DataFrame:
        return landed.document_headers(self.erp)

    @cached_property
    def details(self) -> DataFrame:
        return landed.document_details(self.erp)

    @cached_property
    def sales_lines(self) -> DataFrame:
        return cleaning.sales_lines(self.documents)

    @cached_property
    def deduped_lines(self) -> DataFrame:
        return cleaning.dedupe_sales_lines(self.sales_lines)

    @cached_property
    def sales_batch(self) -> DataFrame:
        """Deduplicated sale lines of documents not yet in the stored sales,
        with the item position kept for the orphan audit."""
        return cleaning.new_documents(self.deduped_lines, self.t.raw_sales)

    @cached_property
    def return_lines(self) -> DataFrame:
        return cleaning.return_lines(self.documents)

    @cached_property
    def stock_items(self) -> DataFrame:
        return landed.stock_page_items(self.pages)

    @cached_property
    def stock_rows(self) -> DataFrame:
        return cleaning.stock_rows(self.stock_items)

    @cached_property
    def stock_snapshot(self) -> DataFrame:
        return cleaning.dedupe_stock(self.stock_rows)


def _landing(spark: SparkSession, tables_dir: str, as_of=None) -> LandingChain:
    return LandingChain(Context(spark, tables_dir, as_of))


def document_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header per landed document, first listing wins."""
    return _landing(spark, tables_dir).headers


def document_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One readable body per landed document."""
    return _landing(spark, tables_dir).details


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed document labelled sale, return or ignored."""
    return cleaning.classify_documents(_landing(spark, tables_dir).headers)


def sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines of landed sale documents, before repeats are removed."""
    return _landing(spark, tables_dir).sales_lines


def dedupe_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sale lines with only the first line of each SKU per document."""
    return _landing(spark, tables_dir).deduped_lines


def ingest_sales_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale lines the loader appends: documents not yet stored."""
    return _landing(spark, tables_dir).sales_batch.select(*cleaning.SALES_COLUMNS)


def ingest_return_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines of the landed credit notes."""
    return _landing(spark, tables_dir).return_lines


def clean_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed return lines with a date, a SKU and a positive quantity."""
    return cleaning.clean_returns(_landing(spark, tables_dir).return_lines)


def orphan_sku_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """SKUs of the new sales batch missing from the product master."""
    chain = _landing(spark, tables_dir, as_of)
    return cleaning.orphan_skus(chain.sales_batch, chain.t.products, chain.ctx.as_of)


def landing_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of landed sale and return documents that the loaders skip."""
    chain = _landing(spark, tables_dir)
    return cleaning.landing_rejects(chain.documents)


def stock_page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the allowed warehouses' landed stock pages."""
    return _landing(spark, tables_dir).stock_items


def stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed stock items, empty ones dropped."""
    return _landing(spark, tables_dir).stock_rows


def warehouse_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, distinct SKUs and removed repeats per warehouse of the download."""
    return cleaning.warehouse_load_summary(_landing(spark, tables_dir).stock_rows)


def ingest_stock_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed stock download as one row per account, warehouse and SKU."""
    return _landing(spark, tables_dir).stock_snapshot


def latest_purchase_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest purchase export file."""
    return landed.latest_purchase_export(Context(spark, tables_dir).tables.purchase_exports)
