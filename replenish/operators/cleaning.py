"""Typing, classification, deduplication and data-quality steps of the loaders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import (
    BROADCAST_MAX_ROWS,
    QUOTE_TYPE,
    RETURN_PREFIX,
    SALE_PREFIXES,
    SALE_TYPES,
    VOID_STATES,
)
from replenish.functions import key, read_number, trim_ws, truncate_to_long, utc_date

SALE, RETURN, IGNORED = "sale", "return", "ignored"
DOCUMENT_KEY = ("account", "document_id")

SALES_COLUMNS = [
    "date",
    "account",
    "document_id",
    "number",
    "doc_type",
    "is_quote",
    "origin",
    "sku",
    "product_name",
    "quantity",
]
RETURN_COLUMNS = ["date", "account", "document_id", "doc_type", "sku", "quantity"]
STOCK_COLUMNS = [
    "snapshot_date",
    "synced_at",
    "account",
    "warehouse_id",
    "warehouse",
    "sku",
    "on_hand",
    "reserved",
    "available",
]


def document_class(doc_type: str = "doc_type", state: str = "state"):
    """``'return'`` for credit notes whatever their state; ``'sale'`` for
    quotes, tickets, invoices and debit notes that are not void; else
    ``'ignored'`` (blank and unknown types included)."""
    t = key(doc_type)
    is_sale_type = t.isin(*SALE_TYPES)
    for prefix in SALE_PREFIXES:
        is_sale_type = is_sale_type | t.startswith(prefix)
    not_void = ~F.coalesce(key(state).isin(*VOID_STATES), F.lit(False))
    return (
        F.when(t.startswith(RETURN_PREFIX), F.lit(RETURN))
        .when(is_sale_type & not_void, F.lit(SALE))
        .otherwise(F.lit(IGNORED))
    )


def classify_documents(headers: DataFrame) -> DataFrame:
    """Label each document header as a sale, a return or ignored."""
    return headers.select("account", "document_id", document_class().alias("doc_class"))


def _items(documents: DataFrame, doc_class: str) -> DataFrame:
    """One row per body item of the documents of a class, with its position."""
    own = documents.filter(document_class() == F.lit(doc_class))
    return own.select(
        *[c for c in documents.columns if c != "detail"],
        F.col("detail.doc_type").alias("detail_doc_type"),
        F.col("detail.origin").alias("detail_origin"),
        F.posexplode("detail.items").alias("item_position", "item"),
    )


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def sales_lines(documents: DataFrame) -> DataFrame:
    """One row per item of a sale document, before repeats are removed.

    The body's type and origin override the header's when given. Items with a
    blank code or a quantity that is not positive (missing or unreadable
    counts as 0) are dropped.
    """
    items = _items(documents, SALE)
    doc_type = F.when(_filled("detail_doc_type"), F.col("detail_doc_type")).otherwise(
        F.col("doc_type")
    )
    origin = F.when(_filled("detail_origin"), F.col("detail_origin")).otherwise(
        F.coalesce(F.col("origin"), F.lit(""))
    )
    quantity = F.coalesce(read_number("item.quantity"), F.lit(0.0))
    sku = trim_ws("item.code")
    return (
        items.select(
            "date",
            "account",
            "document_id",
            F.coalesce(F.col("number"), F.lit("")).alias("number"),
            doc_type.alias("doc_type"),
            origin.alias("origin"),
            sku.alias("sku"),
            F.coalesce(F.col("item.name"), F.lit("")).alias("product_name"),
            quantity.alias("quantity"),
            F.col("item_position").cast("bigint").alias("item_position"),
        )
        .filter(F.col("sku").isNotNull() & (F.col("sku") != F.lit("")))
        .filter(F.col("quantity") > 0)
        .withColumn(
            "is_quote", F.coalesce(F.upper("doc_type") == F.lit(QUOTE_TYPE), F.lit(False))
        )
        .select(*SALES_COLUMNS, "item_position")
    )


def dedupe_sales_lines(lines: DataFrame) -> DataFrame:
    """Keep the first line of each exact SKU within a document; later repeats
    are dropped, not summed. Documents without a readable id are told apart by
    their number."""
    keys = ["account", "document_id", "number", "sku"]
    cols = [c for c in lines.columns if c not in keys]
    return (
        lines.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.col("item_position")).alias("l"))
        .select(*keys, "l.*")
        .select(*SALES_COLUMNS, "item_position")
    )


def return_lines(documents: DataFrame) -> DataFrame:
    """One row per item of a credit note with its absolute quantity; blank
    codes and zero quantities are dropped, repeated codes stay."""
    items = _items(documents, RETURN)
    quantity = F.coalesce(read_number("item.quantity"), F.lit(0.0))
    return (
        items.select(
            "date",
            "account",
            "document_id",
            key("doc_type").alias("doc_type"),
            trim_ws("item.code").alias("sku"),
            quantity.alias("quantity"),
        )
        .filter(F.col("sku").isNotNull() & (F.col("sku") != F.lit("")))
        .filter(F.col("quantity") != 0)
        .withColumn("quantity", F.abs("quantity"))
    )


def landing_rejects(documents: DataFrame) -> DataFrame:
    """Quarantine report: why the loaders skip items of sale and return
    documents.

    Reasons: ``no_detail`` (no readable body), ``no_date`` (no ISO date),
    ``blank_code``, ``bad_quantity`` (missing or not a number) and
    ``not_positive`` (a number at most 0 on a sale, exactly 0 on a return).
    An item may carry several reasons.
    """
    with_body = documents.select(
        "account",
        "document_id",
        "date",
        document_class().alias("doc_class"),
        F.col("detail.items").alias("items"),
    ).filter(F.col("doc_class").isin(SALE, RETURN))
    doc_level = with_body.select(
        "account",
        "document_id",
        "doc_class",
        F.lit(None).cast("bigint").alias("item_position"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("items").isNull(), F.lit("no_detail")),
                    F.when(F.col("date").isNull(), F.lit("no_date")),
                )
            )
        ).alias("reason"),
    )
    items = with_body.filter(F.col("items").isNotNull()).select(
        "account",
        "document_id",
        "doc_class",
        F.posexplode("items").alias("item_position", "item"),
    )
    q = read_number("item.quantity")
    code = trim_ws("item.code")
    not_positive = F.when(F.col("doc_class") == F.lit(SALE), q <= 0).otherwise(q == 0)
    item_level = items.select(
        "account",
        "document_id",
        "doc_class",
        F.col("item_position").cast("bigint").alias("item_position"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(code.isNull() | (code == F.lit("")), F.lit("blank_code")),
                    F.when(q.isNull(), F.lit("bad_quantity")),
                    F.when(F.coalesce(not_positive, F.lit(False)), F.lit("not_positive")),
                )
            )
        ).alias("reason"),
    )
    return doc_level.unionByName(item_level)


def stock_rows(items: DataFrame) -> DataFrame:
    """Type stock items (missing or unreadable numbers count as 0) and drop
    those with nothing on hand and nothing reserved. Negatives and blank
    codes stay; ``available`` is the ERP's own figure, not recomputed."""
    num = {c: F.coalesce(read_number(c), F.lit(0.0)) for c in ("on_hand", "reserved", "available")}
    return (
        items.select(
            "account",
            "warehouse_id",
            "warehouse",
            "page",
            "position",
            "synced_at",
            trim_ws("code").alias("sku"),
            num["on_hand"].alias("on_hand"),
            num["reserved"].alias("reserved"),
            num["available"].alias("available"),
        )
        .filter(~((F.col("on_hand") == 0) & (F.col("reserved") == 0)))
    )


def dedupe_stock(rows: DataFrame) -> DataFrame:
    """One snapshot row per account, warehouse and upper-cased SKU: the first
    surviving item by (page, position) wins. The snapshot date is the UTC
    date of the sync."""
    cols = [c for c in rows.columns if c not in ("account", "warehouse_id")]
    return (
        rows.groupBy("account", "warehouse_id", F.upper("sku").alias("sku_key"))
        .agg(F.min_by(F.struct(*cols), F.struct("page", "position")).alias("r"))
        .select("account", "warehouse_id", "r.*")
        .select(utc_date("synced_at").alias("snapshot_date"), *STOCK_COLUMNS[1:])
    )


def warehouse_load_summary(rows: DataFrame) -> DataFrame:
    """Per account and warehouse: items loaded, distinct SKUs, repeats removed."""
    return (
        rows.groupBy("account", "warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct(F.upper("sku")).alias("skus"),
        )
        .withColumn("duplicates_removed", F.col("items") - F.col("skus"))
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Staged sales: a date, a SKU and a positive quantity."""
    return sales.filter(
        F.col("date").isNotNull() & F.col("sku").isNotNull() & (F.col("quantity") > 0)
    )


def stock_on(stock_levels: DataFrame, day) -> DataFrame:
    """All stock rows of one snapshot day."""
    return stock_levels.filter(F.col("snapshot_date") == F.lit(day).cast("date"))


def clean_stock(stock_levels: DataFrame, as_of) -> DataFrame:
    """Staged stock of ``as_of``: a SKU and positive available units."""
    return stock_on(stock_levels, as_of).filter(
        F.col("sku").isNotNull() & (F.col("available") > 0)
    )


def clean_returns(returns: DataFrame) -> DataFrame:
    """Staged returns: a date, a SKU and a positive quantity."""
    return returns.filter(
        F.col("date").isNotNull() & F.col("sku").isNotNull() & (F.col("quantity") > 0)
    )


# The seven not-null checks run on the staged tables: model -> columns.
QUALITY_CHECKS = {
    "stg_sales": ("document_id", "sku", "quantity"),
    "stg_stock": ("sku", "available"),
    "stg_returns": ("sku", "quantity"),
}


def not_null_report(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per check: staged rows where the column is null, and whether
    the check passed. Each staged table is scanned once."""
    parts = []
    for model, columns in QUALITY_CHECKS.items():
        counts = staged[model].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows"))
                        for c in columns
                    ]
                )
            ).alias("c")
        ).select(F.lit(model).alias("model"), "c.column_name", "c.failing_rows")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failing_rows") == 0)


class QualityGateFailed(RuntimeError):
    """A not-null check failed; the daily run stops."""


def require_passed(report: DataFrame) -> None:
    """Raise ``QualityGateFailed`` when any check failed (one row per check
    comes back to the driver)."""
    failed = [r for r in report.collect() if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['model']}.{r['column_name']}={r['failing_rows']}" for r in failed)
        raise QualityGateFailed(f"not-null checks failed: {names}")


def orphan_skus(batch: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """SKUs of a sales batch the product master does not know (exact text),
    with the name and account of their first line and the units sold."""
    known = products.select("sku").distinct()
    orphans = batch.join(known, "sku", "left_anti")
    first = F.struct("document_id", "item_position")
    return orphans.groupBy("sku").agg(
        F.min_by(F.struct("product_name", "account"), first).alias("f"),
        truncate_to_long(F.sum("quantity")).alias("units_sold"),
    ).select(
        F.lit(as_of).cast("date").alias("detected_on"),
        "sku",
        F.col("f.product_name").alias("product_name"),
        F.col("f.account").alias("account"),
        "units_sold",
    )


def new_documents(batch: DataFrame, stored: DataFrame, keys=DOCUMENT_KEY) -> DataFrame:
    """Batch rows whose document is not stored yet.

    The stored table is the large side, so it is never shuffled whole: only
    its key columns are scanned and semi-joined to the batch's distinct keys.
    Those keys are counted first and broadcast when they fit
    ``BROADCAST_MAX_ROWS``; a larger batch falls back to a shuffled join.
    Only the stored keys that match meet the batch in the anti join.

    Sales documents without a readable id are known by their number instead.
    """
    keys = list(keys)
    if "document_id" not in keys or not {"number"} <= {*batch.columns} & {*stored.columns}:
        return _not_stored(batch, stored, keys)
    known = F.col("document_id").isNotNull()
    with_id = _not_stored(batch.filter(known), stored, keys)
    by_number = ["number" if k == "document_id" else k for k in keys]
    return with_id.unionByName(
        _not_stored(batch.filter(~known), stored.filter(~known), by_number)
    )


def _not_stored(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    batch_keys = batch.select(*keys).distinct()
    small = batch_keys.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    probe = F.broadcast(batch_keys) if small else batch_keys
    known = stored.select(*keys)
    present = known.join(probe, _same_keys(known, probe, keys), "left_semi")
    return batch.join(present, _same_keys(batch, present, keys), "left_anti")


def _same_keys(one: DataFrame, other: DataFrame, keys) -> list[Column]:
    """Equal keys; a missing key is a value like any other."""
    return [one[k].eqNullSafe(other[k]) for k in keys]
