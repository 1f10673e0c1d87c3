"""Comparing stored documents with a later listing of them, and repairing the difference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.operators.cleaning import DOCUMENT_KEY

ADD, REMOVE, REPLACE, KEEP = "add", "remove", "replace", "keep"
_LINE = ("date", "sku", "quantity")


def compare_documents(listed: DataFrame, stored: DataFrame, scope: DataFrame) -> DataFrame:
    """account, document_id, listed_units, stored_units and action of every document of
    ``scope`` (account, document_id) that has a line on either side.

    A document is the set of its distinct (date, sku, quantity), so lines loaded twice make
    no difference. Both sides are summed in one grouping instead of being joined; of the
    stored table only the documents in scope leave the scan.
    """
    keys = list(DOCUMENT_KEY)
    own = listed.join(scope, keys, "left_semi").select(*keys, *_LINE, F.lit(True).alias("is_listed"))
    old = stored.join(scope, keys, "left_semi").select(*keys, *_LINE, F.lit(False).alias("is_listed"))
    lines = own.unionByName(old).groupBy(*keys, *_LINE)
    lines = lines.agg(F.max("is_listed").alias("listed"), (~F.min("is_listed")).alias("stored"))

    def units(side: str):
        return F.coalesce(F.sum(F.when(F.col(side), F.col("quantity"))), F.lit(0.0))

    action = (
        F.when(~F.bool_or("stored"), ADD)
        .when(~F.bool_or("listed"), REMOVE)
        .when(F.bool_and(F.col("listed") & F.col("stored")), KEEP)
        .otherwise(REPLACE)
    )
    return lines.groupBy(*keys).agg(
        units("listed").alias("listed_units"),
        units("stored").alias("stored_units"),
        action.alias("action"),
    )


def repaired(stored: DataFrame, listed: DataFrame, actions: DataFrame) -> DataFrame:
    """``stored`` with the listed lines of added and replaced documents in place of theirs
    and without the removed ones; everything else stays as it is."""
    keys = list(DOCUMENT_KEY)
    gone = actions.filter(F.col("action").isin(REMOVE, REPLACE)).select(*keys)
    new = actions.filter(F.col("action").isin(ADD, REPLACE)).select(*keys)
    kept = stored.join(gone, keys, "left_anti").select(*stored.columns)
    return kept.unionByName(listed.join(new, keys, "left_semi").select(*stored.columns))
