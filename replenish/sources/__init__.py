"""Readers for stored tables and raw landings."""

from replenish.sources.landed import (
    document_details,
    document_headers,
    first_listed_entries,
    latest_purchase_export,
    stock_page_items,
)
from replenish.sources.tables import SCHEMAS, Tables, empty_table, read_table, table_path

__all__ = [
    "SCHEMAS",
    "Tables",
    "document_details",
    "document_headers",
    "empty_table",
    "first_listed_entries",
    "latest_purchase_export",
    "read_table",
    "stock_page_items",
    "table_path",
]
