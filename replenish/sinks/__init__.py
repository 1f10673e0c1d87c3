"""Idempotent and versioned writers."""

from replenish.sinks.writers import (
    append_facts,
    export_json,
    publish_mart,
    read_if_exists,
    write_state,
    write_stock_snapshot,
)

__all__ = [
    "append_facts",
    "export_json",
    "publish_mart",
    "read_if_exists",
    "write_state",
    "write_stock_snapshot",
]
