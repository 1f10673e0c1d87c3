"""Shared column expressions and skew-safe sequence numbering."""

from replenish.functions.columns import (
    at_most,
    is_blank,
    key,
    leading_iso_date,
    read_number,
    round_half_away,
    round_to_long,
    supplier_id_key,
    trim_ws,
    truncate_to_long,
    utc_date,
)
from replenish.functions.sequence import running_sum, sequence_number

__all__ = [
    "at_most",
    "is_blank",
    "key",
    "leading_iso_date",
    "read_number",
    "round_half_away",
    "round_to_long",
    "running_sum",
    "sequence_number",
    "supplier_id_key",
    "trim_ws",
    "truncate_to_long",
    "utc_date",
]
