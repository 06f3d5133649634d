"""Scalar column expressions: text parsing and UTC calendar arithmetic."""

from ledgerscope.functions.text import (
    ADDRESS_PATTERN,
    AMOUNT_PATTERN,
    AMOUNT_TYPE,
    HASH_PATTERN,
    INTEGER_PATTERN,
    empty_as_null,
    is_address,
    is_hash,
    parse_amount,
    parse_epoch_seconds,
    parse_integer,
)
from ledgerscope.functions.time import (
    month_label,
    months_between_starts,
    utc_day,
    utc_hour_of_day,
    utc_instant,
    utc_month,
)

__all__ = [
    "ADDRESS_PATTERN",
    "AMOUNT_PATTERN",
    "AMOUNT_TYPE",
    "HASH_PATTERN",
    "INTEGER_PATTERN",
    "empty_as_null",
    "is_address",
    "is_hash",
    "month_label",
    "months_between_starts",
    "parse_amount",
    "parse_epoch_seconds",
    "parse_integer",
    "utc_day",
    "utc_hour_of_day",
    "utc_instant",
    "utc_month",
]
