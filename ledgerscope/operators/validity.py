"""Per-analysis validity rules for transaction rows.

Each analysis has its own rule for a valid row: it requires only the fields
it uses.  One shared "clean" table would change the answers, so rules are
named sets of field tests applied where they are needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.text import parse_amount, parse_epoch_seconds, parse_integer

# How each typed field is parsed from its text.
FIELD_PARSERS = {
    "block_number": parse_integer,
    "transaction_index": parse_integer,
    "nonce": parse_integer,
    "gas": parse_integer,
    "value": parse_amount,
    "gas_price": parse_amount,
    "block_timestamp": parse_epoch_seconds,
    # block table fields
    "number": parse_integer,
    "size": parse_integer,
    "timestamp": parse_epoch_seconds,
    "gas_limit": parse_integer,
    "gas_used": parse_integer,
    "transaction_count": parse_integer,
}

# The field tests of every analysis's own rule.
RULES: dict[str, tuple[str, ...]] = {
    "monthly_count": ("block_timestamp",),
    "monthly_value": ("block_timestamp", "value"),
    "contract_value": ("block_number", "value"),
    "gas_price": ("block_number", "gas_price", "block_timestamp"),
    "contract_gas": ("block_number", "gas_price", "block_timestamp", "gas"),
    "scam_value": ("block_number", "value", "block_timestamp"),
    "self_transfer": ("block_number", "value"),
}


def typed(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Replace each named text field by its parsed value (NULL when malformed)."""
    return df.withColumns({f: FIELD_PARSERS[f](F.col(f)) for f in fields})


def all_present(fields: Iterable[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def valid(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Rows whose named fields all parse, with those fields typed."""
    fields = tuple(fields)
    return typed(df, fields).where(all_present(fields))


def valid_for(df: DataFrame, rule: str, extra: Iterable[str] = ()) -> DataFrame:
    """Rows valid under a named rule (plus ``extra`` fields), with those fields typed."""
    return valid(df, tuple(dict.fromkeys((*RULES[rule], *extra))))
