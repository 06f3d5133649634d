"""Column expressions that turn ledger export text into typed values.

The exports keep every field as text, exactly as written.  Each analysis
decides which fields it needs; these helpers give NULL for anything that is
not a well-formed value, so that ``isNotNull`` is the validity test.  All of
them are built-in Spark expressions and stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.functions.time import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

# Full-string patterns.  \A and \z anchor at the very ends: a Java "$" would
# also accept a trailing line break.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,38}\z"
HASH_PATTERN = r"\A0x[0-9a-fA-F]{64}\z"
ADDRESS_PATTERN = r"\A0x[0-9a-fA-F]{40}\z"

AMOUNT_TYPE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: str | Column) -> Column:
    """Text that, trimmed of spaces, is an optional sign and digits within 64 bits; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_amount(c: str | Column) -> Column:
    """Trimmed text of an optional sign and 1 to 38 digits as ``decimal(38,0)``; else NULL.

    Decimals, exponents, NaN and longer numbers are rejected rather than
    rounded, so sums stay exact.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(AMOUNT_TYPE))


def parse_epoch_seconds(c: str | Column) -> Column:
    """An integer that names epoch seconds within UTC years 1 to 9999; else NULL.

    Millisecond timestamps fall outside that range and are rejected.
    """
    n = parse_integer(c)
    return F.when(n.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), n)


def is_hash(c: str | Column) -> Column:
    """True for ``0x`` followed by 64 hexadecimal digits, either case."""
    return F.coalesce(_col(c).rlike(HASH_PATTERN), F.lit(False))


def is_address(c: str | Column) -> Column:
    """True for ``0x`` followed by 40 hexadecimal digits, either case."""
    return F.coalesce(_col(c).rlike(ADDRESS_PATTERN), F.lit(False))


def empty_as_null(c: str | Column) -> Column:
    """The empty string becomes NULL; every other text is kept exactly."""
    c = _col(c)
    return F.when(c != "", c)
