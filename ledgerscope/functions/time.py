"""UTC calendar arithmetic on epoch seconds, independent of the session time zone.

Spark formats timestamps in the session zone, so a month taken from
``timestamp_seconds`` would move with it.  These helpers work on whole days
since the epoch instead, which are the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z as epoch seconds.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(seconds: str | Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    days = F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_month(seconds: str | Column) -> Column:
    """The first day of the UTC calendar month of epoch seconds."""
    return F.trunc(utc_day(seconds), "MM")


def utc_hour_of_day(seconds: str | Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return (F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def utc_instant(seconds: str | Column) -> Column:
    """Epoch seconds as a timestamp (an instant; only its display depends on the zone)."""
    return F.timestamp_seconds(_col(seconds))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from one month start to another."""
    later, earlier = _col(later), _col(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def month_label(month: str | Column) -> Column:
    """A month start as the report label ``MM/yyyy``."""
    return F.date_format(_col(month), "MM/yyyy")
