"""Scam campaigns, artificial volume, block fullness and cohorts on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerscope.plans import activity
from ledgerscope.sources.tables import TRANSACTION_COLUMNS

DAY = 86_400
JAN_1 = 1_514_764_800  # 2018-01-01T00:00:00Z
JAN, FEB, MAR = (dt.date(2018, m, 1) for m in (1, 2, 3))


def transactions(spark, rows):
    """Transactions from dicts of the fields that matter; a block number is supplied."""
    full = [tuple({"block_number": "1", **r}.get(c) for c in TRANSACTION_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS))


def transfer(frm, to, value, ts):
    return {"from_address": frm, "to_address": to, "value": str(value), "block_timestamp": str(ts)}


def artificial_volume(rows, window):
    """Monthly (total, self, round trip, remaining), each row compared with every other."""
    sums = {}
    for frm, to, value, ts in rows:
        month = dt.datetime.fromtimestamp(ts, dt.timezone.utc).date().replace(day=1)
        total = sums.setdefault(month, [0, 0, 0])
        total[0] += value
        if frm is not None and frm == to:
            total[1] += value
        elif value > 0 and None not in (frm, to) and any(
            f == to and t == frm and v > 0 and abs(at - ts) <= window for f, t, v, at in rows
        ):
            total[2] += value
    return [(m, Decimal(a), Decimal(b), Decimal(c), Decimal(a - b - c)) for m, (a, b, c) in sums.items()]


def test_cohorts_keep_their_laws(spark):
    jan, feb, mar = JAN_1, JAN_1 + 31 * DAY, JAN_1 + 59 * DAY
    rows = [("0xa", "0xb", jan), ("0xa", "0xa", feb), ("0xa", "0xa", feb), ("0xc", None, feb), ("0xb", "0xc", mar), ("0xd", "0xe", "x")]
    tx = transactions(spark, [transfer(frm, to, 1, ts) for frm, to, ts in rows])
    got = [tuple(r) for r in activity.monthly_cohort_retention(tx).collect()]
    assert got == [(JAN, JAN, 2, 2, 1.0), (JAN, FEB, 1, 2, 0.5), (JAN, MAR, 1, 2, 0.5), (FEB, FEB, 1, 1, 1.0), (FEB, MAR, 1, 1, 1.0)]
