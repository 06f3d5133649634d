"""The reference analyses on a hand-made ledger, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from ledgerscope.plans import activity
from tests import ledger_fixture as fx

DEC, JAN, FEB = dt.date(2017, 12, 1), dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_results_do_not_depend_on_partitioning(spark):
    tx = fx.transactions(spark)
    base = rows(activity.monthly_avg_value(tx))
    assert rows(activity.monthly_avg_value(tx.repartition(7))) == base
