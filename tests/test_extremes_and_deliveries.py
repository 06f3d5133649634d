"""Amounts of 38 digits, repeated deliveries, forks and shared payers, on made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerscope import imports
from ledgerscope.plans import approx, flows
from tests.test_campaigns_volume_and_cohorts import FEB, JAN, JAN_1, transactions, transfer

DAY = 86_400
LARGE = "9" * 38
LEDGER_BLOCK = "number string, hash string, parent_hash string, miner string"


def name(i: int) -> str:
    return f"0x{i:064x}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def prices(*values, **more):
    return [{"gas_price": v, "gas": "2", "block_timestamp": str(JAN_1), **more} for v in values]


def test_quantiles_are_prices_that_occur(spark):
    odd = 2**53 + 1  # no double has this value
    tx = transactions(spark, prices(str(odd), "1", str(odd)))
    assert rows(approx.monthly_gas_price_quantiles_approx(tx)) == [(JAN, *[Decimal(odd)] * 3)]


def test_suspects_share_payers_with_reported_scams(spark):
    reports = spark.createDataFrame([("a", [" 0xBAD ", None, ""])], "report_key string, addresses array<string>")
    paid = [("0x1", "0xbad"), ("0x1", "0xs"), ("0x1", "0xS "), ("0x1", "0x1"), ("0x2", "0xs"), ("0x3", "0xt"), ("0x3", None)]
    tx = transactions(spark, [transfer(frm, to, 0, JAN_1) for frm, to in paid])
    assert rows(flows.scam_suspects_by_shared_payers(tx, reports)) == [("0xs", 2, 1, 0.25)]


def test_a_file_delivered_again_replaces_its_rows(spark, tmp_path):
    def delivered(file, *lines):
        return spark.createDataFrame([(file, i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string")

    def line(value, days):
        return ",".join(["0x1", "0", "0xb", "7", "0", "0xa", "0xc", value, "21000", "5", "0x", str(JAN_1 + days * DAY), "", "", "0"])

    root = str(tmp_path)
    january = delivered("transactions/1.csv", "hash," + "," * 13, line("5", 0), line("5", 0), "cut,off", "\r")
    imports.load_deliveries(january.unionByName(delivered("transactions/2.csv", line("x", 31))), root)
    imports.load_deliveries(delivered("contracts/1.csv", "0xc,0x,,True,False,12"), root)
    first = sorted(map(tuple, imports.delivery_report(spark, root).collect()), key=repr)
    assert first == sorted([
        ("transactions", "loaded", JAN, 2), ("transactions", "loaded", FEB, 1), ("transactions", "header", None, 1),
        ("transactions", "field_count", None, 1), ("transactions", "blank", None, 1), ("contracts", "loaded", None, 1),
    ], key=repr)
    imports.load_deliveries(january, root)  # the same again changes nothing
    assert sorted(map(tuple, imports.delivery_report(spark, root).collect()), key=repr) == first
    imports.load_deliveries(delivered("transactions/1.csv", line("9", 40)), root)
    table = imports.read_delivered(spark, root, "transactions")
    assert sorted(rows(table.select("file", "value", "month")), key=repr) == [
        ("transactions/1.csv", Decimal(9), dt.date(2018, 2, 1)), ("transactions/2.csv", None, dt.date(2018, 2, 1)),
    ]
    assert imports.read_delivered(spark, root, "set_aside").count() == 0
