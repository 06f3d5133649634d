"""Text parsing and UTC calendar helpers on hand-made odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerscope.functions import (
    is_hash,
    parse_amount,
    parse_epoch_seconds,
    parse_integer,
    utc_day,
    utc_hour_of_day,
    utc_month,
)


def test_integer_and_amount_parsing(spark):
    texts = ["+5", " 12 ", "12\n", "007", "-0", "99999999999999999999", None, "1.5", "2e10", "NaN", "", "x",
             "1" * 38, "1" * 39, "\t7"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_integer("s").alias("i"), parse_amount("s").alias("a")).collect()
    got = {r.s: (r.i, r.a) for r in rows}
    assert got["+5"] == (5, Decimal(5))
    assert got[" 12 "] == (12, Decimal(12))
    assert got["12\n"] == (None, None)
    assert got["007"] == (7, Decimal(7))
    assert got["-0"] == (0, Decimal(0))
    assert got["99999999999999999999"] == (None, Decimal("99999999999999999999"))
    for bad in (None, "1.5", "2e10", "NaN", "", "x", "\t7"):
        assert got[bad] == (None, None)
    assert got["1" * 38] == (None, Decimal("1" * 38))
    assert got["1" * 39] == (None, None)


def test_epoch_range_and_utc_calendar(spark):
    # 2017-12-31T23:59:59Z, 2018-01-01T00:00:00Z, a millisecond stamp, year 1 and year 10000
    texts = ["1514764799", "1514764800", "1514764800000", "-62135596800", "253402300800", "-1"]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", parse_epoch_seconds("s").alias("ts")
    )
    rows = {r.s: r for r in df.select("s", "ts", utc_month("ts").alias("m"), utc_day("ts").alias("d"),
                                      utc_hour_of_day("ts").alias("h")).collect()}
    assert rows["1514764799"].m == dt.date(2017, 12, 1)
    assert rows["1514764799"].h == 23
    assert rows["1514764800"].m == dt.date(2018, 1, 1)
    assert rows["1514764800000"].ts is None
    assert rows["-62135596800"].m == dt.date(1, 1, 1)
    assert rows["253402300800"].ts is None
    assert rows["-1"].d == dt.date(1969, 12, 31) and rows["-1"].h == 23


def test_hash_pattern(spark):
    ok = "0x" + "aB" * 32
    df = spark.createDataFrame([(ok,), (ok + "0",), ("hash",), (None,)], "h string")
    assert [r[0] for r in df.select(is_hash("h")).collect()] == [True, False, False, False]


def test_month_does_not_follow_session_zone(spark):
    df = spark.createDataFrame([("1514764800",)], "s string").select(utc_month(parse_epoch_seconds("s")).alias("m"))
    for zone in ("America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert df.first().m == dt.date(2018, 1, 1)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert F is not None
