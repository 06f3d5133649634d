"""Forecasts, anomalies, scores and clusters on made-up series and addresses whose answer is known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerscope.plans import models, trends
from tests.test_campaigns_volume_and_cohorts import DAY, JAN_1, transactions, transfer


def monthly(spark, counts, **more):
    """Transactions spread over the months from January 2018 on, ``counts`` of them in each."""
    starts = [int(dt.datetime(2018 + m // 12, m % 12 + 1, 2, tzinfo=dt.timezone.utc).timestamp()) for m in range(len(counts))]
    made = [{"block_timestamp": str(t), **{k: str(v[m]) for k, v in more.items()}} for m, t in enumerate(starts) for _ in range(counts[m])]
    return transactions(spark, made)


def test_forecast_goes_on_with_the_growth(spark):
    found = trends.monthly_volume_forecast(monthly(spark, [2**m for m in range(3, 11)])).orderBy("month").collect()
    assert [(r.month, r.months_ahead) for r in found] == [(dt.date(2018, 9 + i, 1), i + 1) for i in range(4)] + [(dt.date(2019, 1 + i, 1), i + 5) for i in range(2)]
    assert [r.forecast_count for r in found] == pytest.approx([2**m for m in range(11, 17)])


def test_only_the_odd_month_is_an_anomaly(spark):
    price = [100, 102, 98, 101, 99, 5000, 100, 103]
    found = trends.gas_price_anomaly_months(monthly(spark, [1] * 8, gas_price=price)).collect()
    assert [r.month for r in found if r.is_anomaly] == [dt.date(2018, 6, 1)]


def ledger(spark):
    """Scams get many payments from strangers within a day; shops get a few from the same customer over months."""
    rows = []
    for i in range(60):
        rows += [transfer(f"0xvictim{i}-{k}", f"0xscam{i}", 10**18, JAN_1 + k) for k in range(12)]
        rows += [transfer(f"0xcustomer{i}", f"0xshop{i}", 10**15, JAN_1 + k * 30 * DAY) for k in range(3)]
    return transactions(spark, [{**r, "gas_price": "5"} for r in rows])


def test_unlisted_scams_score_above_shops(spark):
    listed = [(str(i), [f"0xscam{i}"]) for i in range(60)]
    reports = spark.createDataFrame(listed, "report_key string, addresses array<string>")
    scored = models.scam_address_classifier(ledger(spark), reports).where("held_out").collect()
    scams = [r.score for r in scored if r.is_listed]
    shops = [r.score for r in scored if not r.is_listed]
    assert len(scams) > 3 and len(shops) > 3 and min(scams) > 0.5 > max(shops)


def test_clusters_part_scams_from_shops(spark):
    no_blocks = spark.createDataFrame([], "hash string, miner string")
    found = models.address_behaviour_clusters(ledger(spark), no_blocks, k=4)
    kinds = found.select(F.regexp_extract("address", "^0x([a-z]+)", 1).alias("kind"), "cluster").distinct().collect()
    clusters = {kind: {r.cluster for r in kinds if r.kind == kind} for kind in ("scam", "shop")}
    assert not clusters["scam"] & clusters["shop"]
