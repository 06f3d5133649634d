"""Streaming results equal the batch analyses, with files that arrive before and after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.operators.validity import valid_for
from ledgerscope.sources.tables import TRANSACTION_COLUMNS
from ledgerscope.streaming import queries as q
from tests.conftest import assert_same_rows, data_dir

HOUR = 3600


class Restarted:
    """A stream that is stopped after the first half of a table and started again once the rest has arrived.

    Each run must read exactly the rows that are new to it.
    """

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.source, self.table = f"{folder}/source", f"{folder}/table"

    def run(self, start, halves, schema, files_per_batch=2):
        for half in halves:
            half.repartition(3).write.mode("append").parquet(self.source)
            stream = q.read_stream(self.spark, self.source, schema, files_per_batch)
            query = start(stream, self.table, f"{self.folder}/checkpoint")
            query.awaitTermination()
            assert sum(p.numInputRows for p in query.recentProgress) == half.count() > 0
        return self.spark.read.parquet(self.source)


@pytest.fixture
def restarted(spark, tmp_path):
    return Restarted(spark, tmp_path)


def table(spark, name):
    return spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))


def halves(df):
    first = F.pmod(F.xxhash64("hash", "block_hash" if "block_hash" in df.columns else "miner"), F.lit(2)) == 0
    return [df.where(first), df.where(~first)]


def hourly(tx, rule):
    """Valid transactions with the epoch second at which their hour starts."""
    return valid_for(tx, rule).withColumn("hour", F.expr(f"block_timestamp - pmod(block_timestamp, {HOUR})"))


def test_monthly_counts(spark, restarted):
    tx = restarted.run(q.start_monthly_transaction_counts, halves(table(spark, "txs")), q.TX_SCHEMA)
    expected = jobs.activity.monthly_tx_count(tx).collect()
    assert_same_rows(q.monthly_transaction_counts_table(spark, restarted.table).collect(), expected, ordered=True)


def test_hourly_gas_price(spark, restarted):
    tx = restarted.run(q.start_hourly_gas_price, halves(table(spark, "txs")), q.TX_SCHEMA)
    prices = {}
    for r in hourly(tx, "gas_price").select("hour", "gas_price").collect():
        prices.setdefault(r.hour, []).append(int(r.gas_price))
    got = q.hourly_gas_price_table(spark, restarted.table)
    got = got.select(F.col("window_start").cast("bigint"), "tx_count", "avg_gas_price").collect()
    assert_same_rows(got, [(h, len(p), sum(p) / len(p)) for h, p in prices.items()])


def test_watermarked_hourly_counts(spark, restarted):
    valid = "try_cast(block_timestamp AS bigint)"
    tx = table(spark, "txs").where(f"{valid} IS NOT NULL")
    middle = tx.agg(F.expr(f"percentile_approx({valid}, 0.5)")).first()[0]
    older = F.expr(f"{valid} <= {middle}")
    tx = restarted.run(q.start_watermarked_hourly_counts, [tx.where(older), tx.where(~older)], q.TX_SCHEMA, None)
    hours = hourly(tx, "monthly_count")
    final = hours.agg(F.max("block_timestamp")).first()[0] - 24 * HOUR
    expected = hours.where(F.col("hour") + HOUR <= final).groupBy("hour").count().collect()
    got = spark.read.parquet(restarted.table).select(F.col("window_start").cast("bigint"), "tx_count").collect()
    assert len(expected) > 1
    assert_same_rows(got, expected)
