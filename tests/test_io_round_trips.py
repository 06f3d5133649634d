"""Writers and readers give back what they were given."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from ledgerscope import jobs
from ledgerscope.sources import exports
from tests.conftest import data_dir


def test_export_readers_and_quarantine_cover_every_line(spark):
    for table_set in ("sf0.01", "odd"):
        lines = spark.read.parquet(os.path.join(data_dir(table_set), "export_lines.parquet"))
        keys = (
            exports.read_transaction_lines(lines).select("file", "line_no")
            .unionByName(exports.read_block_lines(lines).select("file", "line_no"))
            .unionByName(exports.read_contract_lines(lines).select("file", "line_no"))
            .unionByName(exports.quarantine_lines(lines).select("file", "line_no"))
        )
        assert keys.count() == lines.count()
        assert keys.distinct().count() == lines.select("file", "line_no").distinct().count()


def test_chart_reports_round_trip(spark):
    root = data_dir("sf0.01")
    loaded = jobs.monthly_series_reports_csv(spark, root)
    counts = loaded.where(F.col("report") == "Number of transactions")
    expected = jobs.activity.monthly_tx_count(jobs.read_transactions(spark, root))
    got = {r.month: r.value for r in counts.collect()}
    assert got == {r.month: float(r.tx_count) for r in expected.collect()}
