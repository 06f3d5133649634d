"""Chart-ready CSV reports of monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.time import month_label


def write_report_csv(series: DataFrame, path: str, label: str, value_col: str) -> str:
    """Write a monthly series as ``Date,<label>`` CSV with ``MM/yyyy`` dates, in month order.

    A report has one row per month, so it is written as one file that a
    charting tool can open directly.
    """
    rows = series.orderBy("month").select(
        month_label("month").alias("Date"), F.col(value_col).alias(label)
    )
    rows.coalesce(1).write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A report back as (label, month, value): the header names the value column."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    label = raw.columns[1]
    return raw.select(
        F.lit(label).alias("report"),
        F.to_date(F.col("Date"), "MM/yyyy").alias("month"),
        F.col(f"`{label}`").cast("double").alias("value"),
    )
