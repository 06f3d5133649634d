"""Turning raw export and registry files into the tables that the jobs read.

Importing once costs one pass over the text; afterwards every analysis reads
only the columns it needs.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.time import utc_month
from ledgerscope.operators.validity import FIELD_PARSERS, typed
from ledgerscope.plans.scams import registry_entries, registry_reports
from ledgerscope.sources.exports import (
    KIND_COLUMNS,
    LOADED,
    export_fields,
    line_outcome,
    lines_of_kind,
    read_export_files,
    read_export_rows,
)
from ledgerscope.sources.registry import read_registry_document, read_registry_rows
from ledgerscope.sources.tables import table_path

TABLES = {"transactions": "txs", "blocks": "blocks", "contracts": "contracts"}
# The time that tells a row's month.
MONTH_FIELD = {"transactions": "block_timestamp", "blocks": "timestamp"}


def import_export(spark: SparkSession, kind: str, path: str, input_root: str) -> dict[str, int]:
    """Write the CSV files of one export (transactions, blocks or contracts) as its table under ``input_root``.

    Returns how many lines were left out, by reason: ``blank``,
    ``field_count`` or ``header``.  They are counted in a second pass over the
    files.  An existing table is never replaced.
    """
    read_export_files(spark, path, kind).write.parquet(table_path(input_root, TABLES[kind]))
    left_out = read_export_rows(spark, path, kind).where(f"outcome != '{LOADED}'").groupBy("outcome").count()
    return {r["outcome"]: r["count"] for r in left_out.collect()}


def import_registry_document(spark: SparkSession, path: str, input_root: str) -> None:
    """Write a nested registry document as the scam report table under ``input_root``."""
    entries = registry_entries(read_registry_document(spark, path))
    entries.write.parquet(table_path(input_root, "scam_reports"))


def import_registry_csv(spark: SparkSession, path: str, input_root: str) -> int:
    """Write a flat registry as the scam report table under ``input_root``; returns how many rows were rejected."""
    rows = read_registry_rows(spark, path).persist()
    try:
        reports = registry_reports(rows.where("id IS NOT NULL"))
        reports.write.parquet(table_path(input_root, "scam_reports"))
        return rows.where("id IS NULL").count()
    finally:
        rows.unpersist()


def _typed_rows(split: DataFrame, kind: str) -> DataFrame:
    """Split lines of one export as rows of its table: typed fields, where they came from, and their UTC month."""
    columns = KIND_COLUMNS[kind]
    rows = typed(export_fields(split, kind, "file", "line_no", "delivery"), [c for c in columns if c in FIELD_PARSERS])
    return rows.withColumn("month", utc_month(MONTH_FIELD[kind]) if kind in MONTH_FIELD else F.lit(None).cast("date"))


SPLIT_LINES = "file string, line_no bigint, fields array<string>, delivery bigint"
SET_ASIDE = "dataset string, outcome string, file string, line_no bigint, line string, delivery bigint"


def load_deliveries(lines: DataFrame, root: str) -> None:
    """Load raw export lines (file, line_no, line) into typed tables under ``root``.

    Each export has its table, split by UTC month; lines that cannot be loaded
    are set aside with their outcome.  A file that is delivered again replaces
    what it brought before: every row names its delivery, and the list of
    deliveries, written last, tells which one of a file counts.  A load that
    stops half-way is not listed, so it changes nothing.
    """
    lines = lines.withColumn("delivery", F.lit(time.time_ns()))
    for kind in KIND_COLUMNS:
        rows = lines_of_kind(lines, kind).withColumn("outcome", line_outcome(kind))
        loaded = _typed_rows(rows.where(f"outcome = '{LOADED}'"), kind)
        loaded.write.mode("append").partitionBy("month").parquet(f"{root}/{kind}")
        left = rows.where(f"outcome != '{LOADED}'").select(F.lit(kind).alias("dataset"), "outcome", "file", "line_no", "line", "delivery")
        left.write.mode("append").parquet(f"{root}/set_aside")
    lines.select("file", "delivery").distinct().write.mode("append").parquet(f"{root}/deliveries")


def read_delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A loaded table (``transactions``, ``blocks`` or ``contracts``) or the lines ``set_aside``, latest deliveries only."""
    schema = SET_ASIDE if name == "set_aside" else _typed_rows(spark.createDataFrame([], SPLIT_LINES), name).schema
    latest = spark.read.parquet(f"{root}/deliveries").groupBy("file").agg(F.max("delivery").alias("delivery"))
    rows = spark.read.schema(schema).parquet(f"{root}/{name}")
    return rows.join(latest, ["file", "delivery"], "left_semi").drop("delivery")


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per dataset, outcome and month: every line of the latest deliveries is counted once."""
    loaded = [
        read_delivered(spark, root, kind).select(F.lit(kind).alias("dataset"), F.lit(LOADED).alias("outcome"), "month")
        for kind in KIND_COLUMNS
    ]
    aside = read_delivered(spark, root, "set_aside").select("dataset", "outcome", F.lit(None).cast("date").alias("month"))
    return reduce(DataFrame.unionByName, loaded, aside).groupBy("dataset", "outcome", "month").agg(F.count(F.lit(1)).alias("lines"))
