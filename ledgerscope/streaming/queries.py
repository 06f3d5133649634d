"""Structured Streaming versions of the ledger analyses.

Each ``start_*`` function builds a streaming query over a source stream and
starts it with the given checkpoint folder; with ``trigger_once`` it
processes what is available now (``Trigger.AvailableNow``) and stops.
Starting it again with the same checkpoint and table continues where it
stopped, without losing or repeating rows.  The ``*_table`` functions read
the current result.

Late rows are kept by the update-mode aggregations (no watermark drops
them); only the watermarked hourly counts finalise windows and drop rows
that arrive more than a day late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.functions.text import is_hash
from ledgerscope.functions.time import utc_instant, utc_month
from ledgerscope.operators.ranking import exact_mean, parts_as_double, sum_in_parts
from ledgerscope.operators.validity import valid_for
from ledgerscope.sources.tables import BLOCK_COLUMNS, TRANSACTION_COLUMNS
from ledgerscope.streaming.sinks import latest_by_key, segment_writer

TX_SCHEMA = ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS)
BLOCK_SCHEMA = ", ".join(f"{c} string" for c in BLOCK_COLUMNS)


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema; new files in ``path`` are new rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(root: str, name: str) -> str:
    """A source path for table ``name`` under ``root``, whether it is one file or a folder of files."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def _start(df: DataFrame, checkpoint: str, mode: str, trigger_once: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    if "foreach_batch" in sink:
        return writer.foreachBatch(sink["foreach_batch"]).start()
    return writer.format("parquet").option("path", sink["path"]).start()


# ---------------------------------------------------------------- monthly transaction counts

MONTHLY_COUNT_SCHEMA = "month date, tx_count bigint"


def start_monthly_transaction_counts(
    tx_stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Running counts per UTC month; every batch logs the months it changed."""
    counts = (
        valid_for(tx_stream, "monthly_count")
        .groupBy(utc_month("block_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
    )
    return _start(counts, checkpoint, "update", trigger_once, foreach_batch=segment_writer(table))


def monthly_transaction_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_by_key(spark, table, ["month"], MONTHLY_COUNT_SCHEMA).orderBy("month")


# ---------------------------------------------------------------- hourly gas price windows

HOURLY_GAS_SCHEMA = "window_start timestamp, tx_count bigint, gas_price_high decimal(38,0), gas_price_low decimal(38,0)"


def start_hourly_gas_price(tx_stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Hourly windows of valid rows with count and exact gas price sum, kept open for late rows."""
    rows = valid_for(tx_stream, "gas_price").withColumn("block_time", utc_instant("block_timestamp"))
    windows = rows.groupBy(F.window("block_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("tx_count"), *sum_in_parts("gas_price", "gas_price")
    )
    sums = [F.col(f"gas_price_{part}").cast("decimal(38,0)").alias(f"gas_price_{part}") for part in ("high", "low")]
    out = windows.select(F.col("w.start").alias("window_start"), "tx_count", *sums)
    return _start(out, checkpoint, "update", trigger_once, foreach_batch=segment_writer(table))


def hourly_gas_price_table(spark: SparkSession, table: str) -> DataFrame:
    latest = latest_by_key(spark, table, ["window_start"], HOURLY_GAS_SCHEMA)
    return latest.select(
        "window_start", "tx_count", exact_mean(parts_as_double("gas_price"), "tx_count").alias("avg_gas_price")
    ).orderBy("window_start")


# ---------------------------------------------------------------- watermarked hourly counts


def start_watermarked_hourly_counts(
    tx_stream: DataFrame, path: str, checkpoint: str, trigger_once: bool = True, delay: str = "1 day"
) -> StreamingQuery:
    """Hourly counts emitted once per window after the watermark passes it (append mode).

    Rows whose block time is more than ``delay`` behind the latest block time
    seen are dropped; each window is written exactly once, when final.
    """
    rows = valid_for(tx_stream, "monthly_count").withColumn("block_time", utc_instant("block_timestamp"))
    counts = (
        rows.withWatermark("block_time", delay)
        .groupBy(F.window("block_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("tx_count"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tx_count")
    )
    return _start(counts, checkpoint, "append", trigger_once, path=path)


# ---------------------------------------------------------------- scam payment alerts


# ---------------------------------------------------------------- transaction ingest (upsert by hash)


# ---------------------------------------------------------------- distinct blocks per miner

MINER_COUNT_SCHEMA = "miner string, blocks bigint"


def start_miner_block_counts(blocks_stream: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running distinct-block counts per miner; seen hashes are remembered in the state store."""
    counts = (
        blocks_stream.where(is_hash("hash"))
        .dropDuplicates(["hash"])
        .groupBy("miner")
        .agg(F.count(F.lit(1)).alias("blocks"))
    )
    return _start(counts, checkpoint, "update", trigger_once, foreach_batch=segment_writer(table))


def miner_block_counts_table(spark: SparkSession, table: str) -> DataFrame:
    return latest_by_key(spark, table, ["miner"], MINER_COUNT_SCHEMA).orderBy("miner")


__all__ = [
    "BLOCK_SCHEMA",
    "TX_SCHEMA",
    "hourly_gas_price_table",
    "miner_block_counts_table",
    "monthly_transaction_counts_table",
    "read_stream",
    "start_hourly_gas_price",
    "start_miner_block_counts",
    "start_monthly_transaction_counts",
    "start_watermarked_hourly_counts",
    "table_glob",
]
