"""Restartable sinks for streaming results.

Update-mode results are kept as a log of micro-batch segments: each batch
writes the rows it changed to ``<table>/batch_id=<n>``, overwriting that
folder if the batch is replayed after a failure, so a replay is idempotent
and the checkpoint plus the log never lose or double-count a batch.  The
current table is the latest row per key over all segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def segment_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch's rows as its own segment."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_by_key(spark: SparkSession, table: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest row of every key over all segments of an update log."""
    try:
        log = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(table)
    except Exception as err:  # no batch has been written yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    value_cols = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("v")
    )
    return latest.select(*keys, *(F.col(f"v.{c}").alias(c) for c in value_cols))
