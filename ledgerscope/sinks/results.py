"""Saving analysis results as named JSON records in per-run folders.

Each run of a job gets its own folder, ``<root>/<job>/<run_id>``, and each
result inside it is a folder of JSON Lines written by the executors.  The
folder name has no colon (Hadoop globbing breaks on one) and ends in a random
suffix so that two runs in the same second never share a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerscope.session import output_root


def new_run_id(now: datetime | None = None) -> str:
    """A UTC time stamp such as ``20180101T000000Z-1a2b3c4d``."""
    now = now or datetime.now(timezone.utc)
    return f"{now.astimezone(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def new_run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """The folder for one run of ``job`` under ``root`` (default: the session's output root)."""
    return f"{(root or output_root(spark)).rstrip('/')}/{job}/{new_run_id()}"


def save_json(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as JSON Lines with named fields under ``folder/name``; return the path."""
    path = f"{folder}/{name}"
    df.write.mode("errorifexists").json(path)
    return path


def load_json(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a saved result back with the schema of the frame that produced it."""
    return spark.read.schema(like.schema).json(path)


def save_and_load(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Save ``df`` and return the saved rows, re-sorted by ``order_by``.

    Files come back in no particular order, so a ranked or chronological
    result is sorted again on its own keys.  Saved results are small (series
    and rankings) or were written in parallel, so the read-back is cheap.
    """
    path = save_json(df, folder, name)
    saved = load_json(df.sparkSession, path, df)
    return saved.orderBy(*order_by) if order_by else saved
