"""Session settings: building a session, object-store options and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.ledgerscope.outputRoot"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit these analyses at any scale: adaptive execution coalesces
# small shuffles, splits skewed partitions and turns joins into broadcasts when
# the runtime size of a side is known to be small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerscope",
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def object_store_conf(
    endpoint: str | None = None, access_key: str | None = None, secret_key: str | None = None, secure: bool = True
) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store with path-style access.

    Without a key pair the cluster's own credentials apply.  Pass the result
    as ``conf`` to :func:`build_session`; paths then take the form
    ``s3a://bucket/key``.
    """
    conf = {
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true" if secure else "false",
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
    }
    return {name: value for name, value in conf.items() if value is not None}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh private folder; on a cluster
    the setting is required, because a machine-local folder would not be seen
    by other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerscope-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The files outlive lost executors, end the lineage, and give the planner
    the table's true size, so it broadcasts the table only when that is small.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Where jobs save results: ``spark.ledgerscope.outputRoot``, else ``<checkpoint dir>/results``."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_root(spark)}/results"
