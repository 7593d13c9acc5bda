"""Spark session settings and the shared work folder.

Jobs that write intermediate or result tables put them under the folder
that the cluster names in ``spark.checkpoint.dir`` (shared storage that
every executor can reach).  A local session without that setting gets a
fresh temporary folder; a cluster session without it is an error, because
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package: adaptive execution (partition
# coalescing, skew splitting for joins and partitioned writes), UTC session
# time, and per-write dynamic partition overwrite.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "loglens") -> SparkSession:
    """Create (or reuse) a session with this package's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    Uses ``spark.checkpoint.dir`` when the session names it.  Only a local
    session may fall back to a fresh temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loglens jobs")
        configured = tempfile.mkdtemp(prefix="loglens-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for job output under the shared folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/loglens-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a plan would otherwise recompute the same input (scan, copy
    resolution, parsing) in several branches.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
