"""Session helpers: local sessions for tests and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "weekcast",
                  warehouse: str | None = None, max_partition_bytes: str = "128m") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    ``max_partition_bytes`` sets the scan split size: keep the default for
    large files, lower it when a small table should still be read by several
    tasks (splits follow Parquet row groups).
    """
    builder = SparkSession.builder
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder Spark checkpoints into.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    it is read from the session and never replaced, and a cluster session
    without it is an error.  Only a local session without a configured folder
    gets a fresh temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; a machine-local folder would not "
                               "survive the loss of an executor")
        configured = tempfile.mkdtemp(prefix="weekcast-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
