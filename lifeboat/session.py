"""Session settings and the shared work folder.

Jobs never build their own session: the caller passes one. ``local_session``
is a convenience for tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lifeboat") -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256KB")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local session gets a fresh temporary folder (registered, so later calls
    in the same session share it); any other master is refused, since
    executors cannot share a folder on one machine's disk.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach (master {master})")
        base = tempfile.mkdtemp(prefix="lifeboat-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return os.path.join(base, *parts) if parts else base
