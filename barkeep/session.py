"""Session settings and the shared scratch location.

Bar times are wall-clock values without a zone, and several Spark datetime
functions apply the session zone even to TIMESTAMP_NTZ input, so every job
pins the session zone to UTC. Intermediate and output tables go under the
folder the cluster names in ``spark.checkpoint.dir``; a local default is set
only when the session has none (tests, single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# A task that sorts what it reads holds all of it, and a bar takes some ten times as much memory as in a file. So tasks
# read less than Spark's usual 128 MB, and rows that go to one or two folders are written without sorting them by folder.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.maxConcurrentOutputFileWriters": "2"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session; sizes that the session sets itself are kept."""
    for name, value in SMALL_TASKS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a single machine that names none gets a temporary one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="barkeep-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint location."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/barkeep/{name}-{uuid.uuid4().hex[:12]}"
