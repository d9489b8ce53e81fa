"""Session settings the jobs rely on, and the shared folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC for timestamps, ANSI casts and arithmetic so a
# bad value raises instead of turning into NULL, and adaptive execution.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splits a busy file's partition even where that costs another exchange after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # The JVM never compiles a method above 8,000 bytes; Spark then splits a long step up instead of having it interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A landing folder has a folder for each file: list many of them in a task, not one.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Parsing a MB takes seconds: small tasks share it evenly, and large files of a landing folder don't end up in one task.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``.

    Only a local session without that setting gets a folder of its own,
    created here; on a cluster the setting is required, because a folder on
    one machine's disk would not survive the loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        # Set once: each call adds a folder of its own below the one it is given.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path in the shared folder, for one run's intermediate table."""
    return f"{shared_dir(spark)}/stationlake/{purpose}-{uuid.uuid4().hex}"
