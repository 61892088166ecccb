"""Session settings the jobs rely on.

Jobs that cut lineage (checkpoints) or write intermediate tables use the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage. Only a local session without one gets
a fresh folder of its own, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Each record of the archive readers is a whole archive, so Arrow batches are kept to a few records.
ARCHIVES_PER_ARROW_BATCH = 64


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running waymark jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waymark-checkpoints-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's written tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "waymark") -> SparkSession:
    """A single-machine session with adaptive execution and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARCHIVES_PER_ARROW_BATCH))
        .getOrCreate()
    )
