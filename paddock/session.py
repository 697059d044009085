"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts at runtime, splits skewed join partitions, and turns a
# shuffle join into a broadcast only when the measured side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "paddock") -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their checkpoints, staging folders and intermediate tables
    below it.  When the setting is absent and the session runs in local mode
    (tests, laptops), a fresh folder is made and registered; on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="paddock-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below :func:`checkpoint_root` for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
