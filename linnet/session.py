"""Session helpers: a local session for tests and tools, and run folders on shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs are designed for.  Adaptive execution re-plans joins and
#: coalesces small shuffle partitions at run time; the skew-join rule splits partitions
#: holding hot keys (hub pages, the busiest station).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "linnet", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage and to hold job outputs.

    It is read from the session (``spark.checkpoint.dir``).  Only a local-mode session
    without one gets a fresh temporary folder; a cluster must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...) "
                "so iterative jobs can checkpoint and write their outputs"
            )
        configured = tempfile.mkdtemp(prefix="linnet-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of a job.

    Nothing is created here: Spark writers create the folder on first write, on
    whatever file system the checkpoint folder lives on.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linnet-runs/{name}-{uuid.uuid4().hex[:12]}"
