"""Session helpers: a configured builder and a per-run working folder.

Jobs that write archives, checkpoints or result tables need a folder every executor can reach. They take it
from ``spark.checkpoint.dir``, the setting a cluster names for shared scratch space. Only a local session with
the setting unset gets a fresh temporary folder, so tests and laptops work without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", app_name: str = "sluice", shuffle_partitions: int = 8, driver_memory: str = "4g"
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, Arrow and no web UI.

    ``driver_memory`` only takes effect when this call starts the JVM (in local mode it is the whole heap).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared scratch folder of the session: ``spark.checkpoint.dir``.

    When it is unset on a local session a new temporary folder is made and registered as the checkpoint
    directory. A cluster session without the setting is refused, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
