"""Session settings and the shared work folder.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so lineage can be cut and executors lost mid-job do
not lose work.  Only a local session with no such setting gets a fresh folder
of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is designed around.  AQE turns joins against small
# per-series tables into broadcast joins after measuring them, and splits
# skewed shuffle partitions; the session time zone only affects display.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "macrolens") -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write into.

    Uses the session's checkpoint folder.  A local-mode session without one gets
    a new folder under the system temp directory (and it is registered as the
    checkpoint folder); on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
        )
    root = tempfile.mkdtemp(prefix="macrolens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the work root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(work_root(spark), "macrolens", job, run_id)


def materialize(df):
    """Checkpoint ``df`` to the shared folder and return the stored copy.

    Used where one intermediate feeds several branches of a plan: each branch
    would otherwise recompute it (branches prune columns differently, so their
    exchanges cannot be shared), and the stored copy also cuts the lineage, so
    a lost executor is recovered from the checkpoint rather than the raw log.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
