"""Session settings and working folders.

Jobs take the session they are given.  `configure` switches on the runtime
settings the jobs are written for (adaptive execution with skew-join
splitting, UTC session time); `work_dir` hands out a fresh folder under the
cluster's shared checkpoint folder for outputs that a run keeps for itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings the plans rely on.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (one merchant can hold a
# large share of all lines) and turns joins into broadcasts when a side turns
# out small at run time.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def build_session(app_name: str = "paymart", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {"spark.ui.enabled": "false", "spark.cleaner.referenceTracking.cleanCheckpoints": "true", **RUNTIME_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only in local mode.

    On a cluster the folder must be shared storage named by
    spark.checkpoint.dir; a machine-local folder would be lost with its
    executor, so it is an error for it to be missing there.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running paymart jobs")
    root = tempfile.mkdtemp(prefix="paymart-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's own outputs and checkpoints."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "paymart-work", f"{name}-{uuid.uuid4().hex[:12]}")
