"""Session helpers.

Library functions never create a session; they take DataFrames.  These helpers
are for command-line use and tests: they build a session with the settings the
jobs are designed for (UTC clock, adaptive execution with skew handling) and
resolve the shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC makes every date and day difference
# independent of the machine's zone; AQE coalesces small shuffles, splits
# skewed join partitions (a mailing-list address can hold a tenth of all
# recipient rows) and turns joins into broadcasts only when the measured
# size of a side is below the threshold.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "correspond",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; the jobs write lineage
    cuts and streaming progress below it.  Raises when it is not configured,
    so a job never falls back to a machine-local folder silently.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return str(root)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when unset.

    Intended for tests and single-machine runs, which pass a fresh scratch
    folder as ``fallback``.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        os.makedirs(fallback, exist_ok=True)
        sc.setCheckpointDir(fallback)
        root = fallback
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return str(root)


def work_root(spark: SparkSession) -> str:
    """Folder for job outputs and lineage cuts: ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh folder is
    created and configured for this session; on a cluster an unset
    checkpoint folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(str(root))
        return str(root)
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    import tempfile
    fallback = tempfile.mkdtemp(prefix="correspond-")
    return ensure_checkpoint_dir(spark, fallback)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared work folder."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
