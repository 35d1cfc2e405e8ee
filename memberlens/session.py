"""Spark session settings and the shared scratch location for lineage cuts and job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "memberlens",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    AQE is on so that Spark coalesces small shuffle partitions and splits skewed join
    partitions at run time; on a cluster ``shuffle_partitions`` should be sized so that one
    partition holds roughly 128-256 MB of shuffled data at the target scale.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name shared storage visible to every executor; without it
    this fails, as a folder on the driver's own disk can't be read elsewhere. Only a local
    session, where all tasks share one machine, gets a fresh temporary folder.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not current:
        if not re.match(r"local($|\[)", context.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="memberlens-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """The path of a new sub-folder of the shared folder, for one run of one job.

    The folder is created by what is first written there, through Spark's own file system.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
