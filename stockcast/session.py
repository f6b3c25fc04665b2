"""Spark session settings and the shared working folder.

``build_session`` gives a session tuned for these jobs: adaptive execution
(runtime join strategy, partition coalescing, skew-join splitting), UTC session
time and no web UI.  ``work_dir`` hands out fresh folders under the cluster's
shared checkpoint folder, which is where the jobs write intermediate tables and
streaming checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stockcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the shared checkpoint
    folder.

    With a local master the driver is the only machine, so a fresh temporary
    folder serves when no checkpoint folder is named.  On a cluster the
    session must name one, because a machine-local folder is not visible to
    the executors.
    """
    root = checkpoint_root(spark)
    if not root:
        if spark.sparkContext.master.startswith("local"):
            return f"{tempfile.mkdtemp(prefix=f'{name}-')}/new"
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
