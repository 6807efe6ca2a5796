"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from seglab.sources.tables import MissingInputError


def build_session(app_name: str = "seglab", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    joins are split at run time; the UI is off because jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    On a cluster the folder must be set (``spark.checkpoint.dir``) to a shared
    file system. In local mode an unset folder is created once per session,
    which is what tests and single-machine runs need.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seglab-checkpoints-"))
        return sc.getCheckpointDir()
    raise MissingInputError("setting spark.checkpoint.dir (a shared folder) is required on a cluster")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "seglab", *parts)


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of the executors that
    wrote them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
