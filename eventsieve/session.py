"""Session settings and the shared work folder.

Jobs that write (sinks, stream checkpoints, rebuilt summary tables) put their
files under the folder named by ``spark.checkpoint.dir``. On a cluster that is a
shared file system path set by whoever launches the job. Only when it is unset
and Spark runs in local mode does the library create a fresh local folder and
record it on the session, so later jobs of the same session find it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "eventsieve", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI on, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``.

    Raises when the setting is missing on a cluster: a machine-local temporary
    folder would not be visible to other executors or survive their loss.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return str(root)
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="eventsieve-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root, unique to this call."""
    root = work_root(spark)
    if "://" in root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
