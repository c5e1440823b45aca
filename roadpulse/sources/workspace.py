"""Working folders for streaming checkpoints, sinks and intermediate tables.

Jobs that keep state or write intermediate tables do so under the folder the
session names in ``spark.checkpoint.dir``, which on a cluster must be shared
storage every executor and the driver can reach. Only a local-mode session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``. When it is unset and Spark runs in local
    mode, a new temporary folder is created and recorded in the session (as
    tests do); on a cluster an unset value is an error, because a folder local
    to the driver is invisible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a shared folder before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="roadpulse-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
