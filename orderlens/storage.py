"""Where jobs put intermediate and exported data.

Jobs that write (exports, streaming state, lineage cuts) use the shared folder
the cluster names in ``spark.checkpoint.dir``. On a local session without one,
a private folder is created for the session; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    path = os.path.join(shared_dir(spark), purpose, uuid.uuid4().hex)
    return path
