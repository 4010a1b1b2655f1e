"""Where jobs keep stored tables, checkpoints and stream state.

Stored outputs go below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. A local session
without one gets a fresh temporary folder; a cluster session without one is an
error, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="pricelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's stored tables below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "pricelake", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)
