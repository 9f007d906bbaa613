"""Where jobs write stores, reports and streaming checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session). Only a local-mode session
without one gets a fresh folder of its own; on a cluster the setting is
required, because a machine-local folder would not be visible to every
executor and would not survive the loss of one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from quadframe.sources import fs


def work_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs write their "
                           "stores and checkpoints there")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quadframe-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job (never reused, never cleared)."""
    d = fs.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    fs.mkdirs(spark, d)
    return d


def table(base: str, name: str) -> str:
    """Path of the Parquet table ``name`` in the folder ``base``."""
    return fs.join(base, f"{name}.parquet")
