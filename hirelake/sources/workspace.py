"""Work folders for jobs that write files.

Jobs write below the shared folder named by the session's
``spark.checkpoint.dir``, so every executor sees the same files. Each run takes
a fresh sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; where none is set, a new one if all runs on this machine."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="hirelake-")
        spark.sparkContext.setCheckpointDir(current)
        current = spark.sparkContext.getCheckpointDir() or current
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path below the shared root for one run."""
    return f"{shared_root(spark)}/hirelake/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe name that no earlier run has used."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
