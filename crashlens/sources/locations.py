"""Where jobs keep the tables, results and streaming checkpoints they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (or the
folder set with ``SparkContext.setCheckpointDir``), so an executor lost mid-job never
takes written results with it. Only a local-mode session without that setting falls back
to a fresh temporary folder of its own; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<work root>/<job>/<time>-<random>``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
