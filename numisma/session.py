"""Where jobs keep what they write: the shared folder named by spark.checkpoint.dir.

Every job that writes tables (edits, loads, quarantines, landed documents) puts
them in a fresh folder under that shared root, so a rerun never overwrites the
tables it reads.  On a cluster the setting must name shared storage; only a
local session without it gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="numisma-work-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return configured or sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of a writing job."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
