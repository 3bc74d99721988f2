"""Where jobs put intermediate and output tables.

On a cluster the shared folder is the one the session names in
``spark.checkpoint.dir``; jobs never fall back to a machine-local folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id of one run: UTC time to the microsecond plus a
    random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now * 1e6) % 1_000_000:06d}"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{purpose}-{new_run_id()}"
