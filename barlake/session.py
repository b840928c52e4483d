"""Where jobs keep their tables: the cluster's shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Read from the session. Only when it is unset (a local session, as in
    tests) is a private folder created and registered as the checkpoint
    folder, so ``DataFrame.checkpoint`` works as well. On a cluster executors
    could not share such a folder, so there it is an error.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors of {master} share")
        folder = tempfile.mkdtemp(prefix="barlake-")
        spark.conf.set(CHECKPOINT_CONF, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, label: str = "work") -> str:
    """A fresh, unique folder path under the shared folder (created on first write)."""
    return f"{shared_folder(spark)}/barlake/{label}-{uuid.uuid4().hex[:12]}"
