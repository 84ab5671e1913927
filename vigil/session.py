"""Where jobs keep the tables they write.

Jobs that store tables (the event table, score tables, streaming checkpoints)
write under the shared folder the cluster names in ``spark.checkpoint.dir``, so
that every executor sees the same files and lost work can be recomputed from
them.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session on one machine gets a temporary folder if none is configured; on a cluster
    that is an error.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[[^]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="vigil-"))
        base = context.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return base.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/vigil/{job}/{uuid.uuid4().hex}"
