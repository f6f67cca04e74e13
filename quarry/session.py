"""Session settings the jobs rely on: load time and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from quarry.functions.dates import normalize_as_of

AS_OF_CONF = "quarry.as_of"
# The load time used when the session names none, so that reruns are reproducible.
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def load_time(spark: SparkSession) -> str:
    """The run's load time: ``quarry.as_of`` from the session, else the fixed default."""
    return normalize_as_of(spark.conf.get(AS_OF_CONF, DEFAULT_AS_OF) or DEFAULT_AS_OF)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    It is the checkpoint directory named by ``spark.checkpoint.dir`` (or set on
    the context). Only a local session without one gets a fresh folder of its
    own; a cluster session without one is refused, because a machine-local
    folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif _is_local(spark):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = sc.getCheckpointDir()
    return current


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    root = shared_dir(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
