"""Session helpers: the shared work folder and a session for command-line jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables, saved models and streaming checkpoints live under it,
    so they survive the loss of any executor. Falls back to a checkpoint folder
    set on the context; raises when neither is set.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every node can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return os.path.join(shared_dir(spark), "weatherlab", f"{name}-{uuid.uuid4().hex[:12]}")


def job_session(app_name: str) -> SparkSession:
    """Session for a command-line job; cluster settings come from spark-submit.

    Adaptive execution re-plans joins and partition counts from measured
    stage sizes, and splits skewed join partitions.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
