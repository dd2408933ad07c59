"""Spark session helpers and the shared working folder.

Jobs that must survive lost executors or restarts (stream checkpoints,
stored tables, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is missing (a laptop or
a test) do we create a private folder and register it.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "promptlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared, fault-tolerant folder for this session's durable state."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not d:
        # Unset (a laptop or a test): a private folder, registered with the
        # SparkContext so later calls and checkpoint() find the same one.
        # spark.checkpoint.dir itself is a core setting, fixed at startup.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="promptlens-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder (registered with Spark if needed).

    The data is written once, reliably, and later plans read it instead of
    recomputing its lineage; a lost executor does not lose it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "promptlens", job, uuid.uuid4().hex)
