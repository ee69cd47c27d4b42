"""Spark session settings and shared scratch folders.

Jobs that cut lineage or stage files write under the cluster's shared
``spark.checkpoint.dir``; it is read from the session and only set here
when it is missing (local runs and tests).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (runtime join
# strategy, partition coalescing, skew splitting), UTC session time and
# ANSI semantics with explicit try_* parsing.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The benefit stages spend CPU per row (two rate cascades, remarks), so
    # small shuffles are not coalesced below 64 KB per partition and keep
    # several tasks busy; large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "beneflux") -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="beneflux-ckpt-"))
        current = sc.getCheckpointDir()
    return _local_path(current)


def _local_path(uri: str) -> str:
    """Strip a 'file:' scheme so Python code in tasks can open the path."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    return uri


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """URI of a new folder under the session's checkpoint folder, which executors and driver share.

    Only a local session may lack ``spark.checkpoint.dir``; on a cluster a
    machine's own temp folder would not be seen by the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured is None and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="beneflux-ckpt-"))
    return f"{sc.getCheckpointDir()}/{purpose}-{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's files."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
