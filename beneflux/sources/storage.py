"""Tables kept between steps, and finished writes, in any store that Spark can reach.

Paths are resolved by the session's Hadoop settings, as Spark resolves them:
one without a scheme lies in the default store, and ``s3a://`` works too.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from beneflux.session import shared_folder


def new_label() -> str:
    """A sortable, unique folder label for one write."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in the order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write has committed, in the order of their names."""
    return [path.removesuffix("/_SUCCESS") for path in matching_paths(spark, f"{pattern.rstrip('/')}/_SUCCESS")]


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder that all machines share, and read it from there.

    Later steps then neither compute it again nor depend on the executors that
    made it.
    """
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
