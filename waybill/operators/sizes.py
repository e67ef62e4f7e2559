"""Estimate table sizes without running a job, and read Spark's size thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file sizes for stored tables, else a high estimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within :func:`broadcast_limit`."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the target shuffle partition size for adaptive query execution, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
