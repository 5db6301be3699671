"""SparkSession setup and default configuration for the jobs."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_ROWS_SETTING = "spark.shelfsync.taskRows"
DEFAULT_TASK_ROWS = 250_000

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The nightly run and each micro-batch exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The launcher sets the master, resources and shared folder."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("shelfsync").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to process ``row_count`` rows in memory.

    Adaptive query execution sizes tasks by compressed bytes, which is a poor proxy for memory
    usage, and never creates more tasks than there are shuffle partitions.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
