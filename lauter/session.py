"""Spark session settings."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000
_SHUFFLE_BYTES_PER_TASK = 16 * 2**20


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. They also work in any other session."""
    # Capturing call sites takes several JVM calls per expression.
    debugging_conf = {"spark.python.sql.dataFrameDebugging.enabled": "false"}
    return SparkSession.builder.appName("lauter").config(map=debugging_conf)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Override SQL settings for actions inside the block, then restore the original values."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core instead of one per directory."""
    n_cores = spark.sparkContext.defaultParallelism
    return settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    )


def estimate_task_count(spark: SparkSession, n_bytes: int, bytes_per_task: int) -> int:
    """Estimate the task count from the data size, with a minimum of one task per core."""
    return max(
        math.ceil(n_bytes / bytes_per_task), spark.sparkContext.defaultParallelism
    )


def scale_parallelism(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Scale scan and shuffle parallelism with the approximate row count to bound task size.

    Spark sizes tasks by compressed bytes, but narrow rows need many times that to sort or hash.
    """
    n_tasks = estimate_task_count(spark, n_rows, ROWS_PER_TASK)
    n_partitions = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    partition_conf = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_TASK,
    }
    return settings(spark, partition_conf)
