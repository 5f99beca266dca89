"""Spark session setup and concurrent submission of independent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let small but CPU-heavy stages, such as writing one file per date, use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Unlike INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Delete shuffle files after each step of an iterative job instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the Arrow batch size for long texts, since the JVM and Python each hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_session(app_name: str = "carelake") -> SparkSession:
    """Get or create the session for CLI runs. Master, memory and directory settings come from the deployment."""
    return apply_defaults(SparkSession.builder.appName(app_name).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning defaults to configs that are not already set. These do not affect query results."""
    defaults = dict(_DEFAULTS)
    if is_local(spark):
        # In local mode, scheduling one task per partition directory costs more than the listing itself.
        cores = spark.sparkContext.defaultParallelism
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            cores
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so a retry never races with an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
