"""Broadcast and partitioning helpers based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame

_SMALL_INPUT_BYTES = 256 << 20
_MIN_BYTES_PER_TASK = 16 << 10


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is derived from the input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    A small file may have a single row group and so run as a single task. Large inputs are not shuffled.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _SMALL_INPUT_BYTES
        else df
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
