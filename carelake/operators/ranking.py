"""Deduplication, top-k selection and row numbering without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.text import quoted
from carelake.sources.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column, count_as: str | None = None
) -> DataFrame:
    """Return the row with the highest `version` for each key, treating null keys as equal.

    Pass `version` as a struct so that null fields sort lowest. Map-side aggregation means each task shuffles
    only one row per key. If set, `count_as` names an output column holding each key's row count.
    """
    value_struct = F.expr(
        f"struct({', '.join(quoted(name) for name in df.columns if name not in keys)})"
    )
    latest = df.groupBy(*keys).agg(
        F.max_by(value_struct, version).alias("_row"), F.count("*").alias("_count")
    )
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return latest.selectExpr(*columns, *([f"_count AS {count_as}"] if count_as else []))


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_as: str,
) -> DataFrame:
    """Return the top `k` rows per key, ranked from 1. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_as, rank).filter(F.col(rank_as) <= k)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], number_as: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given sort order.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by earlier partitions' sizes.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        ordered.groupBy("_partition").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count
    row_number = F.expr(
        f"_position + array({', '.join(map(str, offsets))})[_partition]"
    )
    return ordered.withColumn(number_as, row_number).drop(*position_cols)
