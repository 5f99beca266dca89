"""Exact per-group medians without collecting a group's values into a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.joins import lookup_join

_BINS_PER_DOUBLING = 256


def positive_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the row count (`size`) and exact `median` for each key. Values must be finite and positive.

    A log-scale histogram locates the bins containing the median. Only the distinct values in those bins,
    each under 0.3% wide, are then sorted.
    """
    binned = df.selectExpr(
        key,
        f"{value_col} AS value",
        f"floor(log2({value_col}) * {_BINS_PER_DOUBLING}) AS bin",
    )
    histogram = binned.groupBy(key, "bin").count()
    median_bins = _filter_median_bins(
        histogram.withColumns(
            {
                "size": F.sum("count").over(Window.partitionBy(key)),
                "below": _preceding_count([key], "bin"),
            }
        )
    )
    candidates = lookup_join(binned, median_bins.drop("count"), [key, "bin"], "inner")
    value_counts = candidates.groupBy(key, "bin", "size", "below", "value").count()
    median_values = _filter_median_bins(
        value_counts.withColumn(
            "below", F.col("below") + _preceding_count([key, "bin"], "value")
        )
    )
    return median_values.groupBy(key, "size").agg(
        F.expr("min(value) / 2 + max(value) / 2").alias("median")
    )


def _preceding_count(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("count")


def _filter_median_bins(counts: DataFrame) -> DataFrame:
    return counts.filter("2 * below <= size AND size <= 2 * (below + count)")
