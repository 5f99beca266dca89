"""Preview the effect of a cleaning rule on a column before adopting or changing the rule."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import null_if_missing


def preview_rule(
    raw_df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    """Apply the rule once per distinct value and return the `original` value, its `cleaned` form and `row_count`."""
    counts_df = raw_df.groupBy(F.col(column).alias("original")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select(
        "original", rule(null_if_missing("original")).alias("cleaned"), "row_count"
    )
