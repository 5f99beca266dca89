"""Helpers for finding affected date or bucket partitions and pruning reads to them."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A date or bucket number, optionally as a string. None represents the null partition.
PartitionValue = date | int | str | None


def distinct_partitions(df: DataFrame, column: str) -> set[str | None]:
    """Collect the distinct values of a date or bucket column, whose cardinality is low regardless of row count.

    Values are returned as strings because a faulty clock can produce years outside Python's date range.
    """
    return {
        row[0]
        for row in df.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    }


def is_in_partitions(column: str, partitions: Iterable[PartitionValue]) -> Column:
    """Build a predicate that tests whether a date or bucket column is in `partitions`. It never evaluates to null.

    The values are inlined as literals to enable partition and row group pruning.
    """
    values = set(partitions)
    literals = [
        text if text.isdigit() else f"DATE'{text}'"
        for text in sorted(map(str, values - {None}))
    ]
    in_clause = f"{column} IN ({', '.join(literals)})" if literals else "false"
    return F.expr(
        f"{column} IS NULL OR {in_clause}"
        if None in values
        else f"{column} IS NOT NULL AND {in_clause}"
    )
