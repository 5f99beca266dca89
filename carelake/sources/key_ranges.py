"""Key range predicates for data skipping when looking up a small table's keys in a large table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_key_range_predicate(df: DataFrame, key: str, max_ranges: int = 32) -> Column:
    """Build a predicate that matches every integer or null `key` in `df` and excludes the widest gaps between keys.

    The bounds are literals, so Parquet statistics can skip row groups and pages outside the ranges. When keys increase
    over time, the scan scales with the size of the incoming batch rather than the full history.
    """

    def compute_partition_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lows = np.zeros(0, np.int64)
        highs = np.zeros(0, np.int64)
        has_null = False
        for batch in batches:
            keys = batch[key].drop_null().to_numpy()
            has_null = has_null or batch[key].null_count > 0
            lows, highs = _merge_ranges(
                np.append(lows, keys), np.append(highs, keys), max_ranges
            )
        ranges = pa.record_batch({"low": lows, "high": highs})
        yield from (
            [ranges, pa.record_batch([[None], [None]], ranges.schema)]
            if has_null
            else [ranges]
        )

    task_ranges = (
        df.select(key)
        .mapInArrow(compute_partition_ranges, "low bigint, high bigint")
        .toArrow()
    )
    ranges = zip(
        *_merge_ranges(
            *(column.drop_null().to_numpy() for column in task_ranges.columns),
            max_ranges,
        )
    )
    null_clause = f"{key} IS NULL" if task_ranges["low"].null_count else "false"
    return F.expr(
        " OR ".join(
            [
                null_clause,
                *(f"({key} >= {low}L AND {key} <= {high}L)" for low, high in ranges),
            ]
        )
    )


def _merge_ranges(
    lows: np.ndarray, highs: np.ndarray, max_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the input ranges into at most `max_ranges` ranges that cover them all."""
    order = np.argsort(lows)
    lows = lows[order]
    highs = np.maximum.accumulate(highs[order])
    gaps = np.flatnonzero(lows[1:] > highs[:-1])
    widest_gaps = np.sort(
        gaps[
            np.argsort((lows[gaps + 1] - highs[gaps]).view(np.uint64))[::-1][
                : max_ranges - 1
            ]
        ]
    )
    return np.append(lows[:1], lows[widest_gaps + 1]), np.append(
        highs[widest_gaps], highs[-1:]
    )
