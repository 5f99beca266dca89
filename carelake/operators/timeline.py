"""Skew-resistant sessionization and period operators that avoid loading a hot key's full history into one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.times import to_micros, time_bucket
from carelake.operators.joins import find_hot_keys
from carelake.sources.scratch import materialize


def aggregate_to_intervals(
    events: DataFrame, key: str, time_col: str, gap: timedelta, counters: Sequence[str]
) -> DataFrame:
    """Pre-aggregate events into intervals (key, start, end, *counters), one per time bucket of width `gap`.

    Events in one bucket are at most `gap` apart, so they always belong to the same session. The result has at most
    one row per key and bucket, regardless of the number of events.
    """
    return (
        events.groupBy(key, time_bucket(time_col, gap).alias("slot"))
        .agg(*_interval_aggregates(time_col, time_col, counters))
        .drop("slot")
    )


def merge_intervals(
    intervals: DataFrame, key: str, gap: timedelta, counters: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap` apart, summing their counters."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = F.unix_micros("start") - F.unix_micros(prev_max_end) > to_micros(
        gap
    )
    sessionized = intervals.withColumn("opens", is_new_session).withColumn(
        "number",
        F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        sessionized.groupBy(key, "number")
        .agg(*_interval_aggregates("start", "end", counters))
        .drop("number")
    )


def period_starts(
    events: DataFrame, duration: timedelta, hot_key_threshold: int = 500_000
) -> DataFrame:
    """Return the sorted `starts` of each key's fixed-length periods, given rows (key, tick) in microseconds.

    The first event starts a period, and the first event after its end starts the next. Keys with up to
    `hot_key_threshold` events are handled in a single aggregation. Hot keys are never collected into an array: they
    are processed together iteratively, one period per distributed pass.
    """
    hot_keys = find_hot_keys(events, ["key"], hot_key_threshold)
    regular_events = (
        events if hot_keys is None else events.join(hot_keys, "key", "left_anti")
    )
    starts_sql = f"""aggregate(sort_array(collect_list(tick)), array(min(tick)),
        (starts, next) -> if(next > element_at(starts, -1) + {to_micros(duration)}, array_append(starts, next), starts))"""
    starts = regular_events.groupBy("key").agg(F.expr(starts_sql).alias("starts"))
    if hot_keys is None:
        return starts
    hot_events = materialize(events.join(hot_keys, "key", "left_semi").distinct())
    return starts.unionByName(_find_period_starts_iteratively(hot_events, duration))


def _interval_aggregates(start: str, end: str, counters: Sequence[str]) -> list[Column]:
    return [
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        *(F.sum(name).alias(name) for name in counters),
    ]


def _find_period_starts_iteratively(
    events: DataFrame, duration: timedelta
) -> DataFrame:
    state = materialize(
        events.groupBy("key").agg(
            F.expr("array(min(tick)) AS starts"), F.max("tick").alias("last")
        )
    )
    period_end = f"element_at(starts, -1) + {to_micros(duration)}"
    while not (pending := state.filter(f"last > {period_end}")).isEmpty():
        remaining = events.join(
            pending.selectExpr("key", f"{period_end} AS end"), "key"
        ).filter("tick > end")
        with_next_start = state.join(
            remaining.groupBy("key").agg(F.min("tick").alias("next")), "key", "left"
        )
        starts = F.expr("array_compact(array_append(starts, next))")
        state = materialize(with_next_start.withColumn("starts", starts).drop("next"))
    return state.drop("last")
