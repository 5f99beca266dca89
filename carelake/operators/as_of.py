"""An as-of join that returns the latest event and the event count for each probe's key within a lookback window.

Events and probes are unioned into one timeline and aggregated with running totals, which avoids a range join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.times import to_micros, time_bucket
from carelake.operators.joins import find_hot_keys, lookup_join

_KEY_AND_TIME_NOT_NULL = "key IS NOT NULL AND at IS NOT NULL"
_FINE_BUCKET_WIDTH = timedelta(minutes=10)


def trailing_activity(
    probes: DataFrame,
    events: DataFrame,
    lookback: timedelta,
    max_bucket_rows: int = 500_000,
) -> DataFrame:
    """Aggregate events (key, at, payload) over the `lookback` window ending at each probe (key, at, ...), inclusive.

    Adds `events`, the event count, and `latest`, the maximum (at, payload) or null. Data is partitioned by key and
    by time buckets of width `lookback`. Hot keys with more than `max_bucket_rows` rows in one bucket use much finer
    buckets, at the cost of extra shuffles.
    """
    events = events.filter(_KEY_AND_TIME_NOT_NULL).selectExpr(
        "key", "at", "struct(at, payload) AS latest"
    )
    timestamps = events.select("key", "at").union(
        probes.filter(_KEY_AND_TIME_NOT_NULL).select("key", "at")
    )
    hot_keys = find_hot_keys(
        timestamps.withColumn("slot", time_bucket("at", lookback)),
        ["key", "slot"],
        max_bucket_rows,
    )
    if hot_keys is None:
        return _aggregate_by_time_bucket(probes, events, lookback)
    regular_inputs, hot_inputs = (
        [df.join(hot_keys, "key", how) for df in (probes, events)]
        for how in ("left_anti", "left_semi")
    )
    return _aggregate_by_time_bucket(*regular_inputs, lookback).unionByName(
        _aggregate_by_fine_bucket(*hot_inputs, lookback)
    )


def _aggregate_by_time_bucket(
    probes: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Aggregate in one shuffle. Each event emits +1 in its own bucket and -1 in the next, at its expiry time."""
    bucket = time_bucket("at", lookback).alias("slot")
    epoch_micros = F.unix_micros("at").alias("tick")
    deltas = events.select("key", bucket, epoch_micros, "latest").selectExpr(
        "key",
        f"stack(2, slot, tick, 1, slot + 1, tick + {to_micros(lookback)}, -1) AS (slot, tick, step)",
        "latest",
    )
    valid_probes = probes.filter(_KEY_AND_TIME_NOT_NULL).select(
        "*", bucket, epoch_micros, F.lit(0).alias("step")
    )
    ordered_window = Window.partitionBy("key", "slot").orderBy("tick", F.desc("step"))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_current, latest_previous = (
        F.expr(f"max(if(step = {delta}, latest, NULL))") for delta in (1, -1)
    )
    aggregates = {
        "events": F.expr("count_if(step = -1)").over(bucket_window)
        + F.sum("step").over(running_window),
        "latest": F.coalesce(
            latest_current.over(running_window), latest_previous.over(bucket_window)
        ),
    }
    results = (
        valid_probes.unionByName(deltas, allowMissingColumns=True)
        .withColumns(aggregates)
        .filter("step = 0")
    )
    return _select_output_columns(
        results.unionByName(
            probes.filter(f"NOT ({_KEY_AND_TIME_NOT_NULL})"), allowMissingColumns=True
        ),
        probes,
    )


def _aggregate_by_fine_bucket(
    probes: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count events as the difference between the cumulative counts at the two bounds of the lookback window.

    Each cumulative count is a per-timestamp running total within a fine bucket, plus an offset from earlier buckets.
    """
    start_offset_micros = to_micros(lookback) + 1
    bounds = probes.filter(_KEY_AND_TIME_NOT_NULL).selectExpr(
        "key",
        f"explode(array(0, {start_offset_micros})) AS back",
        "unix_micros(at) AS probed",
    )
    bounds = bounds.distinct().withColumn("tick", F.expr("probed - back"))
    timeline = events.selectExpr(
        "key", "unix_micros(at) AS tick", "1 AS events", "latest"
    )
    timeline = timeline.unionByName(
        bounds.selectExpr("key", "tick", "0 AS events"), allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "slice", F.expr(f"tick div {to_micros(_FINE_BUCKET_WIDTH)}")
    )

    def compute_running_totals(
        partition_cols: list[str], order_col: str, frame_end: int
    ) -> DataFrame:
        aggregates = {"events": F.sum("events"), "latest": F.max("latest")}
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        aggregated = timeline.groupBy(*partition_cols, order_col).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return aggregated.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    bucket_offsets = compute_running_totals(["key"], "slice", -1).withColumnsRenamed(
        {"events": "events_before", "latest": "latest_before"}
    )
    totals_at_bounds = bounds.join(
        compute_running_totals(["key", "slice"], "tick", 0), ["key", "tick"]
    )
    results = (
        lookup_join(totals_at_bounds, bucket_offsets, ["key", "slice"])
        .groupBy("key", F.timestamp_micros("probed").alias("at"))
        .agg(
            F.expr(
                "sum(if(back = 0, 1, -1) * (events + coalesce(events_before, 0))) AS events"
            ),
            F.expr("max(coalesce(latest, latest_before)) AS latest"),
        )
    )
    return _select_output_columns(lookup_join(probes, results, ["key", "at"]), probes)


def _select_output_columns(results: DataFrame, probes: DataFrame) -> DataFrame:
    output_exprs = (
        "coalesce(events, 0) AS events",
        "if(events > 0, latest, NULL) AS latest",
    )
    return results.selectExpr(*probes.columns, *output_exprs)
