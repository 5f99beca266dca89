"""Approximate app audience metrics from sketches that can be merged across tasks and days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.analytics.app_activity import filter_attributable_events
from carelake.functions.times import utc_date
from carelake.operators.frequent import frequent_keys

ACTIVITY_PERIODS = (1, 7, 30)

# 2^14 registers: at most 16 KB per day, for a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of active customers per day. Stored sketches can be merged for any date range."""
    events_by_day = filter_attributable_events(events).groupBy(
        utc_date("fecha_evento").alias("fecha")
    )
    return events_by_day.agg(
        F.hll_sketch_agg("id_cliente", _SKETCH_BITS).alias("sketch")
    )


def estimate_active_customers(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated `active` customer count from `start_date` to `end_date`, inclusive."""
    in_range = sketches.filter(F.col("fecha").between(start_date, end_date))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active")
    )


def rolling_active_customers(
    sketches: DataFrame, periods: tuple[int, ...] = ACTIVITY_PERIODS
) -> DataFrame:
    """Estimate active customers over trailing windows of `periods` days, ending on each day that has events."""
    exploded = sketches.selectExpr(
        "sketch",
        f"posexplode(sequence(fecha, fecha + {max(periods) - 1})) AS (age, fecha)",
    )
    estimates = [
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL))) AS active_{days}d"
        )
        for days in periods
    ]
    return (
        exploded.groupBy("fecha")
        .agg(F.min("age").alias("age"), *estimates)
        .filter("age = 0")
        .drop("age")
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.002, error: float = 0.0002
) -> DataFrame:
    """Find customers, such as kiosks and bots, with roughly `min_share` or more of all events with a customer ID."""
    heavy_hitters = frequent_keys(events, "id_cliente", min_share, error)
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "event_estimate", "total": "total_events"}
    )
