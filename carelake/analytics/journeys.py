"""Customer journey reports that combine visits with app events."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.analytics.app_activity import filter_attributable_events
from carelake.functions.times import to_micros, utc_date
from carelake.operators.as_of import trailing_activity
from carelake.operators.joins import salted_join

SAME_DAY_JOIN_START_DATE = date(2025, 1, 1)
_DAY = timedelta(days=1)


def join_same_day_events(
    facts: DataFrame, events: DataFrame, since: date = SAME_DAY_JOIN_START_DATE
) -> DataFrame:
    """Join visits processed on or after `since` to app events for the same customer and UTC day."""
    visits = prepare_visits_for_join(facts, since)
    # Visits can arrive late, so bound the event scan by the earliest visit day rather than the processing date.
    lower_bound = visits.selectExpr(
        "timestamp_seconds(86400L * unix_date(min(day)))"
    ).scalar()
    return join_on_customer_day(
        visits,
        prepare_events_for_join(events.filter(F.col("fecha_evento") >= lower_bound)),
    )


def prepare_visits_for_join(
    facts: DataFrame, since: date = SAME_DAY_JOIN_START_DATE
) -> DataFrame:
    """Filter visits for the same-day join and derive the `day` join key."""
    recent = facts.filter(F.col("fecha_proceso") >= since).filter(
        "id_cliente IS NOT NULL AND fecha_atencion IS NOT NULL"
    )
    return recent.select(
        "id_cliente",
        utc_date("fecha_atencion").alias("day"),
        "id_atencion",
        "fecha_atencion",
    )


def prepare_events_for_join(events: DataFrame) -> DataFrame:
    """Filter events for the same-day join and derive the `day` join key."""
    day = utc_date("fecha_evento").alias("day")
    return filter_attributable_events(events).select(
        "id_cliente", day, "tipo_evento", "fecha_evento"
    )


def join_on_customer_day(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Join prepared visits and events on customer and day, salting skewed keys."""
    joined = salted_join(visits, events, ["id_cliente", "day"])
    return joined.select(
        "id_atencion", "id_cliente", "fecha_atencion", "tipo_evento", "fecha_evento"
    )


def last_event_before_visit(
    facts: DataFrame, events: DataFrame, lookback: timedelta = _DAY
) -> DataFrame:
    """Return each visit with the customer's event count and latest event in the `lookback` window ending at it."""
    visits = facts.selectExpr(
        "id_atencion", "id_cliente AS key", "fecha_atencion AS at"
    )
    payload = "struct(id_evento, tipo_evento) AS payload"
    keyed_events = events.selectExpr("id_cliente AS key", "fecha_evento AS at", payload)
    return trailing_activity(visits, keyed_events, lookback).selectExpr(
        "id_atencion",
        "key AS id_cliente",
        "at AS fecha_atencion",
        "events AS events_before",
        "latest.payload.id_evento",
        "latest.payload.tipo_evento",
        "latest.at AS fecha_evento",
    )


def errors_to_call_center(events: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute monthly 24-hour call center follow-up rates for active customer-days with and without app errors.

    To detect a call within 24 hours after a day's first event, only that day's last call and the next day's
    first call need checking. A single aggregation by customer and day therefore replaces a range join.
    """
    app_events = filter_attributable_events(events).select(
        "id_cliente",
        utc_date("fecha_evento").alias("day"),
        F.unix_micros("fecha_evento").alias("event"),
        F.expr("tipo_evento <=> 'ERROR' AS is_error"),
    )
    calls = (
        facts.filter("canal_ingreso = 'CALL_CENTER'")
        .select(
            "id_cliente",
            utc_date("fecha_atencion").alias("day"),
            F.unix_micros("fecha_atencion").alias("call"),
        )
        .selectExpr(
            "id_cliente",
            "stack(2, day, call, NULL, day - 1, NULL, call) AS (day, call, next_day_call)",
        )
    )
    return (
        app_events.unionByName(calls, allowMissingColumns=True)
        .groupBy("id_cliente", "day")
        .agg(
            F.bool_or("is_error").alias("had_error"),
            F.expr(
                f"max(call) >= min(event) OR min(next_day_call) <= min(event) + {to_micros(_DAY)}"
            ).alias("followed"),
        )
        .filter("had_error IS NOT NULL")
        .groupBy(F.trunc("day", "month").alias("month_start"), "had_error")
        .agg(
            F.count("*").alias("app_days"),
            F.count_if("followed").alias("followed_days"),
        )
        .withColumn("follow_rate", F.expr("followed_days / app_days"))
    )
