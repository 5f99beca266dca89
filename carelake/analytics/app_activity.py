"""App activity analytics: sessionization, the purchase funnel and purchases without a login."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.times import to_micros, utc_date
from carelake.operators.joins import lookup_join
from carelake.operators.timeline import aggregate_to_intervals, merge_intervals
from carelake.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
SESSION_COUNTERS = ("event_count", "errors", "purchases")


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null customer ID and timestamp."""
    return events.filter("id_cliente IS NOT NULL AND fecha_evento IS NOT NULL")


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Deduplicate and sessionize each customer's events, starting a new session after inactivity longer than `gap`."""
    return merge_sessions(
        build_partial_sessions(filter_attributable_events(events).distinct(), gap), gap
    )


def build_partial_sessions(
    distinct_events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate events into mergeable partial sessions, at most one per customer and time bucket."""
    event_counters = distinct_events.selectExpr(
        "id_cliente",
        "fecha_evento",
        "1 AS event_count",
        "int(tipo_evento <=> 'ERROR') AS errors",
        "int(tipo_evento <=> 'COMPRA') AS purchases",
    )
    partial_sessions = aggregate_to_intervals(
        event_counters, "id_cliente", "fecha_evento", gap, SESSION_COUNTERS
    )
    return partial_sessions.withColumnsRenamed(
        {"start": "session_start", "end": "session_end"}
    )


def merge_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `gap` apart."""
    intervals = partial_sessions.withColumnsRenamed(
        {"session_start": "start", "session_end": "end"}
    )
    sessions = merge_intervals(intervals, "id_cliente", gap, SESSION_COUNTERS)
    return sessions.withColumnsRenamed({"start": "session_start", "end": "session_end"})


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count customers per day at each funnel step (login, click, purchase), each strictly after the previous one."""
    keys = ["id_cliente", "fecha"]
    dated_events = filter_attributable_events(events).withColumn(
        "fecha", utc_date("fecha_evento")
    )
    login_days = materialize(
        dated_events.filter("tipo_evento IN ('LOGIN', 'COMPRA')")
        .groupBy(*keys)
        .agg(
            _aggregate_event_time("min", "LOGIN").alias("first_login"),
            _aggregate_event_time("max", "COMPRA").alias("last_purchase"),
        )
        .filter("first_login IS NOT NULL")
    )
    clicks = (
        dated_events.filter("tipo_evento = 'CLICK'")
        .join(login_days, keys)
        .filter("fecha_evento > first_login")
    )
    click_days = clicks.groupBy(*keys).agg(
        F.expr("bool_or(fecha_evento < last_purchase) AS bought")
    )
    step_counts = click_days.groupBy("fecha").agg(
        F.count("*").alias("clicked"), F.count_if("bought").alias("purchased")
    )
    return (
        login_days.groupBy("fecha")
        .agg(F.count("*").alias("logged_in"))
        .join(step_counts, "fecha", "left")
        .fillna(0)
        .withColumn("conversion", F.expr("purchased / logged_in"))
    )


def purchases_without_login(events: DataFrame) -> DataFrame:
    """Return purchases with no login in the preceding 24 hours, along with the customer's most recent prior login.

    A purchase with an earlier login on the same day is always excluded. Otherwise only the latest login from a
    previous day matters, so the window runs over one row per customer and day.
    """
    keys = ["id_cliente", "day"]
    day_micros = to_micros(timedelta(days=1))
    dated_events = filter_attributable_events(events).withColumn(
        "day", utc_date("fecha_evento")
    )
    prior_days_window = (
        Window.partitionBy("id_cliente")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_days = (
        dated_events.filter("tipo_evento IN ('LOGIN', 'COMPRA')")
        .groupBy(*keys)
        .agg(
            _aggregate_event_time("min", "LOGIN").alias("first_login"),
            _aggregate_event_time("max", "LOGIN").alias("last_login"),
            _aggregate_event_time("min", "COMPRA").alias("first_purchase"),
        )
        .withColumn("last_login", F.max("last_login").over(prior_days_window))
        .filter(
            "first_purchase IS NOT NULL AND (first_login IS NULL OR first_purchase < first_login)"
        )
    )
    return (
        lookup_join(
            dated_events.filter("tipo_evento = 'COMPRA'"), candidate_days, keys, "inner"
        )
        .filter("first_login IS NULL OR fecha_evento < first_login")
        .filter(
            f"last_login IS NULL OR unix_micros(fecha_evento) - unix_micros(last_login) > {day_micros}"
        )
        .select("id_evento", "id_cliente", "fecha_evento", "last_login")
        .distinct()
    )


def _aggregate_event_time(agg_func: str, event_type: str) -> Column:
    return F.expr(f"{agg_func}(if(tipo_evento = '{event_type}', fecha_evento, NULL))")
