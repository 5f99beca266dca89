"""Headline and daily KPIs for visits and billing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.cleaning.visits import parse_visits, visit_version_key
from carelake.functions.amounts import amount, billed, total_billed_or_zero
from carelake.functions.text import to_sql_literals
from carelake.functions.times import as_utc, utc_date
from carelake.operators.ranking import latest_per_key

OFFICIAL_CHANNELS = ("APP", "WEB", "CALL_CENTER")
OTHER_CHANNEL = "OTRO"


def headline_kpis(visits: DataFrame) -> DataFrame:
    """Return one row with the visit count, total and mean billing, and channels sorted by descending visit count."""
    per_channel = visits.groupBy(F.col("canal_ingreso").alias("canal")).agg(
        F.count("*").alias("conteo"),
        billed().alias("billed"),
        F.count(amount()).alias("amounts"),
    )
    return per_channel.selectExpr(
        "coalesce(sum(conteo), 0) AS total_atenciones",
        "coalesce(sum(billed), 0) AS total_facturado",
        "try_divide(sum(billed), sum(amounts)) AS promedio_facturado",
        """transform(
               sort_array(collect_list(struct(-conteo AS rank, canal)) FILTER (WHERE canal IS NOT NULL)),
               entry -> struct(entry.canal, -entry.rank AS conteo)) AS top_canales""",
    )


def channel_counts(visits: DataFrame) -> DataFrame:
    """Count visits per non-null channel value, without normalization, sorted by descending count."""
    by_channel = visits.filter("canal_ingreso IS NOT NULL").groupBy(
        F.col("canal_ingreso").alias("canal")
    )
    return by_channel.agg(F.count("*").alias("conteo")).orderBy(
        F.desc("conteo"), "canal"
    )


def daily_kpis(
    facts: DataFrame, as_of: date | None = None, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate visits and billing by date, channel and status since `lookback` before `as_of` (default: today)."""
    recent_visits = facts.filter(
        F.col("fecha_proceso") >= (as_of or as_utc().date()) - lookback
    )
    return recent_visits.groupBy("fecha_proceso", "canal_ingreso", "estado").agg(
        F.count("id_atencion").alias("total_atenciones"),
        billed().alias("total_facturado"),
    )


def rolling_trend(facts: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per official channel with 7-day, prior 7-day and month-to-date billing."""
    channel = F.when(
        F.col("canal_ingreso").isin(*OFFICIAL_CHANNELS), F.col("canal_ingreso")
    ).otherwise(OTHER_CHANNEL)
    daily_totals = facts.groupBy(
        channel.alias("canal"), F.col("fecha_proceso").alias("fecha")
    ).agg(F.count("*").alias("visits"), billed().alias("billed"))
    date_spine = (
        facts.selectExpr("sequence(min(fecha_proceso), max(fecha_proceso)) AS days")
        .selectExpr(
            f"explode(array({to_sql_literals([*OFFICIAL_CHANNELS, OTHER_CHANNEL])})) AS canal",
            "days",
        )
        .selectExpr("canal", "explode(days) AS fecha")
    )
    series = date_spine.join(daily_totals, ["canal", "fecha"], "left").selectExpr(
        "canal",
        "fecha",
        "coalesce(visits, 0) AS visits",
        "coalesce(billed, 0) AS billed",
    )
    channel_window = Window.partitionBy("canal").orderBy("fecha")
    month_window = Window.partitionBy("canal", F.trunc("fecha", "month")).orderBy(
        "fecha"
    )
    total = F.sum("billed")
    return series.withColumns(
        {
            "billed_7d": total.over(channel_window.rowsBetween(-6, 0)),
            "billed_prior_7d": F.coalesce(
                total.over(channel_window.rowsBetween(-13, -7)), F.lit(0.0)
            ),
            "billed_month": total.over(month_window),
        }
    )


def late_arrival_profile(facts: DataFrame) -> DataFrame:
    """Summarize processing lag in days per visit date, to help size the lookback window for reprocessing."""
    dated_visits = facts.withColumn("visit_date", utc_date("fecha_atencion"))
    visits_with_lag = dated_visits.withColumn(
        "lag", F.datediff("fecha_proceso", "visit_date")
    )
    return (
        visits_with_lag.filter(
            "fecha_atencion IS NOT NULL AND fecha_proceso IS NOT NULL"
        )
        .withColumn("valor_facturado", F.expr("if(lag > 0, valor_facturado, NULL)"))
        .groupBy("visit_date")
        .agg(
            F.count("*").alias("visits"),
            F.expr("count_if(lag < 0) AS early"),
            F.expr("count_if(lag = 0) AS same_day"),
            F.expr("count_if(lag BETWEEN 1 AND 7) AS within_week"),
            F.expr("count_if(lag > 7) AS later"),
            F.max("lag").alias("max_lag"),
            total_billed_or_zero().alias("late_billed"),
        )
    )


def compute_restatements(raw_visits: DataFrame) -> DataFrame:
    """Compute visits and billing per processing date, both as first published and after later corrections.

    A visit's latest version on a date is published if it supersedes all versions from earlier dates, and final if
    it is the latest overall. Deduplicating first limits the windows to one row per visit and date.
    """
    keys = ["id_atencion", "fecha_proceso"]
    valid_visits = parse_visits(raw_visits).dropna(subset=keys)
    visit_versions = valid_visits.select(
        *keys, "valor_facturado", visit_version_key().alias("version")
    )
    version = F.col("version")
    visit_window = Window.partitionBy("id_atencion")
    state_windows = {
        "published": visit_window.orderBy("fecha_proceso"),
        "final": visit_window,
    }
    flagged = latest_per_key(visit_versions, keys, version).withColumns(
        {
            state: version == F.max(version).over(window)
            for state, window in state_windows.items()
        }
    )
    agg_exprs = [
        F.expr(sql_expr)
        for state in state_windows
        for sql_expr in (
            f"count_if({state}) AS {state}_visits",
            f"coalesce(sum(if({state}, valor_facturado, NULL)), 0) AS {state}_total",
        )
    ]
    return flagged.groupBy("fecha_proceso").agg(*agg_exprs)
