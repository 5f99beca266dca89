"""Forecast daily revenue per channel using a linear trend with multiplicative weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.analytics.kpis import OFFICIAL_CHANNELS
from carelake.functions.amounts import billed, has_finite_amount
from carelake.functions.text import to_sql_literals
from carelake.sources.scratch import materialize


def forecast_revenue(
    facts: DataFrame, start_date: date, end_date: date, half_life_days: int = 60
) -> DataFrame:
    """Return daily `forecast` and `actual` revenue per official channel from `start_date` to `end_date`, inclusive.

    The model is fitted only on dates before `start_date`. Day-of-week seasonality is shared across channels. Each
    channel's trend is a weighted least-squares fit to its seasonally adjusted totals, with weights halving every
    `half_life_days` into the past.
    """

    def weighted_mean_sql(term: str) -> str:
        channel_window = "OVER (PARTITION BY canal_ingreso)"
        return f"try_divide(sum(weight * {term}) {channel_window}, sum(weight * rhythm) {channel_window})"

    return (
        _build_daily_series(facts, start_date, end_date)
        .selectExpr("*", f"datediff(fecha, DATE'{start_date}') AS day")
        .selectExpr("*", "if(day < 0, finite, NULL) AS known")
        .selectExpr("*", f"if(day < 0, pow(2, day / {half_life_days}), 0) AS weight")
        .selectExpr(
            "*",
            "greatest(avg(known) OVER (PARTITION BY dayofweek(fecha)), 0) AS rhythm",
        )
        .selectExpr(
            "*",
            f"day - {weighted_mean_sql('rhythm * day')} AS centred",
            f"{weighted_mean_sql('known')} AS level",
        )
        .selectExpr(
            "*",
            f"try_divide({weighted_mean_sql('centred * known')}, {weighted_mean_sql('rhythm * centred * centred')}) AS slope",
        )
        .filter("day >= 0")
        .selectExpr(
            "*",
            "greatest(rhythm * (level + coalesce(slope, 0) * centred), 0) AS forecast",
        )
        .select("canal_ingreso", "fecha", "actual", "forecast")
    )


def _build_daily_series(
    facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a zero-filled daily series per channel through `end_date`.

    `actual` is the billed total, and `finite` is the sum of finite amounts only.
    """
    daily_totals = materialize(
        facts.filter(
            F.col("canal_ingreso").isin(*OFFICIAL_CHANNELS)
            & (F.col("fecha_proceso") <= end_date)
        )
        .groupBy("canal_ingreso", F.col("fecha_proceso").alias("fecha"))
        .agg(
            billed().alias("actual"),
            F.sum(F.when(has_finite_amount(), F.col("valor_facturado"))).alias(
                "finite"
            ),
        )
    )
    return (
        daily_totals.selectExpr(
            f"sequence(least(min(fecha), DATE'{start_date}'), DATE'{end_date}') AS days"
        )
        .selectExpr(
            f"explode(array({to_sql_literals(OFFICIAL_CHANNELS)})) AS canal_ingreso",
            "days",
        )
        .selectExpr("canal_ingreso", "explode(days) AS fecha")
        .join(daily_totals, ["canal_ingreso", "fecha"], "left")
        .fillna(0)
    )
