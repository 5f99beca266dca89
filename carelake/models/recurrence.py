"""Predict the probability that a customer has a repeat visit within the next 30 days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.times import as_utc
from carelake.models.logistic import fit_weights, probability

HORIZON = timedelta(days=30)
_FEATURES = ("log_visits", "log_recent_visits", "log_days_silent", "log_recent_events")


def train(
    facts: DataFrame, events: DataFrame, cut_off: datetime, model_dir: str
) -> None:
    """Train with repeat visits in the `HORIZON` before `cut_off` as labels. No data at or after `cut_off` is used."""
    fit_weights(
        _build_customer_features(facts, events, as_utc(cut_off) - HORIZON),
        _FEATURES,
        "came_back",
        model_dir,
    )


def score(
    facts: DataFrame, events: DataFrame, cut_off: datetime, model_dir: str
) -> DataFrame:
    """Return the repeat-visit `probability` and observed `came_back` label for each customer seen before `cut_off`."""
    probability_col = probability(facts.sparkSession, model_dir).alias("probability")
    return _build_customer_features(facts, events, as_utc(cut_off)).select(
        "id_cliente", "prior_visits", "came_back", probability_col
    )


def _build_customer_features(
    facts: DataFrame, events: DataFrame, cut_off: datetime
) -> DataFrame:
    visit_time = F.col("fecha_atencion")
    event_time = F.col("fecha_evento")
    is_prior = visit_time < cut_off
    visit_stats = (
        facts.filter(F.col("id_cliente").isNotNull() & (visit_time < cut_off + HORIZON))
        .groupBy("id_cliente")
        .agg(
            F.count_if(is_prior).alias("prior_visits"),
            F.count_if(is_prior & (visit_time >= cut_off - HORIZON)).alias(
                "recent_visits"
            ),
            F.max(F.when(is_prior, F.unix_seconds(visit_time))).alias("last_seen"),
            F.bool_or(~is_prior).alias("came_back"),
        )
        .filter("prior_visits > 0")
    )
    event_counts = (
        events.filter((event_time >= cut_off - HORIZON) & (event_time < cut_off))
        .groupBy("id_cliente")
        .count()
    )
    return visit_stats.join(event_counts, "id_cliente", "left").selectExpr(
        "*",
        "log(prior_visits) AS log_visits",
        "log1p(recent_visits) AS log_recent_visits",
        f"log1p(({cut_off.timestamp()}D - last_seen) / 86400) AS log_days_silent",
        "log1p(coalesce(count, 0)) AS log_recent_events",
    )
