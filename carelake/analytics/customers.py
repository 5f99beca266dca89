"""Customer analytics: recurrence, retention, care episodes, profiles and identity resolution.

Rows are pre-aggregated by day or month before any per-customer window, so window partition size is bounded by
the date range regardless of the customer's visit volume.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.cleaning.customers import get_latest_customers, is_valid_identity_number
from carelake.cleaning.detail import is_known
from carelake.functions.amounts import billed, total_billed_or_zero
from carelake.functions.times import as_utc, utc_date
from carelake.operators.components import connected_components
from carelake.operators.joins import lookup_join
from carelake.operators.timeline import period_starts
from carelake.sources.scratch import materialize

RECURRENCE_DAYS = 30


def recurring_customers(
    facts: DataFrame, as_of: datetime | None = None, days: int = RECURRENCE_DAYS
) -> DataFrame:
    """Return customers with multiple visits from `days` days before `as_of` (default: now) onwards."""
    recent_visits = facts.filter(
        F.col("fecha_atencion") >= as_utc(as_of) - timedelta(days=days)
    )
    return (
        recent_visits.groupBy("id_cliente")
        .agg(F.count("id_atencion").alias("conteo"))
        .filter("conteo > 1")
    )


def rolling_recurrence(facts: DataFrame, days: int = RECURRENCE_DAYS) -> DataFrame:
    """Compute exact daily counts of active (1+ visits) and recurring (2+ visits) customers over a `days`-day lookback.

    Each visit day starts an interval in which the customer is active, and possibly recurring, until the lookback
    expires or the next visit day. A customer's intervals never overlap, so no distinct count is needed.
    """
    visits = facts.dropna(subset=["id_atencion", "id_cliente", "fecha_atencion"])
    visit_days = visits.groupBy(
        "id_cliente", F.unix_date(utc_date("fecha_atencion")).alias("day")
    ).count()
    over_clause = "OVER (PARTITION BY id_cliente ORDER BY day)"
    intervals = visit_days.selectExpr(
        "day",
        f"least(day + {days}, lead(day) {over_clause} - 1) AS active_until",
        f"greatest(if(count > 1, day, lag(day) {over_clause}) + {days}, day - 1) AS recurring_until",
    )
    intervals = materialize(intervals.groupBy(*intervals.columns).count())
    active_days = intervals.selectExpr(
        "explode(sequence(day, active_until)) AS day", "recurring_until", "count"
    )
    daily_totals = active_days.groupBy("day").agg(
        F.sum("count").alias("active"),
        F.expr("sum(if(day <= recurring_until, count, 0)) AS recurring"),
    )
    date_spine = intervals.selectExpr("explode(sequence(min(day), max(day))) AS day")
    return date_spine.join(daily_totals, "day", "left").selectExpr(
        "date_from_unix_date(day) AS fecha",
        "coalesce(active, 0) AS active_customers",
        "coalesce(recurring, 0) AS recurring_customers",
        "recurring / active AS recurrence_rate",
    )


def revisit_rates(
    facts: DataFrame, last_index_day: date, days: int = RECURRENCE_DAYS
) -> DataFrame:
    """Compute, per diagnosis, the share of visit days through `last_index_day` with a revisit within `days` days."""
    next_visit_day = F.lead("day").over(
        Window.partitionBy("id_cliente", "diagnostico").orderBy("day")
    )
    return (
        facts.filter(is_known("diagnostico"))
        .select("id_cliente", "diagnostico", utc_date("fecha_atencion").alias("day"))
        .dropna()
        .distinct()
        .withColumn("gap", F.datediff(next_visit_day, "day"))
        .filter(F.col("day") <= last_index_day)
        .groupBy("diagnostico")
        .agg(
            F.count("*").alias("index_days"),
            F.expr(f"count_if(gap <= {days}) AS revisits"),
            F.expr(f"count_if(gap <= {days}) / count(*) AS revisit_rate"),
            F.expr(f"avg(if(gap <= {days}, gap, NULL)) AS mean_gap_days"),
        )
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and billing for customer cohorts defined by month of first visit."""
    month = F.trunc(utc_date("fecha_atencion"), "month").alias("month")
    visits = facts.dropna(subset=["id_cliente", "fecha_atencion"])
    return (
        visits.groupBy("id_cliente", month)
        .agg(total_billed_or_zero().alias("billed"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("id_cliente")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("billed").alias("billed"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .selectExpr(
            "cohort",
            "int(months_between(month, cohort)) AS months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "billed",
        )
    )


def build_care_episodes(
    facts: DataFrame, duration: timedelta = timedelta(days=RECURRENCE_DAYS)
) -> DataFrame:
    """Group each customer's visits into fixed-length episodes; the first visit after one ends starts the next."""
    visits = facts.dropna(subset=["id_cliente", "fecha_atencion"]).selectExpr(
        "id_cliente AS key", "unix_micros(fecha_atencion) AS tick", "valor_facturado"
    )
    episode_no = F.expr("size(filter(starts, start -> start <= tick))").alias(
        "episode_no"
    )
    return (
        lookup_join(
            visits,
            period_starts(visits.select("key", "tick"), duration),
            ["key"],
            "inner",
        )
        .groupBy(F.col("key").alias("id_cliente"), episode_no)
        .agg(
            F.timestamp_micros(F.min("tick")).alias("episode_start"),
            F.timestamp_micros(F.max("tick")).alias("last_visit"),
            F.count("*").alias("visits"),
            total_billed_or_zero().alias("billed"),
        )
    )


def build_customer_profiles(
    raw_customers: DataFrame, facts: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one row per customer by joining cleaned attributes to pre-aggregated visit history and app activity."""
    per_channel = facts.groupBy("id_cliente", "canal_ingreso").agg(
        F.count("*").alias("visits"),
        billed().alias("billed"),
        F.min("fecha_atencion").alias("first_visit"),
        F.max("fecha_atencion").alias("last_visit"),
    )
    visit_stats = per_channel.groupBy("id_cliente").agg(
        F.sum("visits").alias("visits"),
        F.sum("billed").alias("billed"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.expr(
            "min(if(canal_ingreso IS NULL, NULL, struct(-visits AS rank, canal_ingreso))) AS favourite"
        ),
    )
    event_stats = events.groupBy("id_cliente").agg(
        F.count("*").alias("event_count"),
        F.expr("count_if(tipo_evento = 'ERROR') AS errors"),
        F.expr("count_if(tipo_evento = 'COMPRA') AS purchases"),
        F.max("fecha_evento").alias("last_event"),
    )
    return (
        get_latest_customers(raw_customers)
        .join(visit_stats, "id_cliente", "left")
        .join(event_stats, "id_cliente", "left")
        .selectExpr(
            "id_cliente",
            "ciudad",
            "segmento",
            *(f"coalesce({name}, 0) AS {name}" for name in ("visits", "billed")),
            "first_visit",
            "last_visit",
            "favourite.canal_ingreso AS main_channel",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("event_count", "errors", "purchases")
            ),
            "last_event",
        )
    )


def build_identity_clusters(
    cleaned_customers: DataFrame, facts: DataFrame
) -> DataFrame:
    """Cluster customer IDs linked transitively by shared identity numbers, with each cluster's minimum ID and size.

    Customers sharing a number are linked to the minimum ID among them, which needs one edge per customer
    instead of one per pair.
    """
    customer_docs = cleaned_customers.select("id_cliente", "documento")
    visit_docs = facts.select("id_cliente", "documento_cliente")
    identity_docs = materialize(
        customer_docs.union(visit_docs).filter("id_cliente IS NOT NULL").distinct()
    )
    by_doc = identity_docs.filter(is_valid_identity_number(F.col("documento"))).groupBy(
        "documento"
    )
    shared_docs = by_doc.agg(
        F.min("id_cliente").alias("hub"), F.count("*").alias("holders")
    ).filter("holders > 1")
    edges = lookup_join(identity_docs, shared_docs, ["documento"], "inner").selectExpr(
        "id_cliente AS a", "hub AS b"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "id_cliente")
    )
    clusters = components.groupBy("component").agg(
        F.min("id_cliente").alias("smallest"), F.count("*").alias("size")
    )
    return (
        identity_docs.select("id_cliente")
        .distinct()
        .join(lookup_join(components, clusters, ["component"]), "id_cliente", "left")
        .selectExpr(
            "id_cliente",
            "coalesce(smallest, id_cliente) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )
