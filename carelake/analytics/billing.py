"""Revenue breakdowns and billing anomaly detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.cleaning.customers import UNKNOWN_CITY, get_latest_customers
from carelake.functions.amounts import (
    amount,
    billed,
    has_finite_amount,
    has_positive_amount,
)
from carelake.functions.times import to_micros
from carelake.operators.joins import lookup_join
from carelake.operators.medians import positive_medians
from carelake.operators.ranking import top_k_per_key
from carelake.sources.scratch import materialize

UNKNOWN_SEGMENT = "DESCONOCIDO"


def revenue_by_city_segment(facts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Aggregate visits, customers and billing by customer city and segment, with subtotals and a grand total.

    Facts are pre-aggregated to one row per customer before the join to avoid key skew and distinct counts.
    """
    per_customer = facts.groupBy("id_cliente").agg(
        F.count("*").alias("visits"),
        billed().alias("billed"),
        F.count(amount()).alias("amounts"),
    )
    enriched = per_customer.join(
        get_latest_customers(raw_customers), "id_cliente", "left"
    )
    return (
        enriched.fillna({"ciudad": UNKNOWN_CITY, "segmento": UNKNOWN_SEGMENT})
        .cube("ciudad", "segmento")
        .agg(
            F.expr(
                "elt(int(grouping_id()) + 1, 'city_segment', 'city', 'segment', 'total') AS grain"
            ),
            F.sum("visits").alias("visits"),
            F.count("id_cliente").alias("customers"),
            F.sum("billed").alias("billed"),
            F.expr("try_divide(sum(billed), sum(amounts)) AS mean_billed"),
        )
        .select(
            "grain",
            "ciudad",
            "segmento",
            "visits",
            "customers",
            "billed",
            "mean_billed",
        )
    )


def top_procedures(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top `k` procedures by billed amount, with their share of the monthly total."""
    valid_visits = facts.dropna(
        subset=["fecha_proceso", "codigo_cups", "valor_facturado"]
    )
    per_code = materialize(
        valid_visits.groupBy(
            F.trunc("fecha_proceso", "month").alias("month_start"), "codigo_cups"
        ).agg(F.count("*").alias("visits"), billed().alias("billed"))
    )
    top_codes = top_k_per_key(
        per_code,
        ["month_start"],
        [F.round("billed", 2).desc(), "codigo_cups"],
        k,
        "place",
    )
    monthly_totals = per_code.groupBy("month_start").agg(F.sum("billed").alias("total"))
    return top_codes.join(monthly_totals, "month_start").selectExpr(
        "month_start",
        "place",
        "codigo_cups",
        "visits",
        "billed",
        "try_divide(billed, total) AS share",
    )


def find_billing_outliers(
    facts: DataFrame, factor: float = 4.0, min_visits: int = 5
) -> DataFrame:
    """Find visits billed above `median * factor` or below `median / factor`, using each procedure's exact median."""
    billed_visits = facts.filter(
        has_positive_amount() & F.col("codigo_cups").isNotNull()
    )
    medians = positive_medians(billed_visits, "codigo_cups", "valor_facturado").filter(
        F.col("size") >= min_visits
    )
    value = F.col("valor_facturado")
    median = F.col("median")
    direction = F.when(value > median * factor, "high").when(
        value < median / factor, "low"
    )
    return (
        lookup_join(billed_visits, medians, ["codigo_cups"], "inner")
        .select(
            "id_atencion",
            "codigo_cups",
            value,
            median.alias("median_amount"),
            (value / median).alias("ratio"),
            direction.alias("direction"),
        )
        .filter("direction IS NOT NULL")
    )


def detect_double_billing(
    facts: DataFrame, max_gap: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Find likely duplicate charges: the same customer, procedure and amount under another visit ID within `max_gap`.

    Each visit is compared only with the immediately preceding match. Rows are bucketed by time to spread
    high-volume accounts across tasks. Rows near the end of a bucket are replicated into the next one, where
    they are used only as input to `lag`.
    """
    match_keys = ["id_cliente", "codigo_cups", "valor_facturado"]
    bills = (
        facts.filter(has_positive_amount())
        .select("id_atencion", *match_keys, "fecha_atencion")
        .dropna()
        .distinct()
    )
    gap_micros = to_micros(max_gap)
    bucket_width = 12 * gap_micros + 1
    bucketed = bills.selectExpr("*", "unix_micros(fecha_atencion) AS tick").selectExpr(
        "*",
        f"posexplode(sequence(tick div {bucket_width}, (tick + {gap_micros}) div {bucket_width})) AS (copy, slice)",
    )
    window = Window.partitionBy(*match_keys, "slice").orderBy("tick", "id_atencion")
    return (
        bucketed.withColumns(
            {
                "previous_id": F.lag("id_atencion").over(window),
                "gap": F.col("tick") - F.lag("tick").over(window),
            }
        )
        .filter(f"copy = 0 AND previous_id <> id_atencion AND gap <= {gap_micros}")
        .selectExpr(*bills.columns, "previous_id", "gap div 1000000 AS gap_seconds")
    )


def approx_billing_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of billed amounts, per procedure and overall.

    Each task builds mergeable quantile sketches of bounded size. Every estimate is an actual amount from its
    group, with a rank error of at most `rank_error` times the group size.
    """
    agg_exprs = [
        F.count("*").alias("amounts"),
        F.percentile_approx(
            "valor_facturado", [0.5, 0.9, 0.99], int(1 / rank_error)
        ).alias("estimates"),
    ]
    valid_visits = facts.filter(has_finite_amount())
    per_procedure = (
        valid_visits.groupBy("codigo_cups")
        .agg(*agg_exprs)
        .withColumn("scope", F.lit("procedure"))
    )
    overall = valid_visits.agg(*agg_exprs).withColumn("scope", F.lit("all"))
    return per_procedure.unionByName(overall, allowMissingColumns=True).selectExpr(
        "scope",
        "codigo_cups",
        "amounts",
        "estimates[0] AS p50",
        "estimates[1] AS p90",
        "estimates[2] AS p99",
    )
