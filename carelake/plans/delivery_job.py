"""Incremental load of a new delivery into the existing warehouse, preserving history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import to_sql_literals
from carelake.operators.upsert import upsert
from carelake.plans.cleaning_job import CLEANED_EVENTS, CLEANED_VISITS, run_cleaning
from carelake.session import run_concurrently
from carelake.sources.partitions import distinct_partitions, is_in_partitions
from carelake.sources.tables import create_empty_df, read_required_table
from carelake.warehouse.kpis import compute_daily_revenue
from carelake.warehouse.loads import append_event_facts, merge_visit_facts
from carelake.warehouse.tables import Warehouse


def load_delivery(
    warehouse: Warehouse,
    input_dir: str,
    cleaned_dir: str,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Clean a delivery, merge its visits, append its events, and refresh the total of each date whose visits changed.

    Those dates are marked stale before any visit is written and cleared once their totals are written, so a restart
    refreshes them even if the visits are already merged. Missing event fields are null. In `strict` mode, an
    unparseable timestamp fails the run before any load. Returns the resulting date_inventory().
    """
    spark = warehouse.spark
    stale_dates = warehouse.stale_kpi_dates
    run_cleaning(spark, input_dir, cleaned_dir, strict)
    visits, events = (
        read_required_table(spark, f"{cleaned_dir}/{name}")
        for name in (CLEANED_VISITS, CLEANED_EVENTS)
    )

    def mark_stale(dates: set[str | None]) -> None:
        if non_null_dates := sorted(dates - {None}):
            stale_dates.append(
                spark.sql(
                    f"SELECT explode(CAST(array({to_sql_literals(non_null_dates)}) AS array<date>)) AS fecha"
                )
            )

    run_concurrently(
        spark,
        lambda: merge_visit_facts(
            warehouse, visits, loaded_at, before_writing=mark_stale, is_stored=True
        ),
        lambda: append_event_facts(warehouse, events, is_stored=True),
    )
    if changed_dates := distinct_partitions(stale_dates.read(), "fecha"):
        upsert(
            warehouse.kpis,
            compute_daily_revenue(warehouse.visit_facts.read(), changed_dates),
            "fecha",
        )
        stale_dates.overwrite(create_empty_df(spark, stale_dates.schema))
    return date_inventory(warehouse).withColumn(
        "changed", is_in_partitions("fecha", changed_dates)
    )


def date_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the visit count, event count and stored total for each date in the fact and KPI tables, including null."""
    visits = warehouse.visit_facts.read().selectExpr(
        "fecha_proceso AS fecha", "true AS is_visit"
    )
    events = warehouse.event_facts.read().selectExpr(
        "fecha_proceso AS fecha", "false AS is_visit"
    )
    by_date = (
        visits.union(events)
        .unionByName(warehouse.kpis.read(), allowMissingColumns=True)
        .groupBy("fecha")
    )
    return by_date.agg(
        F.expr("count_if(is_visit) AS visit_rows"),
        F.expr("count_if(NOT is_visit) AS event_rows"),
        F.max("total_facturado").alias("total_facturado"),
    )
