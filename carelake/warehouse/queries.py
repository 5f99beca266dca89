"""Entry points that run the warehouse loads on a data directory. Each load uses its own copy of the tables."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.cleaning.events import clean_events
from carelake.cleaning.visits import clean_visits
from carelake.functions.amounts import billed
from carelake.operators.joins import null_safe_join
from carelake.sources.scratch import new_scratch_path
from carelake.sources.tables import load_table
from carelake.warehouse import kpis, loads, repair
from carelake.warehouse.tables import Warehouse

# Default reporting period for these queries: the first half of 2025.
LOADED_AT = datetime(2025, 7, 1, 6, tzinfo=UTC)
RUN_DATES = (date(2025, 6, 24), date(2025, 6, 25), date(2024, 9, 15), date(2025, 6, 25))
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 6, 30)


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging with the cleaned visits and summarize each date partition."""
    warehouse = _create_scratch_warehouse(spark)
    loads.load_staging(
        warehouse, clean_visits(load_table(spark, data_dir, "atenciones"))
    )
    return loads.summarize_visit_partitions(warehouse.staging.read())


def fact_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Rebuild the visit facts from the cleaned visits and return the resulting table."""
    warehouse = _create_scratch_warehouse(spark)
    loads.load_visit_facts(
        warehouse, clean_visits(load_table(spark, data_dir, "atenciones")), loaded_at
    )
    return warehouse.visit_facts.read()


def fact_merge(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Upsert the cleaned visits into the existing visit facts and return the resulting table."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.visit_facts.overwrite(load_table(spark, data_dir, "fct_atenciones"))
    loads.merge_visit_facts(
        warehouse, clean_visits(load_table(spark, data_dir, "atenciones")), loaded_at
    )
    return warehouse.visit_facts.read()


def event_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new cleaned events to the fact table and return row and customer counts per date."""
    warehouse = _create_scratch_warehouse(spark)
    existing = load_table(spark, data_dir, "fct_eventos_app")
    warehouse.event_facts.overwrite(existing)
    loads.append_event_facts(
        warehouse, clean_events(load_table(spark, data_dir, "eventos_app"))
    )
    by_date = warehouse.event_facts.read().groupBy("fecha_proceso")
    stats_after = by_date.agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("id_cliente").alias("customers"),
    )
    return null_safe_join(
        stats_after,
        existing.groupBy("fecha_proceso").count(),
        ["fecha_proceso"],
        "left",
    ).selectExpr(
        "fecha_proceso",
        "coalesce(count, 0) AS stored_rows",
        "rows_after - coalesce(count, 0) AS appended_rows",
        "customers",
    )


def fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the visit facts and return before/after row counts and the resulting billed total per date."""
    warehouse = _create_scratch_warehouse(spark)
    existing = load_table(spark, data_dir, "fct_atenciones")
    warehouse.visit_facts.overwrite(existing)
    repair.repair_visit_facts(warehouse)
    by_date = warehouse.visit_facts.read().groupBy("fecha_proceso")
    stats_after = by_date.agg(
        F.count("*").alias("rows_after"), billed().alias("billed_after")
    )
    return null_safe_join(
        existing.groupBy("fecha_proceso").count(),
        stats_after,
        ["fecha_proceso"],
        "left",
    ).selectExpr(
        "fecha_proceso",
        "count AS rows_before",
        "coalesce(rows_after, 0) AS rows_after",
        "billed_after",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate visit ids in the fact table."""
    return repair.duplicate_keys(load_table(spark, data_dir, "fct_atenciones"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billed total per processing date, as the KPI upsert would store it."""
    return kpis.compute_daily_revenue(load_table(spark, data_dir, "fct_atenciones"))


def kpi_upsert(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Upsert each run date in order and return the KPI table, with each date labelled inserted, updated or kept."""
    warehouse = _create_scratch_warehouse(spark)
    existing = load_table(spark, data_dir, "kpi_table")
    facts = load_table(spark, data_dir, "fct_atenciones")
    warehouse.kpis.overwrite(existing)
    for run_date in run_dates:
        kpis.merge_run_date(warehouse, facts, run_date)
    return (
        warehouse.kpis.read()
        .join(existing.selectExpr("fecha", "true AS existed"), "fecha", "left")
        .join(
            kpis.compute_daily_revenue(facts, run_dates).select("fecha", "fact_rows"),
            "fecha",
            "left",
        )
        .selectExpr(
            "fecha",
            "total_facturado",
            "CASE WHEN existed IS NULL THEN 'inserted' WHEN fact_rows > 0 THEN 'updated' ELSE 'kept' END AS outcome",
        )
    )


def kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = PERIOD_START,
    end_date: date = PERIOD_END,
) -> DataFrame:
    """Backfill the KPI table over an inclusive date range and return it, with fact row counts for refreshed dates."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.kpis.overwrite(load_table(spark, data_dir, "kpi_table"))
    completed_dates = kpis.backfill(
        warehouse, load_table(spark, data_dir, "fct_atenciones"), start_date, end_date
    )
    return warehouse.kpis.read().join(
        completed_dates.filter("fact_rows > 0"), "fecha", "left"
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored KPI table against the facts for each date."""
    return kpis.reconcile_kpis(
        load_table(spark, data_dir, "kpi_table"),
        load_table(spark, data_dir, "fct_atenciones"),
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
