"""Upsert, backfill and reconciliation for the daily billing KPI table."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.amounts import billed
from carelake.operators.upsert import upsert
from carelake.sources.parquet_table import ParquetTable
from carelake.sources.partitions import (
    PartitionValue,
    distinct_partitions,
    is_in_partitions,
)
from carelake.sources.scratch import materialize, scratch_scope
from carelake.sources.tables import create_empty_df
from carelake.warehouse.tables import Warehouse


def compute_daily_revenue(
    facts: DataFrame, dates: Collection[PartitionValue] | None = None
) -> DataFrame:
    """Compute the billed total and fact row count per processing date, reading only `dates` if given."""
    date_filter = (
        F.col("fecha_proceso").isNotNull()
        if dates is None
        else is_in_partitions("fecha_proceso", dates)
    )
    by_date = facts.filter(date_filter).groupBy(F.col("fecha_proceso").alias("fecha"))
    return by_date.agg(
        billed().alias("total_facturado"), F.count("*").alias("fact_rows")
    )


def merge_run_date(warehouse: Warehouse, facts: DataFrame, run_date: date) -> None:
    """Upsert the billed total for `run_date`. Idempotent, and a no-op if the date has no facts."""
    upsert(warehouse.kpis, compute_daily_revenue(facts, [run_date]), "fecha")


@scratch_scope()
def backfill(
    warehouse: Warehouse,
    facts: DataFrame,
    first: date,
    last: date,
    name: str | None = None,
    days_per_step: int = 92,
) -> DataFrame:
    """Upsert totals from `first` to `last` inclusive, and return the completed dates with their `fact_rows`.

    Each step upserts its dates in one scan and then checkpoints them. An interrupted backfill resumes when rerun
    with the same `name` (by default, the date range). A completed backfill restarts from the beginning.
    """
    path = warehouse.path(f"kpi_backfills/{name or f'{first}_{last}'}")
    checkpoint = ParquetTable(
        warehouse.spark, path, {"fecha": "date", "fact_rows": "bigint"}
    )
    requested_dates = {
        str(first + timedelta(days=offset)) for offset in range((last - first).days + 1)
    }
    pending_dates = sorted(
        requested_dates - distinct_partitions(checkpoint.read(), "fecha")
    )
    if not pending_dates:
        checkpoint.overwrite(create_empty_df(warehouse.spark, checkpoint.schema))
        pending_dates = sorted(requested_dates)
    for start in range(0, len(pending_dates), days_per_step):
        dates = pending_dates[start : start + days_per_step]
        totals = materialize(compute_daily_revenue(facts, dates))
        upsert(warehouse.kpis, totals, "fecha")
        calendar = warehouse.spark.sql(
            f"SELECT explode(sequence(DATE'{dates[0]}', DATE'{dates[-1]}')) AS fecha"
        )
        checkpoint.append(
            calendar.filter(is_in_partitions("fecha", dates))
            .join(totals, "fecha", "left")
            .fillna(0)
        )
    return checkpoint.read()


def reconcile_kpis(
    stored_kpis: DataFrame, facts: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Compare stored totals with the facts, labelling each date missing_kpi, no_facts, ok or stale."""
    stored_totals = stored_kpis.selectExpr(
        "fecha", "total_facturado AS stored_total", "true AS is_stored"
    )
    fact_totals = compute_daily_revenue(facts).withColumnRenamed(
        "total_facturado", "fact_total"
    )
    return stored_totals.join(fact_totals, "fecha", "full").selectExpr(
        "fecha",
        "stored_total",
        "fact_total",
        "coalesce(fact_rows, 0) AS fact_rows",
        f"""CASE WHEN is_stored IS NULL THEN 'missing_kpi'
                 WHEN fact_rows IS NULL THEN 'no_facts'
                 WHEN stored_total IS NULL AND fact_total IS NULL THEN 'ok'
                 WHEN abs(stored_total - fact_total) < {tolerance} THEN 'ok'
                 ELSE 'stale' END AS verdict""",
    )
