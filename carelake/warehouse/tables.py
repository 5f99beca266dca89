"""Warehouse table definitions: schemas, partitioning and clustering."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from carelake.schemas import (
    CLEAN_VISITS,
    DAILY_BILLING,
    EVENT_FACTS,
    VISIT_FACTS,
    Schema,
)
from carelake.sources.parquet_table import ParquetTable


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root directory, laid out for partition pruning by date and data skipping by customer."""

    spark: SparkSession
    root: str

    @property
    def staging(self) -> ParquetTable:
        return self._daily(
            "stg_atenciones", CLEAN_VISITS, "id_cliente", "documento_cliente"
        )

    @property
    def visit_facts(self) -> ParquetTable:
        return self._daily("fct_atenciones", VISIT_FACTS, "id_cliente", "codigo_cups")

    @property
    def event_facts(self) -> ParquetTable:
        return self._daily("fct_eventos_app", EVENT_FACTS, "id_cliente")

    @property
    def unidentified_visits(self) -> ParquetTable:
        """Quarantine table for visits that could not be merged because their id is null."""
        return ParquetTable(self.spark, self.path("atenciones_sin_id"), CLEAN_VISITS)

    @property
    def kpis(self) -> ParquetTable:
        """Daily billed totals. With one row per date, the table is too small to benefit from partitioning."""
        return ParquetTable(
            self.spark, self.path("kpi_table"), DAILY_BILLING, cluster_by=("fecha",)
        )

    @property
    def stale_kpi_dates(self) -> ParquetTable:
        """Dates pending a KPI refresh because a load has changed, or is about to change, their visits."""
        return ParquetTable(self.spark, self.path("kpi_stale_dates"), {"fecha": "date"})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _daily(self, name: str, schema: Schema, *cluster_by: str) -> ParquetTable:
        return ParquetTable(
            self.spark, self.path(name), schema, "fecha_proceso", cluster_by
        )
