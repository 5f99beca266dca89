"""Markdown status page with the metrics of a cleaning run.

Retrieval only quotes documents and cannot compute values. Publishing this page to the document folder lets it
answer questions about the latest load with exact numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.analytics.kpis import headline_kpis
from carelake.plans.cleaning_job import CLEANED_VISITS, QUALITY_REPORT
from carelake.sources.filesystem import FileSystem
from carelake.sources.tables import read_required_table

STATUS_PAGE = "reporte_ultima_carga.md"

_TEMPLATE = """# Última carga
* Atenciones procesadas: %d
* Total facturado: %.0f pesos
* Promedio facturado: %.0f pesos
* Duplicados descartados: %d
* Errores críticos: %d
* Documentos corregidos: %d
* Ciudades corregidas: %d

# Atenciones por canal
%s
"""


def status_page(cleaned_visits: DataFrame, quality_summary: DataFrame) -> DataFrame:
    """Render the page as a document (archivo, texto). Each metric is a list item, so it becomes its own chunk."""
    combined = headline_kpis(cleaned_visits).unionByName(
        quality_summary, allowMissingColumns=True
    )
    metrics = combined.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in combined.columns)
    ).fillna(0)
    text = F.format_string(
        _TEMPLATE,
        "total_atenciones",
        "total_facturado",
        "promedio_facturado",
        "duplicates_removed",
        "critical_errors",
        "cleanups_document",
        "cleanups_city",
        F.expr(
            r"array_join(transform(top_canales, entry -> concat('* ', entry.canal, ': ', entry.conteo)), '\n')"
        ),
    )
    return metrics.select(F.lit(STATUS_PAGE).alias("archivo"), text.alias("texto"))


def publish_status_page(
    spark: SparkSession, cleaned_dir: str, document_folder: str
) -> None:
    """Write the status page for the run in `cleaned_dir` to the document folder, overwriting the previous page."""
    visits = read_required_table(spark, f"{cleaned_dir}/{CLEANED_VISITS}")
    page = status_page(
        visits, spark.read.json(f"{cleaned_dir}/{QUALITY_REPORT}/summary")
    ).first()
    FileSystem(spark, document_folder).write_text(
        f"{document_folder}/{page.archivo}", page.texto
    )
