"""Entry points that run jobs on the tables in a data folder. Output is written to scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics.queries import AS_OF
from carelake.cleaning.visits import clean_visits
from carelake.plans.answering_job import run_answering
from carelake.plans.status_page import status_page
from carelake.plans.warehouse_build import build_warehouse, table_inventory
from carelake.quality.queries import quality_summary
from carelake.retrieval.encoders import DEFAULT_ENCODER, Encoder
from carelake.retrieval.queries import corpus_ingest, stored_lexicon
from carelake.sources.scratch import new_scratch_path
from carelake.sources.tables import load_table
from carelake.warehouse.tables import Warehouse


def warehouse_build_job(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a new warehouse and its four reports from the raw tables, and return a summary of the tables written."""
    visits = load_table(spark, data_dir, "atenciones")
    events = load_table(spark, data_dir, "eventos_app")
    return table_inventory(
        build_warehouse(
            Warehouse(spark, new_scratch_path(spark, "warehouse")),
            visits,
            events,
            as_of,
        )
    )


def answer_questions(
    spark: SparkSession, data_dir: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Index the document folder and answer each test question with a cited chunk or a refusal."""
    return run_answering(
        corpus_ingest(spark, data_dir),
        load_table(spark, data_dir, "preguntas_prueba").select(
            "id_pregunta", "pregunta"
        ),
        stored_lexicon(spark, data_dir),
        new_scratch_path(spark, "index"),
        new_scratch_path(spark, "answers"),
        encoder,
    )


def load_status_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render billing and quality metrics for the raw tables as a Markdown page for the knowledge base."""
    return status_page(
        clean_visits(load_table(spark, data_dir, "atenciones")),
        quality_summary(spark, data_dir),
    )
