"""Queries that train and apply models on a data directory. Models are saved to scratch space and loaded for scoring."""

from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.cleaning.detail import is_known
from carelake.models import (
    billed_amount,
    diagnosis,
    domain_classifier,
    forecast,
    recurrence,
    reranker,
    topics,
)
from carelake.operators.approx_neighbours import approximate_neighbours
from carelake.retrieval.queries import stored_retriever
from carelake.sources.scratch import new_scratch_path
from carelake.sources.tables import load_table

# Default holdout month that these queries predict.
CUT_OFF = date(2025, 6, 1)
MONTH_END = date(2025, 6, 30)


def billed_amount_model(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict the billed amount of visits processed on or after `cut_off`, training on earlier visits."""
    facts = load_table(spark, data_dir, "fct_atenciones")
    model_dir = new_scratch_path(spark, "billed_amount_model")
    billed_amount.train(facts.filter(F.col("fecha_proceso") < cut_off), model_dir)
    scored = billed_amount.score(
        facts.filter(F.col("fecha_proceso") >= cut_off), model_dir
    )
    return scored.select("id_atencion", "codigo_cups", "valor_facturado", "predicted")


def diagnosis_imputation(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict a diagnosis for each visit outside the training set; `held_out` flags those with a known diagnosis."""
    facts = load_table(spark, data_dir, "fct_atenciones")
    model_dir = new_scratch_path(spark, "diagnosis_model")
    has_diagnosis = is_known("diagnostico")
    in_training = (has_diagnosis & (F.col("fecha_proceso") < cut_off)).eqNullSafe(True)
    diagnosis.train(facts.filter(F.col("fecha_proceso") < cut_off), model_dir)
    scored = diagnosis.score(facts.filter(~in_training), model_dir)
    return scored.select(
        "id_atencion",
        "codigo_cups",
        "diagnostico",
        has_diagnosis.alias("held_out"),
        "predicted",
    )


def recurrence_model(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict each customer's probability of a repeat visit in the 30 days starting at `cut_off`."""
    facts = load_table(spark, data_dir, "fct_atenciones")
    events = load_table(spark, data_dir, "fct_eventos_app")
    cut_off_ts = datetime.combine(cut_off, time(), UTC)
    model_dir = new_scratch_path(spark, "recurrence_model")
    recurrence.train(facts, events, cut_off_ts, model_dir)
    return recurrence.score(facts, events, cut_off_ts, model_dir)


def revenue_forecast(
    spark: SparkSession, data_dir: str, first: date = CUT_OFF, last: date = MONTH_END
) -> DataFrame:
    """Return forecast and actual daily revenue for each official channel."""
    return forecast.forecast_revenue(
        load_table(spark, data_dir, "fct_atenciones"), first, last
    )


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged question's topic cluster and its distance to the centroid."""
    return topics.cluster_questions(
        load_table(spark, data_dir, "preguntas"),
        new_scratch_path(spark, "topic_centres"),
    )


def question_domain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test question's in-domain probability, training on the labelled question log."""
    model_dir = new_scratch_path(spark, "domain_classifier")
    domain_classifier.train(load_table(spark, data_dir, "preguntas"), model_dir)
    scored = domain_classifier.score(
        load_table(spark, data_dir, "preguntas_prueba"), model_dir
    )
    return scored.select("id_pregunta", "tipo", "score", "predicted")


def learned_reranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each test question's exact nearest neighbours with a model trained on the labelled question log."""
    retriever = stored_retriever(spark, data_dir)
    model_dir = new_scratch_path(spark, "reranker")
    question_log = load_table(spark, data_dir, "preguntas")
    reranker.train(
        replace(retriever, search=approximate_neighbours), question_log, model_dir
    )
    return reranker.score(
        retriever, load_table(spark, data_dir, "preguntas_prueba"), model_dir
    )
