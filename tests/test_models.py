"""Test the models for holdout accuracy, data leakage and robustness to dirty or empty input."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from carelake.models import queries
from carelake.retrieval.queries import knn_join
from carelake.schemas import TABLES
from carelake.sources.tables import load_table
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def copy_with_transforms(spark, source_dir: str, target_dir: Path, **transforms) -> str:
    """Copy a data directory, transforming the named tables and symlinking the rest."""
    for name in TABLES:
        if name in transforms:
            transforms[name](load_table(spark, source_dir, name)).write.parquet(
                f"{target_dir}/{name}.parquet"
            )
        else:
            (target_dir / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
    return str(target_dir)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_dirs):
    return data_dirs[request.param]


def test_billed_amount_model_halves_median_baseline_mae(spark, folder):
    statement = """SELECT median(valor_facturado) FROM fct_atenciones
                   WHERE fecha_proceso < '2025-06-01' AND valor_facturado > 0 AND isfinite(valor_facturado)"""
    ((median,),) = collect_sorted_rows(run_sql(folder, statement))
    predictions_pdf = (
        queries.billed_amount_model(spark, folder)
        .toPandas()
        .query("valor_facturado > 0")
    )
    amounts = predictions_pdf.valor_facturado
    assert (predictions_pdf.predicted - amounts).abs().mean() / (
        median - amounts
    ).abs().mean() <= 0.5


def test_diagnosis_imputation_meets_holdout_accuracy_threshold(spark, folder):
    holdout_pdf = (
        queries.diagnosis_imputation(spark, folder).where("held_out").toPandas()
    )
    assert (holdout_pdf.predicted == holdout_pdf.diagnostico).mean() >= 0.5


def test_recurrence_model_meets_auc_and_calibration_thresholds(spark, folder):
    predictions_pdf = queries.recurrence_model(spark, folder).toPandas()
    assert (
        compute_roc_auc(predictions_pdf.probability, predictions_pdf.came_back) >= 0.68
    )
    assert (
        abs(predictions_pdf.probability.mean() - predictions_pdf.came_back.mean())
        <= 0.1
    )


def test_forecast_outperforms_daily_mean_baseline(spark, data_dirs):
    statement = """SELECT canal_ingreso, sum(valor_facturado) / count(DISTINCT fecha_proceso) FROM fct_atenciones
                   WHERE fecha_proceso < '2025-06-01' AND isfinite(valor_facturado) GROUP BY ALL"""
    forecast_pdf = queries.revenue_forecast(spark, data_dirs["sf0.1"]).toPandas()
    baseline = forecast_pdf.canal_ingreso.map(
        dict(collect_sorted_rows(run_sql(data_dirs["sf0.1"], statement)))
    )
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() / (
        baseline - forecast_pdf.actual
    ).abs().sum() <= 0.6


def test_holdout_month_does_not_leak_into_predictions(spark, data_dirs, tmp_path):
    full_dir = data_dirs["sf0.01"]
    cutoff = "TIMESTAMP'2025-06-01 00:00:00Z'"
    for name in ("by_time", "by_date"):
        (tmp_path / name).mkdir()
    time_filtered_dir = copy_with_transforms(
        spark,
        full_dir,
        tmp_path / "by_time",
        fct_atenciones=lambda df: df.where(f"fecha_atencion < {cutoff}").repartition(3),
        fct_eventos_app=lambda df: df.where(f"fecha_evento < {cutoff}"),
    )
    date_filtered_dir = copy_with_transforms(
        spark,
        full_dir,
        tmp_path / "by_date",
        fct_atenciones=lambda df: df.where("fecha_proceso < DATE'2025-06-01'"),
    )
    assert_tables_equal(
        *(
            queries.recurrence_model(spark, source).drop("came_back")
            for source in (full_dir, time_filtered_dir)
        )
    )
    assert_tables_equal(
        *(
            queries.revenue_forecast(spark, source).drop("actual")
            for source in (full_dir, date_filtered_dir)
        )
    )


def test_topic_clusters_are_compact_and_independent_of_partitioning(
    spark, folder, tmp_path
):
    topics_df = queries.question_topics(spark, folder)
    questions_pdf = topics_df.join(
        load_table(spark, folder, "preguntas"), "id_pregunta"
    ).toPandas()
    vectors = np.stack(questions_pdf.embedding).astype(float)
    centroids = pd.DataFrame(vectors).groupby(questions_pdf.topic).mean()
    distances = np.square(vectors[:, None] - centroids.to_numpy()).sum(axis=2)

    assert len(centroids) >= 15
    assert np.allclose(
        questions_pdf.distance,
        np.square(vectors - centroids.loc[questions_pdf.topic]).sum(axis=1),
    )
    assert (questions_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.97
    assert (
        questions_pdf.distance.sum() / np.square(vectors - vectors.mean(axis=0)).sum()
        <= 0.75
    )
    repartitioned_dir = copy_with_transforms(
        spark, folder, tmp_path, preguntas=lambda df: df.repartition(5)
    )
    assert_tables_equal(queries.question_topics(spark, repartitioned_dir), topics_df)


@pytest.mark.parametrize(("size", "least"), [("sf0.01", 0.7), ("sf0.1", 0.95)])
def test_classifier_detects_out_of_domain_questions(spark, data_dirs, size, least):
    predictions_pdf = (
        queries.question_domain_classifier(spark, data_dirs[size])
        .where("tipo IN ('dominio', 'ruido')")
        .toPandas()
    )
    assert (
        compute_roc_auc(predictions_pdf.score, predictions_pdf.tipo == "dominio")
        >= least
    )
    assert (
        (predictions_pdf.score >= 0.5) == (predictions_pdf.predicted == "dominio")
    ).all()


def test_reranker_improves_mean_reciprocal_rank(spark, folder):
    reranked_df = queries.learned_reranker(spark, folder)
    columns = ["id_pregunta", "id_fragmento", "knn_rank"]
    assert_tables_equal(
        reranked_df.select(columns), knn_join(spark, folder).select(columns)
    )

    labels_df = load_table(spark, folder, "preguntas_prueba").select(
        "id_pregunta", "tema"
    )
    passages_df = load_table(spark, folder, "kb_indice")
    relevant_df = reranked_df.join(labels_df, "id_pregunta").join(
        passages_df, ["id_fragmento", "tema"]
    )
    mrr = (
        1
        / relevant_df.toPandas().groupby("id_pregunta")[["knn_rank", "new_rank"]].min()
    ).mean()
    assert (mrr.new_rank - mrr.knn_rank) / (1 - mrr.knn_rank) >= 0.55


@pytest.mark.parametrize("source", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "column", "is_valid", "rows_scored"),
    [
        (
            queries.billed_amount_model,
            "predicted",
            lambda value: 0 < value < math.inf,
            "FROM fct_atenciones WHERE fecha_proceso >= '2025-06-01'",
        ),
        (
            queries.diagnosis_imputation,
            "predicted",
            lambda value: value in ("DX-1", "DX-2"),
            "FROM fct_atenciones WHERE (diagnostico LIKE 'DX%' AND fecha_proceso < '2025-06-01') IS NOT TRUE",
        ),
        (
            queries.recurrence_model,
            "probability",
            lambda value: 0 <= value <= 1,
            "SELECT DISTINCT id_cliente FROM fct_atenciones WHERE id_cliente > 0 AND fecha_atencion < '2025-06-01'",
        ),
        (
            queries.revenue_forecast,
            "forecast",
            lambda value: 0 <= value < math.inf,
            "FROM range(90)",
        ),
        (
            queries.question_topics,
            "topic",
            lambda value: value in range(20),
            "FROM preguntas WHERE len(embedding) = 64 AND isfinite(embedding[64])",
        ),
        (
            queries.question_domain_classifier,
            "score",
            lambda value: 0 <= value <= 1,
            "FROM preguntas_prueba",
        ),
        (
            queries.learned_reranker,
            "score",
            math.isfinite,
            "SELECT unnest(range(15)) FROM preguntas_prueba WHERE len(embedding) = 64 AND isfinite(embedding[64])",
        ),
    ],
    ids=[
        "amount",
        "diagnosis",
        "recurrence",
        "forecast",
        "topics",
        "domain",
        "reranker",
    ],
)
def test_predictions_are_complete_and_valid_on_dirty_or_empty_input(
    spark, data_dirs, source, query, column, is_valid, rows_scored
):
    values = [
        value
        for (value,) in collect_sorted_rows(query(spark, data_dirs[source]), column)
    ]
    assert len(values) == run_sql(data_dirs[source], rows_scored).num_rows
    assert all(map(is_valid, values))
