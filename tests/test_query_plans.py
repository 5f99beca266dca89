"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from carelake.analytics import queries as analytics
from carelake.analytics.kpis import daily_kpis
from carelake.cleaning.customers import clean_customers
from carelake.cleaning.events import clean_events
from carelake.cleaning.visits import clean_visits
from carelake.operators.joins import lookup_join
from carelake.operators.neighbours import nearest_neighbours
from carelake.quality.queries import quality_summary
from carelake.retrieval.chunks import markdown_chunks
from carelake.retrieval.queries import corpus_ingest, stored_lexicon
from carelake.sources.tables import load_table
from carelake.warehouse.kpis import compute_daily_revenue
from carelake.warehouse.tables import Warehouse
from tests.support import get_physical_plan


@pytest.fixture
def table(spark, data_dirs):
    return lambda name: load_table(spark, data_dirs["sf0.001"], name)


def test_clean_visits_uses_one_shuffle_one_json_parse_and_no_python_udfs(table):
    plan = get_physical_plan(clean_visits(table("atenciones")))
    assert plan.count("Exchange") == 1
    assert plan.count("from_json") == 1
    assert "partial_max_by" in plan
    assert "Python" not in plan


def test_narrow_transformations_avoid_shuffles_and_python_udfs(spark, data_dirs, table):
    dfs = [
        clean_customers(table("clientes")),
        clean_events(table("eventos_app")),
        markdown_chunks(corpus_ingest(spark, data_dirs["sf0.001"])),
        stored_lexicon(spark, data_dirs["sf0.001"]).gate(table("preguntas")),
    ]
    assert not [df for df in dfs if re.search("Exchange|Python", get_physical_plan(df))]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dirs, table):
    assert "ReadSchema: struct<ciudad:string>" in get_physical_plan(
        clean_customers(table("clientes")).select("ciudad")
    )
    plan = get_physical_plan(analytics.recurring_customers(spark, data_dirs["sf0.001"]))
    assert (
        "ReadSchema: struct<id_atencion:bigint,id_cliente:bigint,fecha_atencion:timestamp>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(fecha_atencion", plan)


def test_quality_summary_scans_each_table_once(spark, data_dirs):
    assert (
        get_physical_plan(quality_summary(spark, data_dirs["sf0.001"])).count(
            "FileScan"
        )
        == 3
    )


def test_daily_reports_use_partition_pruning(spark, data_dirs, tmp_path):
    fact_table = Warehouse(spark, str(tmp_path)).visit_facts
    fact_table.overwrite(load_table(spark, data_dirs["awkward"], "fct_atenciones"))
    report_date = date(2025, 6, 24)
    for df in (
        compute_daily_revenue(fact_table.read(), [report_date]),
        daily_kpis(fact_table.read(), report_date),
    ):
        assert re.search(r"PartitionFilters: \[[^\]]*2025-06", get_physical_plan(df))


def test_nearest_neighbours_applies_top_k_before_shuffle_and_avoids_cross_join(table):
    queries_df = table("preguntas_prueba").select("id_pregunta", "embedding").dropna()
    plan = get_physical_plan(
        nearest_neighbours(
            queries_df, table("kb_indice").select("id_fragmento", "embedding"), 15
        )
    )
    assert re.search(r"WindowGroupLimit.*15, Partial", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
    }
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    for name, value in skew_conf.items():
        spark.conf.set(name, value)
    try:
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_physical_plan(
            joined_df.groupBy("key").agg(F.max(F.col("load") / F.col("count")))
        )
    finally:
        for name in skew_conf:
            spark.conf.unset(name)
