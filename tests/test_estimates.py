"""Test sketch estimates against exact results, and physician entity resolution against ground truth."""

from bisect import bisect_left, bisect_right
from datetime import date
from random import Random

import pytest

from carelake.analytics import audience, physicians, queries
from carelake.schemas import PHYSICIAN_REGISTER, VISIT_FACTS
from carelake.sources.tables import load_table
from tests.support import create_df, collect_sorted_rows, run_sql


@pytest.mark.parametrize("folder", ["sf0.1", "awkward", "empty"])
def test_active_customer_estimates_are_within_five_percent(spark, data_dirs, folder):
    statement = """
        WITH seen AS (SELECT DISTINCT id_cliente, fecha_evento::DATE AS fecha FROM fct_eventos_app WHERE id_cliente > 0)
        SELECT today, count(DISTINCT id_cliente) FILTER (fecha = today),
               count(DISTINCT id_cliente) FILTER (fecha > today - 7), count(DISTINCT id_cliente)
        FROM (SELECT DISTINCT fecha AS today FROM seen) JOIN seen ON fecha BETWEEN today - 29 AND today
        GROUP BY today"""
    estimates = collect_sorted_rows(
        queries.approx_active_customers(spark, data_dirs[folder])
    )
    for estimate, exact in zip(
        estimates,
        collect_sorted_rows(run_sql(data_dirs[folder], statement)),
        strict=True,
    ):
        assert estimate[0] == exact[0]
        assert estimate[1:] == pytest.approx(exact[1:], rel=0.05, abs=2)


def test_daily_sketches_support_arbitrary_date_ranges(spark, data_dirs):
    sketches_df = audience.daily_sketches(
        load_table(spark, data_dirs["sf0.01"], "fct_eventos_app")
    )
    statement = "SELECT count(DISTINCT id_cliente) FROM fct_eventos_app WHERE month(fecha_evento) IN (1, 2)"
    ((exact,),) = collect_sorted_rows(run_sql(data_dirs["sf0.01"], statement))
    estimate = (
        audience.estimate_active_customers(
            sketches_df, date(2025, 1, 1), date(2025, 2, 28)
        )
        .first()
        .active
    )
    assert estimate == pytest.approx(exact, rel=0.05)


@pytest.mark.parametrize("folder", ["sf0.1", "awkward", "empty"])
def test_all_heavy_hitters_are_reported_within_error_bounds(spark, data_dirs, folder):
    statement = "SELECT id_cliente, count(*) FROM fct_eventos_app WHERE id_cliente IS NOT NULL GROUP BY ALL"
    counts = dict(collect_sorted_rows(run_sql(data_dirs[folder], statement)))
    total = sum(counts.values())
    heavy_hitters = collect_sorted_rows(
        queries.approx_heavy_customers(spark, data_dirs[folder])
    )
    assert {row[0] for row in heavy_hitters} >= {
        customer for customer, count in counts.items() if count >= 0.002 * total
    }
    for customer, estimate, total_events in heavy_hitters:
        assert total_events == total
        assert (
            0.001 * total <= estimate <= counts[customer] <= estimate + 0.0002 * total
        )


def test_detects_heavy_hitter_spread_across_all_partitions(spark):
    events_df = spark.range(0, 500_000, numPartitions=40).selectExpr(
        "if(id % 500 = 0, -1, id) AS id_cliente"
    )
    assert collect_sorted_rows(audience.find_heavy_hitters(events_df)) == [
        (-1, 1000, 500_000)
    ]


@pytest.mark.parametrize("folder", ["sf0.1", "awkward", "empty"])
def test_quantiles_are_observed_values_within_rank_error(spark, data_dirs, folder):
    statement = """
        SELECT if(grouping(codigo_cups) = 1, 'all', 'procedure'), codigo_cups, list_sort(list(valor_facturado))
        FROM fct_atenciones WHERE isfinite(valor_facturado) GROUP BY ROLLUP (codigo_cups)"""
    groups = {
        (scope, code): amounts or []
        for scope, code, amounts in collect_sorted_rows(
            run_sql(data_dirs[folder], statement)
        )
    }
    actual = collect_sorted_rows(
        queries.approx_billing_quantiles(spark, data_dirs[folder])
    )
    assert [row[:3] for row in actual] == [
        (*key, len(amounts)) for key, amounts in groups.items()
    ]
    for scope, code, size, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates if size else ()):
            min_rank = bisect_left(groups[scope, code], estimate) + 1
            max_rank = bisect_right(groups[scope, code], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.005 * size + 1)
                <= quantile * size
                <= max_rank + (0.005 * size + 1)
            )


def test_disambiguates_same_name_physicians_by_specialty(spark):
    # Synthetic physicians: four per specialty, with a Dr. Gómez in each of the last two specialties.
    rng, rows = Random(0), []
    codes = [[f"{specialty}{number}" for number in range(8)] for specialty in "ABC"]
    for physician_idx in range(12):
        name = "Gómez" if physician_idx in (4, 8) else f"Persona{physician_idx}"
        for _ in range(150):
            specialty_codes = (
                codes[physician_idx // 4] if rng.random() < 0.85 else rng.choice(codes)
            )
            name_variant = rng.choice([f"Dr. {name}", f"DRA {name.upper()} ", name])
            code = rng.choices(specialty_codes, weights=range(8, 0, -1))[0]
            rows.append(
                {
                    "id_atencion": physician_idx,
                    "medico": name_variant,
                    "codigo_cups": code,
                }
            )
    rows += [
        {"medico": "ERROR_JSON"},
        {},
        {"id_atencion": 12, "medico": "Dr. Sin Códigos"},
    ]

    resolved_pdf = physicians.identify_physicians(
        create_df(spark, VISIT_FACTS, rows)
    ).toPandas()
    assert len(resolved_pdf) == len(rows)
    assert resolved_pdf.physician_id.isna().sum() == 2
    assert resolved_pdf.physician_id.nunique() == 13
    assert resolved_pdf.specialty.nunique() == 3
    assert set(resolved_pdf[resolved_pdf.namesakes == 2].physician) == {"gomez"}
    most_frequent_id = resolved_pdf.groupby("id_atencion").physician_id.transform(
        lambda ids: ids.mode()[0]
    )
    assert (resolved_pdf.physician_id == most_frequent_id).mean() > 0.97

    recoded_rows = [
        row | {"codigo_cups": row["codigo_cups"][::-1]}
        for row in rows
        if "codigo_cups" in row
    ]
    recoded_pdf = physicians.identify_physicians(
        create_df(spark, VISIT_FACTS, recoded_rows)
    ).toPandas()
    assert set(zip(recoded_pdf.id_atencion, recoded_pdf.physician_id)) <= set(
        zip(resolved_pdf.id_atencion, resolved_pdf.physician_id)
    )


def test_matches_visits_to_registry_by_name_then_specialty(spark):
    # Synthetic physicians and diagnoses.
    registry = [
        (1, "Ana Ruiz", "heart"),
        (2, "Luis Paz", "skin"),
        (3, " EVA GÓMEZ", "heart"),
        (4, "Eva Gomez", "skin"),
    ]
    registry += [(5, "Noa Gil", "skin"), (6, "Noa Gil", "skin"), (7, None, None)]
    visits = [
        ("Dra. Ana Ruiz", "H1", 1, "name"),
        ("ana ruiz", None, 1, "name"),
        ("Dr. Luis Paz", "S1", 2, "name"),
        ("Eva Gómez", "H1", 3, "specialty"),
        ("Eva Gómez", "S1", 4, "specialty"),
        ("Eva Gómez", "X9", None, "ambiguous"),
        ("Noa Gil", "S1", None, "ambiguous"),
        ("Nadie", "H1", None, "unregistered"),
        ("ERROR_JSON", "ERROR_JSON", None, "unnamed"),
    ]
    facts = [
        {"id_atencion": n, "medico": visit[0], "diagnostico": visit[1]}
        for n, visit in enumerate(visits)
    ]
    matched_df = physicians.match_physician_registry(
        create_df(spark, VISIT_FACTS, facts),
        create_df(spark, PHYSICIAN_REGISTER, registry),
    )
    assert collect_sorted_rows(matched_df) == [
        (n, *visit) for n, visit in enumerate(visits)
    ]
