"""Tests for warehouse loads: written data, untouched partitions, and recovery after interruption."""

from datetime import UTC, date, datetime, timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from carelake.analytics.customers import recurring_customers
from carelake.analytics.kpis import daily_kpis
from carelake.operators import upsert
from carelake.schemas import CLEAN_EVENTS, CLEAN_VISITS, DAILY_BILLING, VISIT_FACTS
from carelake.sources.filesystem import FileSystem
from carelake.sources.parquet_table import ParquetTable
from carelake.sources.publishing import TableDirectory
from carelake.warehouse import kpis, loads, repair
from carelake.warehouse.tables import Warehouse
from tests.support import (
    Stopped,
    at,
    list_data_files,
    create_df,
    recorded_shuffles,
    collect_sorted_rows,
    stop_at,
)

DAYS = [date(2025, 6, day) for day in range(1, 6)]
EARLY = at("2025-06-01T08:00")
LATE = at("2025-06-01T09:00")


def visit(visit_id, day_index, visited_at=EARLY, amount=1.0, **overrides):
    return {
        "id_atencion": visit_id,
        "fecha_proceso": DAYS[day_index],
        "fecha_atencion": visited_at,
        "valor_facturado": amount,
    } | overrides


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def test_load_staging_overwrites_table_and_sorts_by_customer(spark, warehouse):
    loads.load_staging(warehouse, create_df(spark, CLEAN_VISITS, [visit(1, 0)]))
    rows = [
        visit(n, 1, id_cliente=n % 3, documento_cliente=str(9 - n)) for n in range(9)
    ]
    loads.load_staging(warehouse, create_df(spark, CLEAN_VISITS, rows))

    (data_file,) = list_data_files(warehouse.staging.path)
    assert data_file.parent.name == f"fecha_proceso={DAYS[1]}"
    sort_keys = [
        (row["id_cliente"], row["documento_cliente"])
        for row in pq.ParquetFile(data_file).read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_load_timestamp_and_reports_default_to_current_time(spark, warehouse):
    now = datetime.now(UTC)
    timestamps = [now, now, now - timedelta(days=40)]
    rows = [
        visit(1, 0, ts, id_cliente=5) | {"fecha_proceso": ts.date()}
        for ts in timestamps
    ]
    loads.load_visit_facts(warehouse, create_df(spark, CLEAN_VISITS, rows))

    facts_df = warehouse.visit_facts.read()
    assert all(
        now <= loaded_at <= datetime.now(UTC)
        for (loaded_at,) in collect_sorted_rows(facts_df, "etled_at")
    )
    assert collect_sorted_rows(
        daily_kpis(facts_df), "fecha_proceso", "total_atenciones"
    ) == [(now.date(), 2)]
    assert collect_sorted_rows(recurring_customers(facts_df)) == [(5, 2)]


@pytest.mark.parametrize("interrupted", [False, True])
def test_merge_moves_visits_without_rewriting_unaffected_partitions(
    spark, warehouse, interrupted
):
    fact_table = warehouse.visit_facts
    fact_table.overwrite(
        create_df(
            spark,
            VISIT_FACTS,
            [visit(1, 0), visit(1, 0), visit(2, 1, LATE), visit(None, 2)],
        )
    )
    unaffected_files = list_data_files(f"{fact_table.path}/fecha_proceso={DAYS[1]}")
    batch_df = create_df(
        spark,
        CLEAN_VISITS,
        [visit(1, 2, amount=None), visit(2, 3), visit(3, 4), visit(None, 4)],
    )

    if interrupted:
        with stop_at(TableDirectory, "_move"), pytest.raises(Stopped):
            loads.merge_visit_facts(warehouse, batch_df, LATE)
    for _ in range(2):
        loads.merge_visit_facts(warehouse, batch_df, LATE)
        assert collect_sorted_rows(
            fact_table.read(),
            "id_atencion",
            "fecha_proceso",
            "valor_facturado",
            "etled_at",
        ) == [
            (1, DAYS[2], None, LATE),
            (2, DAYS[1], 1.0, None),
            (3, DAYS[4], 1.0, LATE),
            (None, DAYS[2], 1.0, None),
        ]
    assert unaffected_files < list_data_files(fact_table.path)
    assert collect_sorted_rows(
        warehouse.unidentified_visits.read(), "fecha_proceso"
    ) == [(DAYS[4],)]


def test_merge_of_same_batch_leaves_files_unchanged(spark, warehouse):
    warehouse.visit_facts.overwrite(
        create_df(
            spark, VISIT_FACTS, [visit(1, 0), visit(2, 1), visit(2, 1), visit(3, 2)]
        )
    )
    batch_df = create_df(
        spark, CLEAN_VISITS, [visit(1, 0), visit(2, 1), visit(3, 3), visit(None, 4)]
    )
    changed_partitions = []
    loads.merge_visit_facts(
        warehouse, batch_df, before_writing=changed_partitions.append
    )
    files_before_rerun = list_data_files(warehouse.root)
    loads.merge_visit_facts(
        warehouse, batch_df, before_writing=changed_partitions.append
    )
    assert changed_partitions == [set(map(str, DAYS[1:4])), set()]
    assert list_data_files(warehouse.root) == files_before_rerun


@pytest.mark.usefixtures("no_broadcast")
def test_merge_shuffles_full_rows_once_even_with_large_partitions(spark, warehouse):
    null_date = {"fecha_proceso": None}
    existing_rows = [
        visit(key, key % 2) | (null_date if key % 3 == 0 else {}) for key in range(300)
    ] + [visit(None, 0)] * 2
    updated_rows = [visit(key, 1, LATE) for key in range(10)]
    stale_rows = [visit(key, 1, None) for key in range(10, 20)]
    new_rows = [visit(key, 2) for key in range(300, 500)]
    batch_rows = updated_rows + stale_rows + new_rows + existing_rows[20:23]
    warehouse.visit_facts.overwrite(
        create_df(spark, VISIT_FACTS, existing_rows + [visit(1, 0, amount=2.0)] * 2)
    )

    with recorded_shuffles() as count_shuffled_rows, patch.object(
        upsert, "_ROWS_PER_BUCKET", 25, create=True
    ):
        loads.merge_visit_facts(warehouse, create_df(spark, CLEAN_VISITS, batch_rows))
    expected_df = create_df(
        spark, CLEAN_VISITS, updated_rows + existing_rows[10:] + new_rows
    )
    assert collect_sorted_rows(
        warehouse.visit_facts.read(), *CLEAN_VISITS
    ) == collect_sorted_rows(expected_df)
    assert count_shuffled_rows("medico") <= 1.1 * (len(existing_rows) + len(batch_rows))


def test_merge_detects_change_when_value_moves_between_columns(spark, warehouse):
    warehouse.visit_facts.overwrite(
        create_df(spark, VISIT_FACTS, [visit(1, 0, diagnostico="x")])
    )
    batch_df = create_df(spark, CLEAN_VISITS, [visit(1, 0, medico="x")])
    changed_partitions = []
    loads.merge_visit_facts(
        warehouse, batch_df, before_writing=changed_partitions.append
    )
    assert changed_partitions == [{str(DAYS[0])}]
    assert collect_sorted_rows(
        warehouse.visit_facts.read(), "diagnostico", "medico"
    ) == [(None, "x")]


def test_append_retry_after_partial_write_keeps_events_sharing_new_id(spark, warehouse):
    batch_df = create_df(
        spark,
        CLEAN_EVENTS,
        [(7, "1", EARLY, "CLICK", DAYS[0]), (7, "1", LATE, "CLICK", DAYS[1]), {}],
    )
    warehouse.event_facts.overwrite(create_df(spark, warehouse.event_facts.schema, []))
    with stop_at(FileSystem, "move", call=3), pytest.raises(Stopped):
        loads.append_event_facts(warehouse, batch_df)
    for _ in range(2):
        loads.append_event_facts(warehouse, batch_df)
        stored_rows = collect_sorted_rows(
            warehouse.event_facts.read(), "id_evento", "fecha_proceso"
        )
        assert stored_rows == [(7, DAYS[0]), (7, DAYS[1]), (None, None)]


@pytest.mark.parametrize(
    "step", [(ParquetTable, "overwrite"), (TableDirectory, "_move")]
)
def test_repair_saves_each_removed_row_once(spark, warehouse, step):
    rows = [
        visit(1, 0),
        visit(1, 1, LATE),
        visit(1, 1, LATE),
        visit(2, 0),
        visit(None, 0),
        visit(None, 0),
    ]
    warehouse.visit_facts.overwrite(create_df(spark, VISIT_FACTS, rows))
    with stop_at(*step), pytest.raises(Stopped):
        repair.repair_visit_facts(warehouse)
    for _ in range(2):
        repair.repair_visit_facts(warehouse)
        assert collect_sorted_rows(warehouse.visit_facts.read(), "id_atencion") == [
            (1,),
            (2,),
            (None,),
            (None,),
        ]
        removed_df = spark.read.parquet(warehouse.path(repair.REMOVED_ROWS_TABLE))
        assert collect_sorted_rows(removed_df, "id_atencion", "fecha_atencion") == [
            (1, EARLY),
            (1, LATE),
        ]


def test_repair_raises_if_duplicates_remain(spark, warehouse):
    warehouse.visit_facts.overwrite(create_df(spark, VISIT_FACTS, [visit(1, 0)] * 2))
    with patch.object(ParquetTable, "overwrite"), pytest.raises(
        repair.DuplicateVisitsError, match="Visit 1"
    ):
        repair.repair_visit_facts(warehouse)


def test_kpi_merge_overwrites_with_null_total_and_preserves_dates_without_facts(
    spark, warehouse
):
    warehouse.kpis.overwrite(
        create_df(spark, DAILY_BILLING, [(DAYS[0], 1.0), (DAYS[1], 2.0)])
    )
    facts_df = create_df(
        spark, VISIT_FACTS, [visit(1, 1, amount=float("nan")), visit(2, 2, amount=3.0)]
    )
    for run_date in DAYS[:4]:
        kpis.merge_run_date(warehouse, facts_df, run_date)
    assert collect_sorted_rows(warehouse.kpis.read()) == [
        (DAYS[0], 1.0),
        (DAYS[1], None),
        (DAYS[2], 3.0),
    ]


def test_backfill_resumes_without_reprocessing_completed_dates(spark, warehouse):
    def create_facts_df(amount):
        return create_df(
            spark, VISIT_FACTS, [visit(day, day, amount=amount) for day in (0, 2, 4)]
        )

    with stop_at(kpis, "upsert", call=2), pytest.raises(Stopped):
        kpis.backfill(
            warehouse, create_facts_df(1.0), DAYS[0], DAYS[4], days_per_step=2
        )
    completed_dates_df = kpis.backfill(
        warehouse, create_facts_df(2.0), DAYS[0], DAYS[4], days_per_step=2
    )
    assert collect_sorted_rows(completed_dates_df) == list(zip(DAYS, [1, 0, 1, 0, 1]))
    assert collect_sorted_rows(warehouse.kpis.read()) == [
        (DAYS[0], 1.0),
        (DAYS[2], 2.0),
        (DAYS[4], 2.0),
    ]

    kpis.backfill(warehouse, create_facts_df(3.0), DAYS[0], DAYS[4])
    assert collect_sorted_rows(warehouse.kpis.read(), "total_facturado") == [(3.0,)] * 3
