"""Tests that streaming jobs match their batch results regardless of arrival order or micro-batch replays."""

import json
from datetime import date
from random import Random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from carelake.analytics.sql import APP_SESSIONS, SAME_DAY_JOIN
from carelake.cleaning.sql import CLEAN_EVENTS, CLEAN_VISITS, JSON_VALIDATE_FLATTEN
from carelake.operators import upsert
from carelake.operators.joins import null_safe_join
from carelake.retrieval.queries import stored_retriever
from carelake.retrieval.sql import ANSWER_FROM_INDEX
from carelake.schemas import TABLES
from carelake.streaming import answers, events, journeys, runner, visits
from carelake.streaming.ledger import MicroBatchTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    create_arrow_table,
    assert_tables_equal,
    at,
    list_data_files,
    collect_sorted_rows,
    run_sql,
    count_scanned_rows,
)


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that creates a file stream from the given batches.

    By default, the table's rows are randomly split into three batches, plus one empty batch.
    """

    def make_stream(name, batches=None):
        if batches is None:
            rows = generate_edge_case_tables()[name]
            Random(1).shuffle(rows)
            batches = [rows[0::3], rows[1::3], [], rows[2::3]]
        folder = tmp_path / name
        folder.mkdir(exist_ok=True)
        for batch in batches:
            pq.write_table(
                create_arrow_table(TABLES[name], batch),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )
        return runner.read_parquet_stream(
            spark, str(folder), TABLES[name], files_per_batch=1
        )

    return make_stream


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


def run_with_restart(module, job):
    """Run a job, fail it after its second micro-batch is written but before Spark commits it, then restart it."""

    def run_until_failure(stream_df, output_dir, process, every):
        def process_then_fail(batch_df, batch_id):
            process(batch_df, batch_id)
            if batch_id == 1:
                raise Stopped

        runner.run_batches(stream_df, output_dir, process_then_fail, every)

    with patch.object(module, "run_batches", run_until_failure), pytest.raises(
        Exception, match="Stopped"
    ):
        job()
    return job()


def test_cleaned_events_are_stored_exactly_once(spark, data_dirs, tmp_path, output):
    lines = [
        json.dumps(row).replace('"fecha_evento"', '"timestamp"')
        for row in generate_edge_case_tables()["eventos_app"]
    ]
    (tmp_path / "in").mkdir()
    for idx, batch in enumerate([lines[:60], lines[40:], lines[::7]]):
        (tmp_path / "in" / f"{idx}.json").write_text("\n".join(batch))
    stream_df = runner.read_event_stream(spark, f"{tmp_path}/in", files_per_batch=1)
    result_df = run_with_restart(
        events, lambda: events.store_clean_events(stream_df, output)
    )
    assert_tables_equal(
        result_df,
        run_sql(data_dirs["awkward"], f"SELECT DISTINCT * FROM ({CLEAN_EVENTS})"),
    )


def test_event_stream_handles_extreme_timestamps(spark, tmp_path, output):
    lines = [
        json.dumps({"timestamp": text})
        for text in ("0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00")
    ]
    (tmp_path / "in").mkdir()
    for name in ("first.json", "again.json"):
        (tmp_path / "in" / name).write_text("\n".join(lines))
    result_df = events.store_clean_events(
        runner.read_event_stream(spark, f"{tmp_path}/in", files_per_batch=1), output
    )
    assert collect_sorted_rows(result_df.selectExpr("year(fecha_proceso)")) == [
        (0,),
        (10000,),
    ]


def test_latest_visits_match_batch_result(data_dirs, arriving, output):
    stream_df = arriving("atenciones")
    result_df = run_with_restart(
        visits, lambda: visits.maintain_latest_visits(stream_df, output)
    )
    assert_tables_equal(result_df, run_sql(data_dirs["awkward"], CLEAN_VISITS))


def test_daily_totals_match_batch_result(data_dirs, arriving, output):
    stream_df = arriving("atenciones")
    result_df = run_with_restart(
        visits, lambda: visits.maintain_daily_totals(stream_df, output)
    )
    statement = f"""SELECT fecha_proceso AS fecha, count(*) AS total_atenciones, sum(valor_facturado) AS total_facturado
                    FROM ({CLEAN_VISITS}) WHERE fecha_proceso IS NOT NULL GROUP BY ALL"""
    assert_tables_equal(result_df, run_sql(data_dirs["awkward"], statement))


def test_corrections_retract_any_amount_and_remove_empty_dates(arriving, output):
    def make_row(row_number, visit_id, day, amount):
        timestamp = at(f"2025-06-0{day}T10:00")
        date_fields = {
            "fecha_atencion": timestamp.isoformat(),
            "fecha_proceso": timestamp.date(),
        }
        return {
            "fila": row_number,
            "id_atencion": visit_id,
            "valor_facturado": amount,
        } | date_fields

    initial_batch = [
        make_row(1, 1, 1, 5.0),
        make_row(2, 2, 2, float("inf")),
        make_row(3, 3, 2, 0.25),
    ]
    visits.maintain_daily_totals(arriving("atenciones", [initial_batch]), output)
    result_df = visits.maintain_daily_totals(
        arriving("atenciones", [[make_row(4, 1, 3, None), make_row(5, 2, 3, None)]]),
        output,
    )
    assert [(day.day, *totals) for day, *totals in collect_sorted_rows(result_df)] == [
        (2, 1, 0.25),
        (3, 2, None),
    ]


@pytest.mark.parametrize(
    ("job", "module", "history"),
    [
        (visits.maintain_latest_visits, upsert, "/visits/"),
        (visits.maintain_daily_totals, visits, "/bookings"),
    ],
)
def test_rows_scanned_per_batch_do_not_grow_with_history(
    arriving, output, job, module, history
):
    def make_batch(day):
        ids = range(20 * day - 2, 20 * day + 20)
        return [
            {
                "fila": -100 * day + n,
                "id_atencion": n,
                "fecha_proceso": date(2025, 6, day),
            }
            for n in ids
        ]

    def spy_on_join(left_df, right_df, on, how="inner"):
        if how != "left_anti" and any(history in file for file in left_df.inputFiles()):
            scanned_row_counts.append(count_scanned_rows(left_df))
        return null_safe_join(left_df, right_df, on, how)

    scanned_row_counts = []
    with patch.object(module, "null_safe_join", spy_on_join):
        for day in range(1, 9):
            job(arriving("atenciones", [make_batch(day)]), output)
    # Only the previous day is scanned: 22 visits, plus 2 reversal entries for the bookings table.
    assert scanned_row_counts == [22, *[24 if module is visits else 22] * 6]


def test_micro_batch_table_compacts_files_and_is_idempotent_on_replay(spark, tmp_path):
    table = MicroBatchTable(
        spark, f"{tmp_path}/ledger", {"id": "bigint"}, ("id",), fan_in=3
    )
    for batch_id in sorted([*range(30), 9, 27]):
        previous_df = table.before(batch_id)
        table.record(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert (
        collect_sorted_rows(previous_df) == [(n,) for n in range(29)]
        and len(previous_df.inputFiles()) == 3
    )
    assert len(list_data_files(f"{table.path}.segments")) == 1
    assert table.read().count() == 30


def test_event_stream_fails_on_trailing_json_content(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "two.json").write_text('{"id_evento": 1}{"id_evento": 2}')
    with pytest.raises(Exception, match="two.json"):
        events.store_clean_events(
            runner.read_event_stream(spark, f"{tmp_path}/in"), output
        )


def test_quality_counters_and_critical_rows_match_batch_result(
    spark, data_dirs, arriving, output
):
    stream_df = arriving("atenciones")
    counters_df = run_with_restart(
        visits, lambda: visits.monitor_quality(stream_df, output)
    )
    statement = f"SELECT fila, outcome FROM ({JSON_VALIDATE_FLATTEN}) WHERE outcome LIKE 'ERROR%'"
    expected_errors = run_sql(data_dirs["awkward"], statement)
    assert_tables_equal(
        spark.read.parquet(f"{output}/critical_rows").select("fila", "outcome"),
        expected_errors,
    )
    assert collect_sorted_rows(
        counters_df.selectExpr("sum(rows_seen)", "sum(json_errors + validation_errors)")
    ) == [(192, len(expected_errors))]


def test_late_events_raise_and_clear_alerts(arriving, output):
    def ingest_events(ids, event_type):
        batch = [
            {
                "id_evento": n,
                "fecha_evento": at("2025-06-24T10:59:59"),
                "tipo_evento": event_type,
            }
            for n in ids
        ]
        hourly_df = events.monitor_error_surges(
            arriving("fct_eventos_app", [[*batch, {}]]), output
        )
        return collect_sorted_rows(
            hourly_df, "hour_start", "event_count", "errors", "alert"
        )

    hour_start = at("2025-06-24T10:00")
    assert ingest_events(range(3), "ERROR") == [(hour_start, 3, 3, False)]
    assert ingest_events(range(7), None) == [(hour_start, 10, 3, True)]
    assert ingest_events(range(8), None) == [(hour_start, 11, 3, False)]


def test_sessions_match_batch_result(data_dirs, arriving, output):
    stream_df = arriving("fct_eventos_app")
    result_df = run_with_restart(
        events, lambda: events.maintain_sessions(stream_df, output)
    )
    assert_tables_equal(result_df, run_sql(data_dirs["awkward"], APP_SESSIONS))


def test_late_event_merges_sessions_across_midnight(arriving, output):
    start_ts = at("2025-06-23T23:30")
    midnight_ts = at("2025-06-24T00:00")
    end_ts = at("2025-06-24T00:30")

    def ingest_events(*timestamps):
        stream_df = arriving(
            "fct_eventos_app",
            [[{"id_cliente": 1, "fecha_evento": ts} for ts in timestamps]],
        )
        return collect_sorted_rows(
            events.maintain_sessions(stream_df, output),
            "session_start",
            "session_end",
            "event_count",
        )

    assert ingest_events(start_ts, end_ts) == [
        (start_ts, start_ts, 1),
        (end_ts, end_ts, 1),
    ]
    assert ingest_events(midnight_ts, end_ts) == [(start_ts, end_ts, 3)]


def test_same_day_pairs_match_batch_result(data_dirs, arriving, output):
    input_streams = arriving("fct_atenciones"), arriving("fct_eventos_app")
    result_df = run_with_restart(
        journeys, lambda: journeys.maintain_same_day_pairs(*input_streams, output)
    )
    assert_tables_equal(result_df, run_sql(data_dirs["awkward"], SAME_DAY_JOIN))


def test_answers_match_batch_result(spark, data_dirs, arriving, output):
    stream_df = arriving("preguntas_prueba")
    retriever = stored_retriever(spark, data_dirs["awkward"])
    result_df = run_with_restart(
        answers, lambda: answers.answer_question_stream(stream_df, retriever, output)
    )
    assert_tables_equal(result_df, run_sql(data_dirs["awkward"], ANSWER_FROM_INDEX))
