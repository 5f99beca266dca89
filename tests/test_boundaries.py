"""Boundary tests for reports and thresholds, with hand-computed expected results."""

from datetime import date, timedelta

from carelake.analytics.app_activity import purchase_funnel
from carelake.analytics.billing import detect_double_billing
from carelake.analytics.customers import rolling_recurrence
from carelake.analytics.journeys import errors_to_call_center
from carelake.analytics.queries import kpi_restatements
from carelake.quality.queries import quality_report
from carelake.retrieval.answers import Retriever
from carelake.retrieval.terms import Lexicon
from carelake.schemas import EVENT_FACTS, LEXICON, PASSAGES, QUESTIONS, VISIT_FACTS
from tests.support import at, create_df, collect_sorted_rows, write_tables

LATE_NIGHT_TIMESTAMP = at("2025-06-01T23:30")
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def events(spark, rows):
    return create_df(spark, EVENT_FACTS, [(None, *row, None) for row in rows])


def test_double_billing_window_is_sixty_minutes_inclusive(spark):
    timestamps = {
        1: LATE_NIGHT_TIMESTAMP,
        2: LATE_NIGHT_TIMESTAMP + HOUR,
        3: LATE_NIGHT_TIMESTAMP + 2 * HOUR + TICK,
        4: LATE_NIGHT_TIMESTAMP + 2 * HOUR + TICK,
    }
    base_visit = {"id_cliente": 5, "codigo_cups": "A", "valor_facturado": 10.0}
    visits_df = create_df(
        spark,
        VISIT_FACTS,
        [
            base_visit | {"id_atencion": visit_id, "fecha_atencion": ts}
            for visit_id, ts in timestamps.items()
        ],
    )
    assert collect_sorted_rows(
        detect_double_billing(visits_df), "id_atencion", "previous_id", "gap_seconds"
    ) == [(2, 1, 3600), (4, 3, 0)]


def test_call_attribution_window_is_twenty_four_hours_inclusive(spark):
    delays = {1: DAY, 2: DAY + TICK, 3: 0 * TICK, 4: -TICK, 5: -TICK}
    calls = [
        {
            "id_cliente": customer_id,
            "fecha_atencion": LATE_NIGHT_TIMESTAMP + delays[customer_id],
            "canal_ingreso": "CALL_CENTER",
        }
        for customer_id in delays
    ]
    events_df = events(
        spark,
        [
            (customer_id, LATE_NIGHT_TIMESTAMP, "ERROR" if customer_id < 3 else "LOGIN")
            for customer_id in delays
        ],
    )
    result_df = errors_to_call_center(events_df, create_df(spark, VISIT_FACTS, calls))
    assert collect_sorted_rows(result_df) == [
        (date(2025, 6, 1), False, 3, 1, 1 / 3),
        (date(2025, 6, 1), True, 2, 1, 0.5),
    ]


def test_recurrence_window_is_thirty_days_inclusive(spark):
    visits = [(1, 0), (1, 30), (2, 0), (2, 31), (3, 0)]
    rows = [
        {
            "id_atencion": 1,
            "id_cliente": customer_id,
            "fecha_atencion": LATE_NIGHT_TIMESTAMP + days * DAY,
        }
        for customer_id, days in visits
    ]
    assert collect_sorted_rows(rolling_recurrence(create_df(spark, VISIT_FACTS, rows)))[
        -3:
    ] == [
        (date(2025, 6, 30), 3, 0, 0.0),
        (date(2025, 7, 1), 3, 1, 1 / 3),
        (date(2025, 7, 2), 2, 0, 0.0),
    ]


def test_funnel_steps_are_strictly_ordered_within_one_day(spark):
    delays = {
        1: (TICK, TICK),
        2: (0 * TICK, TICK),
        3: (TICK, 0 * TICK),
        4: (TICK, HOUR),
    }
    rows = [
        step
        for customer_id, (click_delay, purchase_delay) in delays.items()
        for step in (
            (customer_id, LATE_NIGHT_TIMESTAMP, "LOGIN"),
            (customer_id, LATE_NIGHT_TIMESTAMP + click_delay, "CLICK"),
            (
                customer_id,
                LATE_NIGHT_TIMESTAMP + click_delay + purchase_delay,
                "COMPRA",
            ),
        )
    ]
    assert collect_sorted_rows(purchase_funnel(events(spark, rows))) == [
        (date(2025, 6, 1), 4, 3, 1, 0.25)
    ]


def test_kpi_restatement_requires_later_timestamp(spark, tmp_path):
    columns = (
        "fila",
        "id_atencion",
        "fecha_atencion",
        "fecha_proceso",
        "valor_facturado",
    )
    first_day = date(2025, 6, 1)
    second_day = date(2025, 6, 2)
    rows = [
        (1, 1, "2025-06-01 08:00:00", first_day, 10.0),
        (2, 2, "2025-06-01 08:00:00", first_day, 5.0),
        (3, 1, "2025-06-01 08:00:01", second_day, 30.0),
        (4, 2, "2025-06-01 08:00:00", second_day, 99.0),
    ]
    data_dir = write_tables(
        tmp_path, {"atenciones": [dict(zip(columns, row)) for row in rows]}
    )
    assert collect_sorted_rows(kpi_restatements(spark, data_dir)) == [
        (first_day, 2, 15.0, 1, 5.0),
        (second_day, 1, 30.0, 1, 30.0),
    ]


def test_quality_report_preserves_order_with_null_customer_id(spark, tmp_path):
    customers = [
        (1, 9, "1.1", None, None),
        (2, None, "2.2", None, None),
        (3, 4, "3.3", None, None),
    ]
    data_dir = write_tables(
        tmp_path, {"clientes": customers, "atenciones": [], "eventos_app": []}
    )
    assert collect_sorted_rows(
        quality_report(spark, data_dir), "entry_no", "message"
    ) == [
        (1, "ID 9 (clientes) - Cleaned '1.1' to '11'"),
        (2, "ID N/A (clientes) - Cleaned '2.2' to '22'"),
        (3, "ID 4 (clientes) - Cleaned '3.3' to '33'"),
    ]


def test_retriever_applies_domain_filter_and_distance_thresholds(spark):
    cases = [
        ("algo", 1.15, "answered", 47),
        ("algo", 1.1500001, "below_threshold", None),
        ("¿copago?", 1.7, "answered", 37),
        ("¿copago?", 1.7000001, "below_threshold", None),
        ("fútbol", 0.0, "out_of_domain", None),
        ("fútbol y copago", 0.0, "answered", 99),
    ]
    knn_matches = [(n, 1, case[1], 1) for n, case in enumerate(cases)]
    knn_matches = create_df(
        spark,
        "id_pregunta bigint, id_fragmento bigint, distance double, knn_rank int",
        knn_matches,
    )
    lexicon_rows = [("copago", "copago", "dominio"), ("futbol", "futbol", "ruido")]
    lexicon = Lexicon.from_table(create_df(spark, LEXICON, lexicon_rows))
    passages_df = create_df(
        spark, PASSAGES, [(1, "manual.md", "El copago se paga en caja.", None, None)]
    )
    questions_df = create_df(
        spark,
        QUESTIONS,
        [{"id_pregunta": n, "pregunta": case[0]} for n, case in enumerate(cases)],
    )
    answers_df = Retriever(passages_df, lexicon, search=lambda *_: knn_matches).answers(
        questions_df
    )
    assert collect_sorted_rows(answers_df, "id_pregunta", "status", "confidence") == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]
