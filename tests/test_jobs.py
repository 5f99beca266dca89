"""End-to-end tests for the jobs and CLI, using files on disk."""

import csv
import json
from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import pytest

from carelake.cleaning import sql as cleaning_sql
from carelake.cli import main
from carelake.plans import cleaning_job, daily_job, delivery_job
from carelake.plans.answering_job import run_answering
from carelake.plans.queries import load_status_page
from carelake.quality import sql as quality_sql
from carelake.retrieval.queries import stored_lexicon
from carelake.schemas import CLEAN_EVENTS
from carelake.sources.documents import read_documents
from carelake.sources.tables import MissingTableError
from carelake.warehouse.tables import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_tables_equal,
    list_data_files,
    create_df,
    collect_sorted_rows,
    run_sql,
    stop_at,
)

RUN_DATE = date(2025, 6, 24)
NO_DELAY = timedelta(0)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    tables = generate_edge_case_tables()
    for name in ("atenciones", "clientes"):
        with open(input_dir / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, list(tables[name][0]), lineterminator="\n", quoting=csv.QUOTE_ALL
            )
            writer.writeheader()
            writer.writerows(tables[name])
    events_json = json.dumps(tables["eventos_app"], indent=1).replace(
        '"fecha_evento"', '"timestamp"'
    )
    (input_dir / "eventos_app.json").write_text(events_json)
    return str(input_dir)


def test_cleaning_rerun_writes_tables_and_report_after_failure(
    spark, data_dirs, delivery, tmp_path
):
    with stop_at(cleaning_job, "write_report"), pytest.raises(Stopped):
        cleaning_job.run_cleaning(spark, delivery, str(tmp_path))
    counters_df = cleaning_job.run_cleaning(spark, delivery, str(tmp_path))

    outputs = {
        cleaning_sql.CLEAN_VISITS: spark.read.parquet(
            f"{tmp_path}/{cleaning_job.CLEANED_VISITS}"
        ),
        cleaning_sql.CLEAN_CUSTOMERS: spark.read.parquet(
            f"{tmp_path}/{cleaning_job.CLEANED_CUSTOMERS}"
        ),
        cleaning_sql.CLEAN_EVENTS: spark.read.parquet(
            f"{tmp_path}/{cleaning_job.CLEANED_EVENTS}"
        ),
        quality_sql.QUALITY_ISSUES: spark.read.parquet(
            f"{tmp_path}/{cleaning_job.QUALITY_ISSUES}"
        ),
        quality_sql.QUALITY_REPORT: spark.read.json(
            f"{tmp_path}/{cleaning_job.QUALITY_REPORT}/details"
        ),
        quality_sql.QUALITY_SUMMARY: spark.read.json(
            f"{tmp_path}/{cleaning_job.QUALITY_REPORT}/summary"
        ),
    }
    for statement, output_df in outputs.items():
        expected = run_sql(data_dirs["awkward"], statement)
        assert_tables_equal(output_df.select(expected.column_names), expected)
    assert collect_sorted_rows(counters_df, "dataset", "rows_in") == [
        ("atenciones", 192),
        ("clientes", 72),
        ("eventos", 144),
    ]


def test_strict_mode_fails_before_writing_output(spark, delivery, tmp_path):
    with pytest.raises(Exception, match="Unreadable time"):
        cleaning_job.run_cleaning(spark, delivery, str(tmp_path), strict=True)
    assert not list_data_files(tmp_path)


def test_event_rules_apply_only_to_fields_that_exist(spark, tmp_path):
    def run_event_cleaning(filename, records):
        (tmp_path / filename).write_text(json.dumps(records))
        return collect_sorted_rows(
            cleaning_job.clean_event_delivery(
                spark, str(tmp_path / filename), str(tmp_path / "out")
            )
        )

    assert run_event_cleaning("none.json", []) == [(sorted(CLEAN_EVENTS), 0, 0, 0, 0)]
    events = [{"timestamp": "2025-06-24", "id_evento": None}, {"extra": 1}]
    assert run_event_cleaning("timed.json", events) == [
        (["extra", "fecha_evento", "fecha_proceso", "id_evento"], 2, 1, 0, 0)
    ]
    assert run_event_cleaning(
        "anonymous.json", [{"id_cliente": "C-7"}, {"id_cliente": 8}]
    ) == [(["id_cliente"], 2, 0, 1, 1)]
    issues_df = spark.read.parquet(f"{tmp_path}/out/{cleaning_job.QUALITY_ISSUES}")
    assert collect_sorted_rows(issues_df, "message") == [
        ("ID N/A (eventos) - Cleaned 'C-7' to '7'",)
    ]


def test_daily_pipeline_retries_failed_stage_and_is_idempotent(
    spark, data_dirs, delivery, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    statement = f"""SELECT fecha_proceso AS fecha, sum(valor_facturado) AS total_facturado
                    FROM ({cleaning_sql.CLEAN_VISITS}) WHERE fecha_proceso = '{RUN_DATE}' GROUP BY ALL"""
    with stop_at(daily_job, "load_visit_facts"):
        for _ in range(2):
            daily_job.run_daily(
                warehouse,
                RUN_DATE,
                delivery,
                f"{tmp_path}/cleaned",
                retry_delay=NO_DELAY,
            )
            assert_tables_equal(
                warehouse.kpis.read(), run_sql(data_dirs["awkward"], statement)
            )


def test_daily_pipeline_fails_after_two_retries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with patch.object(
        daily_job, "run_cleaning", side_effect=Stopped
    ) as mock_cleaning, pytest.raises(Stopped):
        daily_job.run_daily(
            warehouse, RUN_DATE, "unused", "unused", retry_delay=NO_DELAY
        )
    assert mock_cleaning.call_count == 3
    assert not warehouse.staging.exists()


def test_daily_pipeline_forwards_cleaning_options(spark, tmp_path):
    path_args = ["--input", "in", "--cleaned", "out", "--warehouse", str(tmp_path)]
    with patch.object(
        daily_job, "run_cleaning", side_effect=SystemExit
    ) as mock_cleaning, pytest.raises(SystemExit):
        main(
            [
                "daily",
                "--date",
                "2025-06-25",
                *path_args,
                "--strict",
                "--discover-fields",
            ]
        )
    mock_cleaning.assert_called_once_with(spark, "in", "out", True, True)


def test_load_rerun_refreshes_changed_dates_after_post_merge_failure(
    spark, data_dirs, delivery, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    cleaned_dir = f"{tmp_path}/cleaned"
    with stop_at(delivery_job, "upsert"), pytest.raises(Stopped):
        delivery_job.load_delivery(warehouse, delivery, cleaned_dir)
    dates_df = delivery_job.load_delivery(warehouse, delivery, cleaned_dir)
    statement = f"""SELECT fecha_proceso AS fecha, sum(valor_facturado) AS total_facturado
                    FROM ({cleaning_sql.CLEAN_VISITS}) WHERE fecha IS NOT NULL AND id_atencion IS NOT NULL GROUP BY 1"""
    assert_tables_equal(
        dates_df.filter("changed").select(*warehouse.kpis.schema),
        run_sql(data_dirs["awkward"], statement),
    )

    files_before = list_data_files(warehouse.root)
    main(
        [
            "load",
            "--input",
            delivery,
            "--cleaned",
            cleaned_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert list_data_files(warehouse.root) == files_before


def test_cli_builds_and_maintains_warehouse(spark, delivery, tmp_path, capsys):
    cleaned_args = ["--cleaned", f"{tmp_path}/cleaned"]
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    with pytest.raises(MissingTableError):
        main(["kpis", *cleaned_args])
    main(["build", "--input", delivery, *warehouse_args, "--as-of", "2025-06-25"])
    main(
        [
            "daily",
            "--date",
            "2025-06-25",
            "--input",
            delivery,
            *cleaned_args,
            *warehouse_args,
        ]
    )
    main(["merge", *cleaned_args, *warehouse_args])
    main(["repair", *warehouse_args])
    main(["backfill", *warehouse_args, "--first", "2025-06-18", "--last", "2025-06-24"])
    main(["kpis", *cleaned_args])

    assert "promedio_facturado" in capsys.readouterr().out
    kpis_df = Warehouse(spark, warehouse_args[1]).kpis.read()
    assert collect_sorted_rows(kpis_df, "fecha") == [
        (date(2025, 6, day),) for day in (18, 24, 25)
    ]


def test_cli_answers_questions_from_document_directory(
    spark, data_dirs, tmp_path, capsys
):
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "glosario.md").write_text(
        "# Copago\nParte que paga el afiliado.\n\n# Cita\nUna hora fijada."
    )
    options = ["--documents", f"{tmp_path}/docs", "--index", f"{tmp_path}/index"]
    options += ["--lexicon", f"{data_dirs['awkward']}/lexico.parquet"]
    questions = [
        (1, "¿Qué es un copago?", "dominio"),
        (2, "fútbol", "ruido"),
        (3, "zzz", "ruido"),
        (4, " ", None),
    ]
    spark.createDataFrame(
        questions, "id_pregunta bigint, pregunta string, tipo string"
    ).write.parquet(f"{tmp_path}/q")

    main(["index", *options])
    index_files = list_data_files(tmp_path / "index")
    main(
        [
            "answer",
            *options,
            "--questions",
            f"{tmp_path}/q",
            "--output",
            f"{tmp_path}/answers",
        ]
    )
    main(
        [
            "scorecard",
            *options,
            "--questions",
            f"{tmp_path}/q",
            "--output",
            f"{tmp_path}/verdicts",
        ]
    )

    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/answers"), "id_pregunta", "status", "texto"
    ) == [
        (1, "answered", "Copago: Parte que paga el afiliado."),
        (2, "out_of_domain", None),
        (3, "below_threshold", None),
        (4, "no_results", None),
    ]
    assert Counter(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/verdicts"), "passed")
    ) == {(True,): 3}
    assert list_data_files(tmp_path / "index") == index_files
    assert "pass_rate" in capsys.readouterr().out


def test_cli_search_and_answer_work_without_lexicon(spark, tmp_path):
    (tmp_path / "docs").mkdir()
    (tmp_path / "docs" / "faq.md").write_text(
        "El copago lo paga el afiliado.\n\nUna cita es una hora fijada."
    )
    create_df(
        spark, "id_pregunta bigint, pregunta string", [(1, "quién paga el copago")]
    ).write.parquet(f"{tmp_path}/q")
    options = [
        "--documents",
        f"{tmp_path}/docs",
        "--index",
        f"{tmp_path}/index",
        "--questions",
        f"{tmp_path}/q",
    ]
    for command in (["answer"], ["search", "--chunks", "1"]):
        main([*command, *options, "--output", f"{tmp_path}/found"])
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/found"), "texto"
        ) == [("El copago lo paga el afiliado.",)]


def test_answers_questions_about_latest_load_from_status_page(
    spark, data_dirs, delivery, tmp_path
):
    data_dir = data_dirs["awkward"]
    documents_dir = f"{tmp_path}/docs"
    main(
        [
            "clean",
            "--input",
            delivery,
            "--cleaned",
            f"{tmp_path}/cleaned",
            "--discover-fields",
        ]
    )
    main(
        [
            "status-page",
            "--cleaned",
            f"{tmp_path}/cleaned",
            "--documents",
            documents_dir,
        ]
    )
    documents_df = read_documents(spark, documents_dir)
    assert_tables_equal(
        documents_df.drop("encoding"), load_status_page(spark, data_dir)
    )

    questions_df = create_df(
        spark,
        "id_pregunta bigint, pregunta string",
        [(1, "duplicados descartados en la última carga")],
    )
    answers_df = run_answering(
        documents_df,
        questions_df,
        stored_lexicon(spark, data_dir),
        f"{tmp_path}/i",
        f"{tmp_path}/a",
    )
    ((duplicate_count,),) = collect_sorted_rows(
        run_sql(data_dir, quality_sql.QUALITY_SUMMARY), "duplicates_removed"
    )
    assert collect_sorted_rows(answers_df, "texto") == [
        (f"Última carga: * Duplicados descartados: {duplicate_count}",)
    ]
