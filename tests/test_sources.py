"""Tests for source file readers and recovery from interrupted table writes. All file contents are synthetic."""

import csv
import gzip
import json
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.cleaning.visits import clean_visits
from carelake.schemas import CLEAN_VISITS, RAW_VISITS, SchemaError
from carelake.session import run_concurrently
from carelake.sources.csv_files import read_customers, read_visits
from carelake.sources.documents import read_documents
from carelake.sources.filesystem import FileSystem
from carelake.sources.json_files import NotJsonError, read_events
from carelake.sources.key_ranges import build_key_range_predicate
from carelake.sources.parquet_table import ParquetTable
from carelake.sources.publishing import TableDirectory
from carelake.sources.scratch import materialize, new_scratch_path, scratch_scope
from carelake.sources.tables import MissingTableError, read_required_table
from tests.support import (
    Stopped,
    list_data_files,
    create_df,
    collect_sorted_rows,
    stop_at,
)

MONDAY = date(2025, 6, 23)
TUESDAY = date(2025, 6, 24)


def write_csv(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_matches_columns_by_name_and_preserves_values(
    spark, tmp_path, line_end
):
    cities = [
        " padded ",
        "   ",
        'a "b", c',
        "line\nbreak",
        "back\\slash\\",
        '\\"',
        '"',
        " null",
        "#1",
        "x" * 50_000,
    ]
    rows = [
        [city, "007", "nota", customer_id, "NA"]
        for customer_id, city in enumerate(cities)
    ]
    path = write_csv(
        tmp_path / "c.csv",
        [["ciudad", "documento", "a.b", "id_cliente", "segmento"], *rows],
        line_end,
    )
    customers_df = read_customers(spark, path)
    assert customers_df.columns == [
        "fila",
        "id_cliente",
        "documento",
        "segmento",
        "ciudad",
        "a.b",
    ]
    assert collect_sorted_rows(customers_df) == [
        (n + 1, n, "007", None, city, "nota") for n, city in enumerate(cities)
    ]


def test_csv_reader_strips_bom_from_header(spark, tmp_path):
    (tmp_path / "c.csv").write_text(
        "id_cliente,documento,segmento,ciudad\n5,01,x,Añil\n", encoding="utf-8-sig"
    )
    assert collect_sorted_rows(read_customers(spark, str(tmp_path))) == [
        (1, 5, "01", "x", "Añil")
    ]


def test_row_number_and_processing_date_are_optional_in_visit_csv(spark, tmp_path):
    header = [name for name in RAW_VISITS if name not in ("fila", "fecha_proceso")] + [
        "sede"
    ]
    rows = [
        [1, 5, "", "2025-06-23T23:00:00-05:00", "NaN", "", "", "", "", site]
        for site in ("first", "second")
    ]
    cleaned_df = clean_visits(
        read_visits(spark, write_csv(tmp_path / "v.csv", [header, *rows]))
    )
    assert set(cleaned_df.columns) == {*CLEAN_VISITS, "sede"}
    assert collect_sorted_rows(
        cleaned_df, "fecha_proceso", "valor_facturado", "sede"
    ) == [(TUESDAY, None, "first")]


def test_invalid_csv_raises_descriptive_errors(spark, tmp_path):
    header = ["id_cliente", "documento", "segmento", "ciudad"]
    with pytest.raises(SchemaError, match="lacks the required columns.*ciudad"):
        read_customers(spark, write_csv(tmp_path / "short.csv", [header[:3]]))
    with pytest.raises(Exception, match="id_cliente must be bigint but holds: seven"):
        read_customers(
            spark, write_csv(tmp_path / "typed.csv", [header, ["seven", "", "", ""]])
        ).collect()
    with pytest.raises(Exception, match="cut.csv"):
        read_customers(
            spark, write_csv(tmp_path / "cut.csv", [header, [7, "01"]])
        ).collect()


def test_csv_reader_unions_files_by_column_name(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        [
            ["fila", "id_cliente", "documento", "segmento", "ciudad"],
            [1, 5, "01", "x", "A"],
        ],
    )
    write_csv(
        tmp_path / "b.csv",
        [
            ["ciudad", "zona", "segmento", "documento", "id_cliente", "fila"],
            list("Bzy261"),
        ],
    )
    assert collect_sorted_rows(read_customers(spark, str(tmp_path))) == [
        (1, 5, "01", "x", "A", None),
        (1, 6, "2", "y", "B", "z"),
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_multiline_csv_file_is_split_across_partitions(spark, tmp_path):
    rng = Random(0)
    cities = [
        "x" + "".join(rng.choices(['"', ",", "\n", "\r\n", "\n1,2,3,", "ñ"], k=9))
        for _ in range(400)
    ]
    cities[200] = "a cell that covers whole splits\n7,8,9,10\n" * 120
    rows = [[customer_id, "01", "x", city] for customer_id, city in enumerate(cities)]
    path = write_csv(
        tmp_path / "c.csv",
        [["id_cliente", "documento", "segmento", "ciudad"], [], *rows],
    )
    csv_with_unescaped_quotes = (
        (tmp_path / "c.csv").read_bytes().replace(b"0,01,x", b'0,01,5" x')
    )
    (tmp_path / "c.csv").write_bytes(csv_with_unescaped_quotes)
    customers_df = read_customers(spark, path)
    assert customers_df.select(F.spark_partition_id()).distinct().count() > 8
    assert collect_sorted_rows(customers_df, "fila", "id_cliente", "ciudad") == [
        (n + 1, n, city) for n, city in enumerate(cities)
    ]


def test_wide_csv_header_is_not_truncated(spark, tmp_path):
    header = [
        *(f"a_rather_long_extra_name_{n}" for n in range(806)),
        "id_cliente",
        "documento",
        "segmento",
        "ciudad",
    ]
    customers_df = read_customers(
        spark, write_csv(tmp_path / "wide.csv", [header, range(810)])
    )
    assert len(customers_df.columns) == 811
    assert collect_sorted_rows(customers_df.select("ciudad", header[805])) == [
        ("809", "805")
    ]


@pytest.mark.parametrize("larger", ["part1.csv", "part2.csv"])
def test_deduplication_breaks_ties_by_file_order_regardless_of_size(
    spark, tmp_path, larger
):
    for name, amount in (("part1.csv", 100), ("part2.csv", 200)):
        rows = [
            [key, 5, "", "2025-06-23", "", amount, "", "", "", ""]
            for key in range(6 if name == larger else 1)
        ]
        write_csv(tmp_path / name, [list(RAW_VISITS)[1:], *reversed(rows)])
    assert collect_sorted_rows(
        clean_visits(read_visits(spark, str(tmp_path))),
        "id_atencion",
        "valor_facturado",
    )[0] == (0, 100)


@pytest.mark.usefixtures("tiny_splits")
def test_json_array_is_split_across_partitions(spark, tmp_path):
    rng = Random(0)
    event_types = ["".join(rng.choices('"\\{}[],\nñ', k=6)) for _ in range(150)]
    event_types[70] = '},{"id_evento": 0' * 300
    records = [
        {"id_evento": n, "nested": [{"a": {}}] * (n % 3), "tipo_evento": event_type}
        for n, event_type in enumerate(event_types)
    ]
    records[90]["nested"] = [{"id_evento": 0}] * 300
    (tmp_path / "one line.json").write_text(json.dumps(records))
    (tmp_path / "padded.json").write_text(
        " " * 20_000 + json.dumps(records[:30], indent=1)
    )
    events_df = read_events(spark, str(tmp_path))
    assert events_df.select(F.spark_partition_id()).distinct().count() > 8
    assert collect_sorted_rows(events_df, "id_evento", "tipo_evento") == sorted(
        [*enumerate(event_types), *enumerate(event_types[:30])]
    )


def test_json_array_and_json_lines_formats_are_detected_from_content(spark, tmp_path):
    records = [
        {
            "id_evento": 1,
            "id_cliente": 123456789012345678,
            "timestamp": "2025-06-24",
            "tipo_evento": "N/A",
        },
        {"id_evento": 2, "id_cliente": " 007", "tipo_evento": None},
    ]
    lines = "".join(json.dumps(record) + "\n" for record in records)
    (tmp_path / "año [1] 100%.json").write_text("\n " + json.dumps(records, indent=2))
    (tmp_path / "one line.json").write_text(json.dumps(records))
    (tmp_path / "lines.json").write_text(lines)
    (tmp_path / "named.jsonl.gz").write_bytes(gzip.compress(lines.encode()))
    (tmp_path / "none.json").write_text("[]")
    expected = [(1, "123456789012345678", "2025-06-24", "N/A")] * 4 + [
        (2, " 007", None, None)
    ] * 4
    assert collect_sorted_rows(read_events(spark, str(tmp_path))) == expected


def test_non_json_file_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "table.json").write_text("id_evento,id_cliente\n1,2\n")
    with pytest.raises(NotJsonError, match="table.json is not JSON"):
        read_events(spark, str(tmp_path))


@pytest.mark.parametrize(
    "content",
    [
        '[{"id_evento": 1},\n{"id_ev',
        '{"id_evento": 1}\n{"id_ev',
        '[{"id_evento": 1}',
        '[{"id_evento": 1}][{"id_evento": 2}, {"id_evento": 3}]',
        '[{"id_evento": 1}, 2]',
        '{"id_evento": 1}{"id_evento": 2}',
        "[] this is not json",
        '[] {"id_evento": 1}',
        '{"id_evento": 3} junk',
        '{"id_evento": 3} [junk}',
        '{"id_evento": "three"}',
        "{'id_evento': 3}",
    ],
)
def test_json_reader_rejects_malformed_or_trailing_content(spark, tmp_path, content):
    (tmp_path / "cut.json").write_text(content)
    with pytest.raises(Exception, match="cut.json"):
        read_events(spark, str(tmp_path)).collect()


def test_read_documents_loads_markdown_files_from_directory(spark, tmp_path):
    for folder in ("retirados", "v=1", "folder.md"):
        (tmp_path / folder).mkdir()
    files = {
        "guía 100%.md": "\N{BYTE ORDER MARK}año\r\nb\rc".encode(),
        "latin.md": "año".encode("latin-1"),
        **dict.fromkeys(
            [".hidden.md", "notes.txt", "UPPER.MD", "retirados/old.md"], b"skipped"
        ),
        **dict.fromkeys(["v=1/old.md", "folder.md/inner.md"], b"skipped"),
        "empty.md": b"",
        "_faq.md": b"kept",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("guía 100%.md", "utf-8", "\N{BYTE ORDER MARK}año\nb\nc"),
        ("latin.md", "latin-1", "año"),
    ]
    assert collect_sorted_rows(read_documents(spark, str(tmp_path))) == [
        ("_faq.md", "utf-8", "kept"),
        *expected,
    ]


def test_missing_and_incomplete_tables_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    (tmp_path / "aborted").mkdir()
    # Simulate the partial output of a failed job whose committer publishes files on task commit.
    (tmp_path / "partial").mkdir()
    pq.write_table(
        spark.range(3).toArrow(), tmp_path / "partial" / "part-00000.parquet"
    )
    for name in ("absent", "unfinished", "aborted", "partial"):
        with pytest.raises(MissingTableError, match=name):
            read_required_table(spark, str(tmp_path / name))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        files = scoped_df.inputFiles()
    assert files
    assert not any(FileSystem(spark, file).exists(file) for file in files)
    assert outer_df.count() == 3


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), {"day": "date", "n": "int"}, "day", ("n",)
    )
    table.overwrite(
        create_df(
            spark,
            table.schema,
            [(MONDAY, 3), (MONDAY, 1), (MONDAY, 2), (TUESDAY, 4), (None, 5)],
        )
    )
    return table


def test_tables_are_partitioned_and_clustered(table):
    (monday_file,) = list_data_files(f"{table.path}/day={MONDAY}")
    assert pq.ParquetFile(monday_file).read()["n"].to_pylist() == [1, 2, 3]


def test_schema_mismatch_leaves_table_unchanged(spark, table):
    with pytest.raises(
        SchemaError,
        match="day should be date but is absent; n should be int but is string",
    ):
        table.overwrite(create_df(spark, "n string", [("1",)]))
    assert table.read().count() == 5


def test_rewrite_replaces_only_listed_partitions(table):
    monday_files = list_data_files(f"{table.path}/day={MONDAY}")
    table.rewrite(
        table.read().filter("n = 5").withColumn("day", F.lit(TUESDAY)), [TUESDAY, None]
    )
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, 1),
        (MONDAY, 2),
        (MONDAY, 3),
        (TUESDAY, 5),
    ]
    assert monday_files < list_data_files(table.path)
    assert not list_data_files(f"{table.path}.changes")


@pytest.mark.parametrize("moves", range(1, 6))
def test_interrupted_rewrite_recovers_without_data_loss(spark, table, moves):
    with stop_at(FileSystem, "move", call=moves), pytest.raises(Stopped):
        table.rewrite(
            table.read().withColumn("n", -F.col("n")), [MONDAY, TUESDAY, None]
        )
    if moves > 1:
        with pytest.raises(MissingTableError):
            read_required_table(spark, table.path)
    assert collect_sorted_rows(table.read(), "n") == [(-5,), (-4,), (-3,), (-2,), (-1,)]


def test_failed_overwrite_preserves_existing_data(table):
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            table.read().withColumn("n", F.expr("int(raise_error('lost'))"))
        )
    assert table.read().count() == 5


def test_overwrite_backs_up_files_from_external_writers(spark, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/table", {"id": "bigint"})
    spark.range(3).write.parquet(table.path)
    original_files = {file.name for file in list_data_files(table.path)}
    for num_rows in (1, 2):
        table.overwrite(spark.range(num_rows))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert {
        file.name for file in list_data_files(f"{table.path}.changes")
    } == original_files


def test_key_range_predicate_covers_all_keys_and_excludes_largest_gaps(spark):
    keys = [-(2**63), 5, 7, 1000, 1001, 2**63 - 1, None]
    predicate = build_key_range_predicate(
        create_df(spark, "id bigint", list(zip(keys))).repartition(3),
        "id",
        max_ranges=4,
    )
    candidates_df = create_df(spark, "id bigint", list(zip([*keys, 0, 6, 500, 1002])))
    assert {key for (key,) in collect_sorted_rows(candidates_df.filter(predicate))} == {
        *keys,
        6,
    }


def test_interrupted_append_is_applied_exactly_once(spark, table):
    with stop_at(FileSystem, "move", call=2), pytest.raises(Stopped):
        table.append(
            create_df(spark, table.schema, [(MONDAY, 6), (TUESDAY, 7), (None, 8)])
        )
    assert collect_sorted_rows(table.read(), "n") == [(n,) for n in range(1, 9)]


def test_failed_external_overwrite_is_not_read_as_empty_table(spark, table):
    with pytest.raises(Exception, match="lost"):
        failing_df = spark.range(1).selectExpr(
            "date(NULL) AS day", "int(raise_error('lost')) AS n"
        )
        failing_df.write.mode("overwrite").partitionBy("day").parquet(table.path)
    with pytest.raises(MissingTableError, match="did not finish"):
        table.read()


def test_overwrite_supersedes_pending_change(spark, table):
    with stop_at(TableDirectory, "_move"), pytest.raises(Stopped):
        table.overwrite(table.read())
    table.overwrite(create_df(spark, table.schema, [(MONDAY, 9)]))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 9)]
