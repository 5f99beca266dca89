"""Shared test helpers for building small tables, running DuckDB queries and comparing results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.schemas import TABLES, Schema, to_ddl


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise Stopped instead of running on invocation number `call` (1-based)."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise Stopped(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure):
        yield


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string and set its time zone to UTC."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: Schema | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_arrow_table(
    schema: Schema | str, rows: list[dict] | list[tuple]
) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Missing dict keys become nulls. Requires an active SparkSession."""
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLES[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], texts: list[str | None]
) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    df = create_df(spark, "place bigint, text string", list(enumerate(texts)))
    return [
        value
        for _, value in collect_sorted_rows(
            df.select("place", expression(F.col("text")))
        )
    ]


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the scan's output row count after data skipping. Assumes the query has a single scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def recorded_shuffles() -> Iterator[Callable[[str], int]]:
    """Yield a function that counts shuffled rows containing a given column, across all Parquet writes in the block."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        df = writer._df.select("*")
        df.toArrow()
        nodes = [df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            node_type, children = node.getClass().getSimpleName(), node.children()
            nodes += [children.apply(index) for index in range(children.size())]
            if node_type == "AdaptiveSparkPlanExec":
                nodes.append(node.executedPlan())
            elif node_type.endswith("QueryStageExec"):
                nodes.append(node.plan())
            elif node_type == "ShuffleExchangeExec":
                shuffles.append(
                    (
                        node.schema().catalogString(),
                        node.metrics().apply("shuffleRecordsWritten").value(),
                    )
                )
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield lambda column: sum(
            row_count for schema, row_count in shuffles if f"{column}:" in schema
        )


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a canonical sort order, optionally selecting only `columns`."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance, as summation order can vary."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows} rows"


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted and type(found) is type(wanted)


def _sort_key(row: tuple) -> tuple:
    def to_comparable(value: object) -> tuple:
        if value is None or value != value:
            return (1, repr(value))
        if isinstance(value, float):
            return (0, float(f"{value:.7g}"))
        return (0, repr(value) if isinstance(value, list | dict) else value)

    return tuple(map(to_comparable, row))
