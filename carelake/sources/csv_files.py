"""Reader for CSV source files with a header row, quotes escaped by doubling, and multiline fields."""

import csv
import io
from collections.abc import Collection
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.functions.text import null_if_missing
from carelake.schemas import RAW_CUSTOMERS, RAW_VISITS, Schema, SchemaError
from carelake.sources.split_files import RecordGrammar, SplitFiles, concat_bytes

# Spark writer options for this CSV dialect.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A field is quoted only if it starts with a quote. Quotes inside an unquoted field are literal characters.
_QUOTED_TEXT = '(?:[^"]|"")*'
_PLAIN_TEXT = '(?:[^",][^,]*)?'
_OPENS_QUOTED_FIELD = f'(?:(?:"{_QUOTED_TEXT}")?{_PLAIN_TEXT},)*"{_QUOTED_TEXT}'
_CONTINUES_QUOTED_FIELD = f'{_QUOTED_TEXT}(?:"{_PLAIN_TEXT},{_OPENS_QUOTED_FIELD})?'
_RECORD_NUMBER_COLUMN = "_record_number"


class _CsvGrammar(RecordGrammar):
    """Line-based record boundary detection. A line starts a record unless it is empty or continues a quoted field."""

    delimiter = "\n"
    restored = r"concat(value, '\n')"

    def layout(self, file: str, prefix: bytes) -> list[str] | None:
        prefix = prefix.lstrip(b"\r\n")
        if not prefix or _matches_pattern(pa.array([prefix]), _OPENS_QUOTED_FIELD)[0]:
            return None
        header, *extra_rows = csv.reader(
            io.StringIO(prefix.decode("utf-8-sig"), newline="")
        )
        if any(extra_rows):
            raise SchemaError(f"The lines of {file} must end in a line feed.")
        return header

    def scan(
        self, lines: pa.Array, starts_in_quotes: bool
    ) -> tuple[np.ndarray, np.ndarray, bool]:
        # Each line either resets the quote state to a known value, or preserves or toggles the previous state.
        leaves_open, keeps_open = (
            np.append(starts_in_quotes, _matches_pattern(lines, pattern))
            for pattern in (_OPENS_QUOTED_FIELD, _CONTINUES_QUOTED_FIELD)
        )
        toggle_parity = np.logical_xor.accumulate(leaves_open & ~keeps_open)
        last_reset = np.maximum.accumulate(
            np.where(leaves_open == keeps_open, np.arange(len(toggle_parity)), 0)
        )
        in_quotes = leaves_open[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity
        return (
            ~in_quotes[:-1] & ~_matches_pattern(lines, r"\r*\n"),
            np.zeros(len(in_quotes), np.int64),
            bool(in_quotes[-1]),
        )


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """Read raw visits from CSV. The processing date is optional and is derived during cleaning if missing."""
    return read_csv(spark, path, RAW_VISITS, optional={"fecha_proceso"})


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read raw customers from CSV."""
    return read_csv(spark, path, RAW_CUSTOMERS)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, optional: Collection[str] = ()
) -> DataFrame:
    """Read a CSV file or a directory of CSV files with an explicit schema.

    Columns are matched by name, and extra columns are appended as strings. Types are not inferred, so identifiers
    keep their leading zeros. Missing-value markers become null; any other value that cannot be cast fails the read.
    If there is no `fila` column, rows are numbered from 1, ordered by file path and then by position in the file.

    Large files are split across tasks, even if they contain multiline fields.
    """
    files = SplitFiles(spark, path, _CsvGrammar())
    for file, header in (files.layouts or {path: []}).items():
        if missing_columns := [
            name for name in schema if name not in {*header, *optional, "fila"}
        ]:
            raise SchemaError(
                f"{file} lacks the required columns {missing_columns}; its header is {header}"
            )
        if len(set(header)) < len(header):
            raise SchemaError(f"{file} names a column twice; its header is {header}")
    names = list(dict.fromkeys(chain.from_iterable(files.layouts.values())))
    raw_schema = StructType([StructField(name, StringType()) for name in names]).add(
        _RECORD_NUMBER_COLUMN, "long"
    )
    typed_columns = [
        _cast_or_fail(name, data_type)
        for name, data_type in schema.items()
        if name in names
    ]
    extra_columns = [
        null_if_missing(name).alias(name) for name in names if name not in schema
    ]
    row_number = [] if "fila" in names else [F.col(_RECORD_NUMBER_COLUMN).alias("fila")]
    return files.parsed(partial(_parse_csv_records, names), raw_schema).select(
        *row_number, *typed_columns, *extra_columns
    )


def _parse_csv_records(
    names: list[str],
    file: str,
    header: list[str],
    texts: pa.Array,
    numbers: np.ndarray,
    _: int,
) -> pa.Table:
    content = b"\n" + concat_bytes(
        texts
    )  # The newline stops Arrow from stripping a BOM from the first field.
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(content),
            arrow_csv.ReadOptions(
                use_threads=False, block_size=len(content), column_names=header
            ),
            arrow_csv.ParseOptions(newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(header, pa.string()), check_utf8=False
            ),
        )
        columns = dict(zip(header, table.columns))
        null_column = pa.nulls(len(table), pa.string())
        return pa.table(
            [*(columns.get(name, null_column) for name in names), numbers],
            [*names, _RECORD_NUMBER_COLUMN],
        )
    except pa.ArrowInvalid as error:
        raise SchemaError(
            f"{file} has a row that does not fit its header: {error}"
        ) from error


def _cast_or_fail(name: str, data_type: str) -> Column:
    value = null_if_missing(name)
    if data_type == "string":
        return value.alias(name)
    cast_error = F.raise_error(
        F.concat(F.lit(f"Column {name} must be {data_type} but holds: "), value)
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast(data_type), cast_error)
    ).alias(name)


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, rf"\A{pattern}\z").to_numpy(
        zero_copy_only=False
    )
