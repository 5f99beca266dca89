"""Reader for raw app events stored as a JSON array or as JSON Lines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carelake.functions.text import quoted as quoted_name
from carelake.schemas import Schema
from carelake.sources.split_files import RecordGrammar, SplitFiles, concat_bytes

# Source schema of an app event. The timestamp field is renamed to fecha_evento in downstream tables.
EVENT_RECORD: Schema = {
    "id_evento": "bigint",
    "id_cliente": "string",
    "timestamp": "string",
    "tipo_evento": "string",
}

_WHITESPACE = r"[ \t\r\n]*"
# Maps the prefix before a file's first record to regexes for (separator between records, suffix after the last).
_SEPARATORS = {"": (r"[ \t]*[\r\n]", ""), "[": (_WHITESPACE + ",", _WHITESPACE + r"\]")}
_EMPTY_ARRAY = "[]"
_NON_STRUCTURAL_BYTES = bytes(set(range(256)) - set(b'"[]{}'))
_CORRUPT_RECORD_COLUMN = "_corrupt_record"


class NotJsonError(ValueError):
    """Raised when an input file is neither a JSON array of objects nor JSON Lines."""


class _JsonGrammar(RecordGrammar):
    """Tokenizes on opening braces, so even a single-line array is read in parallel with bounded memory."""

    delimiter = "{"
    restored = "concat('{', value)"

    def layout(self, file: str, header: bytes) -> list[str]:
        return [
            header[1:]
            .translate(None, b" \t\r\n")[: len(_EMPTY_ARRAY) + 1]
            .decode(errors="replace")
        ]

    def scan(
        self, tokens: pa.Array, quoted: bool
    ) -> tuple[np.ndarray, np.ndarray, bool]:
        symbols, in_string, depths = _scan_json_structure(concat_bytes(tokens), quoted)
        brace_indices = np.flatnonzero(symbols == ord("{"))
        return (
            ~in_string[brace_indices],
            depths[np.append(brace_indices, len(symbols))],
            bool(in_string[-1]),
        )


def read_events(
    spark: SparkSession, path: str, discover_fields: bool = False
) -> DataFrame:
    """Read events from a file or directory. Customer IDs are read as strings, even if written as JSON numbers.

    By default, the declared fields are read and missing keys become null. With `discover_fields`, an extra pass
    selects exactly the fields present in the files, falling back to the declared fields if there are none. Undeclared
    fields are read as strings. A malformed record, or any content outside the array or JSON lines, fails the read with
    an error that names the file.
    """
    files = SplitFiles(spark, path, _JsonGrammar())
    for file, (prefix,) in files.layouts.items():
        if prefix not in (*_SEPARATORS, _EMPTY_ARRAY):
            raise NotJsonError(f"{file} is not JSON records: it starts with {prefix!r}")
    records_df = files.parsed(_validate_records, "file string, record string")
    keys = (
        records_df.select(F.explode(F.json_object_keys("record"))).distinct().collect()
        if discover_fields
        else []
    )
    return parse_events(
        records_df, sorted(key for (key,) in keys) or list(EVENT_RECORD)
    )


def parse_events(records_df: DataFrame, fields: list[str]) -> DataFrame:
    """Parse `fields` from the `record` column. Malformed JSON or a non-numeric event ID fails, naming the `file`."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*fields, _CORRUPT_RECORD_COLUMN)]
    )
    options = {
        "allowSingleQuotes": "false",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    parsed_df = records_df.withColumn(
        "event", F.from_json("record", string_schema, options)
    )
    parse_error = F.raise_error(
        F.expr("concat(file, ' holds a malformed event: ', left(record, 200))")
    )

    def extract_field(name: str) -> Column:
        raw_value = F.col(f"event.{quoted_name(name)}")
        value = raw_value.try_cast(EVENT_RECORD.get(name, "string"))
        is_malformed = F.col(f"event.{_CORRUPT_RECORD_COLUMN}").isNotNull() | (
            raw_value.isNotNull() & value.isNull()
        )
        return (
            F.when(is_malformed, parse_error)
            .otherwise(value)
            .alias("fecha_evento" if name == "timestamp" else name)
        )

    return parsed_df.select(*map(extract_field, fields))


def _scan_json_structure(
    text: bytes, quoted: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the quotes and brackets, the in-string state after each, and the depth before each and after the last."""
    unescaped = text.replace(b"\\\\", b"").replace(b'\\"', b"")
    symbols = np.frombuffer(unescaped.translate(None, _NON_STRUCTURAL_BYTES), np.uint8)
    in_string = np.logical_xor.accumulate(symbols == ord('"')) ^ quoted
    depth_deltas = np.zeros(256, np.int8)
    depth_deltas[list(b"[{")], depth_deltas[list(b"]}")] = 1, -1
    return (
        symbols,
        in_string,
        np.append(0, np.cumsum(depth_deltas[symbols] * ~in_string)),
    )


def _validate_records(
    file: str, layout: list[str], texts: pa.Array, numbers: np.ndarray, last: int
) -> pa.Table:
    """Check that each text is exactly one object plus its separator, since Spark's parser ignores trailing content."""
    _, _, depths = _scan_json_structure(concat_bytes(texts), quoted=False)
    is_valid = layout[0] in _SEPARATORS and np.count_nonzero(
        (depths[:-1] == 1) & (depths[1:] == 0)
    ) == len(texts)
    for separator, mask in zip(
        _SEPARATORS.get(layout[0], ()), (numbers < last, numbers == last)
    ):
        is_valid &= not pc.match_substring_regex(
            texts.filter(mask), rf"\}}{separator}{_WHITESPACE}\z"
        ).false_count
    if not is_valid:
        raise NotJsonError(
            f"{file} is not JSON: it is cut short, or has other text between or after its records"
        )
    return pa.table(
        {"file": pa.repeat(file, len(texts)), "record": texts.view(pa.string())}
    )
