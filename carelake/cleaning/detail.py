"""Validation and flattening of the JSON detail embedded in each visit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.json_objects import (
    is_string_or_null,
    get_member,
    parse_object_members,
    string_value,
)
from carelake.functions.text import is_blank, null_if_missing

DETAIL_FIELDS = ("diagnostico", "medico")

OK = "OK"
EMPTY = "EMPTY"
ERROR_JSON = "ERROR_JSON"
ERROR_VALIDATION = "ERROR_VALIDATION"
ERROR_MARKERS = (ERROR_JSON, ERROR_VALIDATION)

# Fast path: most details contain only the two fields, as strings without escapes. Splitting those on quotes is
# several times faster than parsing them as JSON.
_SIMPLE_DETAIL_PATTERN = (
    r"\A\{"
    + ", ?".join(rf'"{name}": ?"[^"\\\x00-\x1F]*+"' for name in DETAIL_FIELDS)
    + r"\}\z"
)
_QUOTES_PER_FIELD = 4


def flatten_detail(visits_df: DataFrame) -> DataFrame:
    """Flatten `json_detalle` into columns and add its validation `outcome`.

    The outcome is EMPTY if the detail is missing or blank, ERROR_JSON if it is not exactly one JSON object,
    ERROR_VALIDATION if a field is neither a string nor null, and otherwise OK. Invalid rows are kept, with the
    error marker in every detail field.
    """
    json_text = null_if_missing("json_detalle")
    is_simple = F.col("_is_plain")
    members = F.col("_members")
    flagged_df = visits_df.withColumn(
        "_is_plain", F.col("json_detalle").rlike(_SIMPLE_DETAIL_PATTERN)
    )
    parsed_df = flagged_df.withColumn(
        "_members", F.when(~is_simple, parse_object_members(F.col("json_detalle")))
    )
    extracted_df = parsed_df.withColumns(
        {name: get_member(members, name) for name in DETAIL_FIELDS}
    )
    diagnosis, physician = (F.col(name) for name in DETAIL_FIELDS)
    validated_df = extracted_df.withColumn(
        "outcome",
        F.when(is_simple, OK)
        .when(json_text.isNull() | is_blank(json_text), EMPTY)
        .when(members.isNull(), ERROR_JSON)
        .when(is_string_or_null(diagnosis) & is_string_or_null(physician), OK)
        .otherwise(ERROR_VALIDATION),
    )

    def extract_field(position: int, name: str) -> Column:
        up_to_closing_quote = F.substring_index(
            "json_detalle", '"', _QUOTES_PER_FIELD * position
        )
        parsed_value = F.when(has_invalid_detail(), F.col("outcome")).otherwise(
            string_value(F.col(name))
        )
        return F.when(
            is_simple, F.substring_index(up_to_closing_quote, '"', -1)
        ).otherwise(parsed_value)

    fields = {
        name: extract_field(position, name)
        for position, name in enumerate(DETAIL_FIELDS, start=1)
    }
    return validated_df.withColumns(fields).drop("_is_plain", "_members")


def has_invalid_detail() -> Column:
    """Check whether a flattened row's detail has a critical error (ERROR_JSON or ERROR_VALIDATION)."""
    return F.col("outcome").isin(*ERROR_MARKERS)


def is_known(field_name: str) -> Column:
    """Check that a stored detail field is not null, empty or an error marker."""
    return F.expr(
        f"{field_name} IS NOT NULL AND {field_name} NOT IN ('', '{ERROR_JSON}', '{ERROR_VALIDATION}')"
    )
