"""Recovery of fields from malformed JSON details. Missing or truncated values are never imputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.cleaning.detail import DETAIL_FIELDS, ERROR_JSON, flatten_detail
from carelake.functions.json_objects import (
    is_string_or_null,
    get_member,
    parse_object_members,
    string_value,
)
from carelake.functions.text import strip

UNRECOVERABLE = "unrecoverable"

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def recover_details(raw_visits_df: DataFrame) -> DataFrame:
    """For each malformed detail, return the first `repair` that makes it valid on its own and the recovered fields."""
    malformed_df = flatten_detail(raw_visits_df).filter(F.col("outcome") == ERROR_JSON)
    trimmed_df = malformed_df.select(
        "fila", "id_atencion", strip("json_detalle").alias("text")
    )
    repairs = _build_repair_candidates(F.col("text"))
    attempts = F.zip_with(
        F.lit(list(repairs)),
        F.array(*repairs.values()),
        lambda name, text: F.struct(
            name.alias("repair"), parse_object_members(text).alias("members")
        ),
    )
    first_valid = F.get(
        F.filter(attempts, lambda attempt: _is_valid(attempt["members"])), 0
    )
    return trimmed_df.withColumn("first", first_valid).select(
        "fila",
        "id_atencion",
        F.coalesce("first.repair", F.lit(UNRECOVERABLE)).alias("repair"),
        *(
            string_value(get_member(F.col("first.members"), name)).alias(name)
            for name in DETAIL_FIELDS
        ),
    )


def _build_repair_candidates(text: Column) -> dict[str, Column]:
    """Map each repair name to the repaired text, in priority order."""
    decoded = string_value(
        get_member(
            parse_object_members(F.concat(F.lit('{"text":'), text, F.lit("}"))), "text"
        )
    )
    array_contents = F.regexp_extract(text, r"(?s)\A\[(.*)\]\z", 1)
    return {
        "trailing_text": _extract_leading_object(text),
        "wrapped": F.when(
            text.rlike(rf"\A{_JSON_STRING_PATTERN}\z"), decoded
        ).otherwise(array_contents),
        "unclosed": F.concat(text, F.lit("}")),
        "trailing_comma": F.regexp_replace(text, r",(?=[ \t\n\r]*+\}\z)", ""),
        "single_quotes": F.translate(text, "'", '"'),
    }


def _extract_leading_object(text: Column) -> Column:
    """Return the prefix that ends where the braces first balance, ignoring braces inside strings."""

    def consume_token(state: Column, token: Column) -> Column:
        delta = F.when(token == "{", 1).when(token == "}", -1).otherwise(0)
        updated = F.struct(
            (state["depth"] + delta).alias("depth"),
            (state["length"] + F.length(token)).alias("length"),
        )
        return F.when((state["depth"] > 0) | (state["length"] == 0), updated).otherwise(
            state
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?s){_JSON_STRING_PATTERN}|[^"{{}}]++|.'), 0
    )
    return F.left(
        text,
        F.aggregate(tokens, F.expr("struct(0 AS depth, 0 AS length)"), consume_token)[
            "length"
        ],
    )


def _is_valid(members: Column) -> Column:
    is_valid_diagnosis, is_valid_physician = (
        is_string_or_null(get_member(members, name)) for name in DETAIL_FIELDS
    )
    return members.isNotNull() & is_valid_diagnosis & is_valid_physician
