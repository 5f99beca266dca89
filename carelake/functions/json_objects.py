"""Strict parsing of a JSON object stored in a string column.

On its own, from_json() ignores trailing text and reads the number 417 as the string "417". Both problems are solved
by prefixing every string with a tag character before parsing. The first character of a value then identifies
its type, and an untagged end marker, which no input can forge, proves that there was no trailing text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = "s"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_END_MARKER = "end"
_ENVELOPE_SCHEMA = "objects array<map<string, string>>, corrupt string"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object_members(text: Column) -> Column:
    """Return the object's members in reverse order, or null if the text is not exactly one JSON object.

    Unquoted NaN, Infinity and -Infinity count as numbers. Read the result with the other functions in this module.
    """
    tagged = F.regexp_replace(
        F.when(~_has_nonstandard_infinity(text), text),
        _JSON_STRING_PATTERN,
        f'"{_TAG}$1',
    )
    parsed = F.from_json(
        F.concat(F.lit('{"objects":['), tagged, F.lit(f',{{"{_END_MARKER}":""}}]}}')),
        _ENVELOPE_SCHEMA,
        _PARSER_OPTIONS,
    )

    def extract_members(envelope: Column) -> Column:
        objects = envelope["objects"]
        is_valid = (
            envelope["corrupt"].isNull() & F.get(objects, 1)[_END_MARKER].isNotNull()
        )
        return F.when(is_valid, F.reverse(F.map_entries(F.get(objects, 0))))

    # Passing the parsed text through a lambda makes Spark parse it once, however often it is referenced.
    return F.transform(F.array(parsed), extract_members)[0]


def get_member(members: Column, key: str) -> Column:
    """Return the value for a key, or null if the key is absent. Duplicate keys resolve to the last value."""
    return F.get(F.filter(members, lambda entry: entry["key"] == _TAG + key), 0)[
        "value"
    ]


def member_types(members: Column) -> Column:
    """Return an array with one (json_key, json_type) per distinct key, using the type of its last value."""
    keys = members["key"]
    deduplicated = F.filter(
        members, lambda entry, index: F.array_position(keys, entry["key"]) == index + 1
    )
    return F.transform(
        deduplicated,
        lambda entry: F.struct(
            string_value(entry["key"]).alias("json_key"),
            value_type(entry["value"]).alias("json_type"),
        ),
    )


def is_string_or_null(value: Column) -> Column:
    """Check whether a member's value is a string, null or absent."""
    return value.isNull() | value.startswith(_TAG)


def string_value(value: Column) -> Column:
    """Return a member's string value without its tag."""
    return F.substr(value, F.lit(len(_TAG) + 1))


def value_type(value: Column) -> Column:
    """Return the JSON type of a member's value."""
    first_char = F.left(value, F.lit(1))
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == _TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Check for an unquoted INF or +Infinity, which Spark's parser would accept as numbers."""
    is_candidate = text.contains("INF") | text.contains("+I")
    return is_candidate & F.regexp_replace(text, _JSON_STRING_PATTERN, "").rlike(
        r"INF|\+I"
    )
