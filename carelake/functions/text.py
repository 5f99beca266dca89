"""Unicode-aware string expressions."""

import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's trim() only removes ASCII spaces.
_UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = " \t\n\v\f\r\x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))

# Placeholders that spreadsheets and exports use for missing values.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def to_sql_literals(values: Iterable[str | None]) -> str:
    """Format values as comma-separated SQL literals, escaping all non-alphanumeric characters."""

    def to_literal(value: str) -> str:
        return (
            "'"
            + "".join(
                char if char.isalnum() else f"\\U{ord(char):08X}" for char in value
            )
            + "'"
        )

    return ", ".join("NULL" if value is None else to_literal(value) for value in values)


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def null_if_missing(name: str) -> Column:
    """Replace missing-value placeholders in the named string column with null."""
    return F.expr(
        f"if({quoted(name)} IN ({to_sql_literals(MISSING_VALUES)}), NULL, {quoted(name)})"
    )


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or only whitespace. Null input returns null."""
    return ~F.regexp_like(text, F.lit(r"\P{IsWhite_Space}"))


def split_words(text: Column | str) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def collapse_spaces(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(
        F.regexp_replace(text, r"\p{IsWhite_Space}{2,}|[\p{IsWhite_Space}&&[^ ]]", " ")
    )


def digits_only(text: Column | str) -> Column:
    """Keep only decimal digits, in any script. Leading zeros are preserved."""
    return F.regexp_replace(text, r"\P{Nd}+", "")


def digits_to_long(text: Column) -> Column:
    """Cast a string of ASCII digits to bigint. Return null for any other input and on overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def fold_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove nonspacing marks: 'Añil' becomes 'Anil'."""
    return _decompose_and_drop(text, r"\p{Mn}+", compatibility=False)


def fold_compatibility(text: Column) -> Column:
    """Apply compatibility decomposition (NFKD), which also expands ligatures, and remove combining characters."""
    return _decompose_and_drop(
        text, _combining_characters_pattern(), compatibility=True
    )


def title_case(text: Column) -> Column:
    """Capitalise each letter that does not follow a cased letter: 'rio-tal d.c.' becomes 'Rio-Tal D.C.'."""
    uncased = r"([^\p{IsLowercase}\p{IsUppercase}\p{Lt}])"
    # initcap() only treats spaces as word boundaries, so temporarily insert one after each uncased character.
    return F.regexp_replace(
        F.initcap(F.regexp_replace(text, uncased, "$1 ")), uncased + " ", "$1"
    )


def repair_mojibake(text: Column) -> Column:
    """Repair UTF-8 misdecoded once as Latin-1: 'AÃ±il' becomes 'Añil'. Other text is unchanged."""
    latin1_bytes = F.encode(F.when(~text.rlike(r"[^\x00-\xFF]"), text), "ISO-8859-1")
    return F.coalesce(F.try_validate_utf8(latin1_bytes.cast("string")), text)


def _decompose_and_drop(
    text: Column, marks_pattern: str, compatibility: bool
) -> Column:
    # Spark SQL has no normalisation function, but Spark ships ICU. ASCII strings skip the call, except where Spark
    # evaluates a common subexpression ahead of its condition, so the call must never receive a null.
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.coalesce(text, F.lit("")),
        F.lit(compatibility),
    )
    return F.when(
        F.octet_length(text) > F.length(text),
        F.regexp_replace(decomposed, marks_pattern, ""),
    ).otherwise(text)


@cache
def _combining_characters_pattern() -> str:
    """Build a regex for characters with a non-zero combining class, for which Java has no regex property."""
    code_points = [
        code for code in range(0x300, 0x20000) if unicodedata.combining(chr(code))
    ]
    runs = [
        [code for _, code in run]
        for _, run in groupby(enumerate(code_points), lambda item: item[1] - item[0])
    ]
    ranges = "".join(rf"\x{{{run[0]:X}}}-\x{{{run[-1]:X}}}" for run in runs)
    return rf"(?![\x00-\x{{2FF}}])[{ranges}]"
