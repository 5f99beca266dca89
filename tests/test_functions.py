"""Test column expressions against Python's string, datetime and JSON handling. All test data is synthetic."""

import json
import unicodedata
from datetime import date
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.cleaning.customers import normalize_city
from carelake.cleaning.detail import flatten_detail
from carelake.cleaning.visits import normalize_status
from carelake.functions.text import (
    MISSING_VALUES,
    WHITE_SPACE,
    digits_only,
    digits_to_long,
    fold_accents,
    repair_mojibake,
    to_sql_literals,
)
from carelake.functions.times import parse_time, utc_date
from carelake.sources.partitions import is_in_partitions
from tests.awkward import DETAILS
from tests.support import at, evaluate_expression, create_df, collect_sorted_rows

ALPHABET = (
    "abZ09.-' ñÁüßŁﬁªǅ½İ한٣５🙏\N{COMBINING ACUTE ACCENT}\N{DEVANAGARI VOWEL SIGN U}´"
    + WHITE_SPACE
)
given_texts = given(
    texts=st.lists(st.text(ALPHABET, max_size=10), min_size=60, max_size=60)
)
fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@fast_settings
@given_texts
def test_cities_are_decomposed_stripped_and_title_cased(spark, texts):
    def expected(text):
        base_chars = (
            char
            for char in unicodedata.normalize("NFKD", text)
            if not unicodedata.combining(char)
        )
        return "".join(base_chars).strip().title()

    assert evaluate_expression(spark, normalize_city, [*texts, None]) == [
        *map(expected, texts),
        "Desconocido",
    ]


@fast_settings
@given_texts
def test_accent_folding_drops_only_nonspacing_marks(spark, texts):
    def expected(text):
        return "".join(
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char) != "Mn"
        )

    assert evaluate_expression(spark, fold_accents, [*texts, None]) == [
        *map(expected, texts),
        None,
    ]


@fast_settings
@given_texts
def test_statuses_are_upper_cased_and_stripped(spark, texts):
    expected = [text.upper().strip() for text in texts]
    assert evaluate_expression(spark, normalize_status, [*texts, None]) == [
        *expected,
        "DESCONOCIDO",
    ]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (
            digits_only,
            {"CC 1.020-3": "10203", "007": "007", "١٢3²": "١٢3", "abc": "", None: None},
        ),
        (
            digits_to_long,
            {
                "0042": 42,
                "0" * 30 + "7": 7,
                str(2**63): None,
                "١٢": None,
                "": None,
                "1\n": None,
            },
        ),
        (
            repair_mojibake,
            {
                "AÃ±il": "Añil",
                "Añil": "Añil",
                "Ã±Ł": "Ã±Ł",
                "Ã\x83Â±": "Ã±",
                "": "",
                None: None,
            },
        ),
    ],
)
def test_text_cleaning_expressions(spark, expression, cases):
    assert evaluate_expression(spark, expression, list(cases)) == list(cases.values())


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["it's", "a\\b", "${spark.app.name}", "🙏\n", "ñ", "", None]
    assert spark.sql(f"SELECT array({to_sql_literals(texts)})").first()[0] == texts


def test_parses_valid_timestamps(spark):
    cases = {
        "2025-06-24": at("2025-06-24T00:00"),
        "2025-03-09 02:30:00": at("2025-03-09T02:30"),
        "2024-02-29T23:59:59.5": at("2024-02-29T23:59:59.500"),
        "2025-06-24T10:00:00.123456Z": at("2025-06-24T10:00:00.123456"),
        "2025-06-24 23:30:00-05:00": at("2025-06-25T04:30"),
        "2025-06-24T00:00:00+18:00": at("2025-06-23T06:00"),
        "0001-01-01": at("0001-01-01T00:00"),
        "1582-10-10": at("1582-10-10T00:00"),
    }
    assert evaluate_expression(spark, parse_time, list(cases)) == list(cases.values())


def test_invalid_timestamps_return_null_or_raise_in_strict_mode(spark):
    times = [
        "24:00:00",
        "10:60:00",
        "10:00:60",
        "10:00",
        "1:00:00",
        "10:00:00.",
        "10:00:00.1234567",
        "10:00:00z",
    ]
    offsets = ["+18:01", "-19:00", "+05:60", "+0500", " UTC"]
    dates = [
        "0000-01-01",
        "2025-02-29",
        "2025-13-01",
        "2025-6-4",
        " 2025-06-24",
        "2025-06-24\n",
        "2025-06-24Z",
        "now",
    ]
    texts = [
        *dates,
        *(f"2025-06-24 {time}" for time in times),
        *(f"2025-06-24T10:00:00{offset}" for offset in offsets),
    ]
    assert evaluate_expression(spark, parse_time, texts) == [None] * len(texts)
    assert evaluate_expression(
        spark, lambda text: parse_time(text, strict=True), [None]
    ) == [None]
    with pytest.raises(Exception, match="Unreadable time: 'now'"):
        evaluate_expression(spark, lambda text: parse_time(text, strict=True), ["now"])


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    texts = ["1969-12-31 23:59:59.999999", "1970-01-01", "2025-06-24 23:59:59.999999"]
    expected = [date(1969, 12, 31), date(1970, 1, 1), date(2025, 6, 24)]
    assert (
        evaluate_expression(spark, lambda text: utc_date(parse_time(text)), texts)
        == expected
    )


@pytest.mark.parametrize("values", [set(), {None}, {1}, {1, None}])
def test_partition_predicate_is_null_safe(spark, values):
    df = create_df(spark, "n int", [(1,), (2,), (None,)])
    assert collect_sorted_rows(df.select("n", is_in_partitions("n", values))) == [
        (n, n in values) for n in (1, 2, None)
    ]


def expected_detail(text):
    if text is None or text in MISSING_VALUES or not text.strip():
        return None, None, "EMPTY"
    try:
        parsed = json.loads(text)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return ("ERROR_JSON",) * 3
    fields = parsed.get("diagnostico"), parsed.get("medico")
    return (
        (*fields, "OK")
        if all(isinstance(field, str | None) for field in fields)
        else ("ERROR_VALIDATION",) * 3
    )


def test_detail_validation_matches_strict_json_parser(spark):
    # Synthetic JSON, deliberately corrupted for this test.
    edge_cases = [
        '{"medico": {"a": 1, "a": 2}}',
        '{"x": +INF}',
        '{"x": -INF}',
        '{"x": +Infinity}',
        '{"x": -Infinity}',
        '{"medico": "+INF"}',
        '{"x": 01}',
        '{"x": 1.}',
        '{"x": -}',
        '{"x": "a\tb"}',
        '{"medico": [1,,2]}',
        '{"": ""}',
        '{},{"end":""}]}',
        "{}]}",
        "{},{}",
        '{"x": "\\q"}',
        '{"medico": "417"}',
        '{"m\\u0065dico": "x"}',
        "{/**/}",
        "\N{BYTE ORDER MARK}{}",
        json.dumps({"medico": 'a"\\' * 20_000}),
        '{"medico": "' + '\\"' * 20_000,
    ]
    rng = Random(0)
    seed_texts = [text for text in DETAILS if text]
    fuzzed_texts = []
    for text in rng.choices(seed_texts, k=6000):
        position = rng.randrange(len(text))
        insertion = rng.choice(
            [*'{}[]",:\\ 0-.en', "", "null", '"x"', ',"medico":1', "NaN"]
        )
        fuzzed_texts.append(
            text[:position] + insertion + text[position + rng.randrange(2) :]
        )
    texts = [*DETAILS, *edge_cases, *fuzzed_texts]

    flattened_df = flatten_detail(
        create_df(spark, "fila bigint, json_detalle string", list(enumerate(texts)))
    )
    for text, (_, *actual) in zip(
        texts,
        collect_sorted_rows(flattened_df, "fila", "diagnostico", "medico", "outcome"),
        strict=True,
    ):
        assert tuple(actual) == expected_detail(text), text
