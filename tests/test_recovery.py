"""Tests for repairing malformed JSON details. All payloads are synthetic and deliberately corrupted."""

from carelake.cleaning.recovery import recover_details
from tests.support import create_df, collect_sorted_rows

UNRECOVERABLE_RESULT = ("unrecoverable", None, None)
MALFORMED_CASES = {
    '{"diagnostico": "A}\\"", "x": {"y": {}}} fin }': ("trailing_text", 'A}"', None),
    '{"medico": "🙂"}{"medico": "B"}': ("trailing_text", None, "🙂"),
    '\N{NO-BREAK SPACE}{"medico": "A"}': ("trailing_text", None, "A"),
    ' [ {"diagnostico": "A", "medico": null} ]\n': ("wrapped", "A", None),
    '"{\\"medico\\": \\"\\u00f1\\"}"': ("wrapped", None, "ñ"),
    '{"diagnostico": "A", "medico": "B"': ("unclosed", "A", "B"),
    "{": ("unclosed", None, None),
    '{"medico": "A,}",\n }': ("trailing_comma", None, "A,}"),
    "{'diagnostico': 'A'}": ("single_quotes", "A", None),
    '{"diagnostico": "A", "medico": "B': UNRECOVERABLE_RESULT,
    '{"diagnostico": 7} fin': UNRECOVERABLE_RESULT,
    '[{"medico": "A"}, {"medico": "B"}]': UNRECOVERABLE_RESULT,
    '["{}"]': UNRECOVERABLE_RESULT,
    '"{}", "text": "{}"': UNRECOVERABLE_RESULT,
    "{'medico': 'A',}": UNRECOVERABLE_RESULT,
    "{'medico': 'O'Neil'}": UNRECOVERABLE_RESULT,
    "[]": UNRECOVERABLE_RESULT,
    "17": UNRECOVERABLE_RESULT,
}
NON_MALFORMED_INPUTS = [None, "null", " ", "{}", '{"medico": 7}']


def test_recover_details_reports_first_successful_single_repair(spark):
    rows = [
        (idx, None, payload)
        for idx, payload in enumerate([*MALFORMED_CASES, *NON_MALFORMED_INPUTS])
    ]
    result_df = recover_details(
        create_df(spark, "fila bigint, id_atencion bigint, json_detalle string", rows)
    )
    assert collect_sorted_rows(result_df) == [
        (idx, None, *expected) for idx, expected in enumerate(MALFORMED_CASES.values())
    ]
