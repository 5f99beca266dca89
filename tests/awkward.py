"""A small edge-case dataset covering nulls, duplicates, ties, boundary values and key skew.

All names, identity numbers and corrupted strings are synthetic.
"""

import math
import unicodedata
from datetime import date, datetime, timedelta
from random import Random

import numpy as np

from tests.support import at

NBSP = "\N{NO-BREAK SPACE}"
NFD_TEXT = unicodedata.normalize("NFD", "Cirugía Añil")

CUSTOMERS = [1001] * 5 + [1, 2, 3, 4, 5, 6, 2**40, 999, None]
DATES = [
    None,
    *(
        date.fromisoformat(text)
        for text in (
            "2024-12-31",
            "2025-01-01",
            "2025-03-09",
            "2025-05-31",
            "2025-06-01",
            "2025-06-17",
            "2025-06-18",
            "2025-06-24",
            "2025-06-25",
            "2025-07-02",
        )
    ),
]
AMOUNTS = [100.0] * 8 + [25.0, 24.75, 400.0, 400.25, 0.0, -0.0, -100.0, math.nan, None]
CODES = ["001"] * 4 + ["1", " 001", "002", "003", "", "NA", None]
CHANNELS = ["APP", "APP", "WEB", "CALL_CENTER", "CALL_CENTER", "app", "WEB ", "", None]
EVENT_TYPES = [
    "LOGIN",
    "CLICK",
    "CLICK",
    "COMPRA",
    "COMPRA",
    "ERROR",
    "ERROR",
    "login",
    "",
    None,
]
NUMBERS = [
    "007",
    "7",
    "CC 1.020-3",
    "10203",
    "١٢3",
    "abc",
    " ",
    "000",
    "",
    "N/A",
    " null",
    None,
]
CITIES = [
    "Añil",
    "Añil",
    "AÃ±il",
    "anil ",
    "Anel",
    "Anelas",
    "río-tal d.c.",
    "L'OCA",
    f"{NBSP}San  Blas\t",
    NFD_TEXT,
    "ﬁnca",
    "Ã",
    "Łodz",
    "Łodz",
    "Lodzi",
    "A",
    "  ",
    "",
    "NA",
    None,
]
TIMESTAMP_STRINGS = [
    "2025-06-24 10:00:00",
    "2025-06-24 10:00:00",
    "2025-06-24T10:00:00.000Z",
    "2025-06-24T05:00:00-05:00",
    "2025-06-24T23:30:00-05:00",
    "2025-06-25",
    "2025-03-09 02:30:00",
    "2025-05-26 00:00:00.000001",
    "1970-01-01T00:00:00",
    "2025-02-30 10:00:00",
    " 2025-06-24",
    "24/06/2025",
    "NA",
    "",
    None,
]
DETAILS = [
    '{"diagnostico": "DX-1", "medico": "Dra. Ñu"}',
    '{"diagnostico":"","medico":"ERROR_JSON"}',
    '{"medico": "a \\"b\\", c:\\\\d \\u00e9"}',
    ' {\r\n"diagnostico": null,\r"x": {"medico": 4}}\n',
    "{}",
    '{"medico": 0, "medico": "last"}',
    '{"medico": "first", "medico": []}',
    '{"medico": NaN}',
    '{"Medico": true}',
    '{"diagnostico": 417}',
    '{"medico": "M",}',
    "{'medico': 'M'}",
    "{} x",
    "{}{}",
    "[{}]",
    '"text"',
    "#42",
    '{"medico":',
    "ERROR_JSON",
    "null",
    " null",
    f" {NBSP}",
    "",
    None,
]
MARKDOWN_LINES = [
    "",
    "",
    f" {NBSP}",
    "# Copago",
    "## Cirugía ##",
    "###",
    "Copago se paga en la ventanilla.",
    "* primer   punto",
    "- corto",
    "  1. paso con\tcitas",
    "10. no es un paso",
    "3.",
    "¿Qué es una cita?",
    "• viñeta 📎",
    "*sin espacio*",
    "texto que sigue al anterior",
]
WORDS = [
    "copago",
    "COPAGOS",
    "¿citas?",
    "(cita)",
    "solicitar",
    "anexo-7",
    "Cirugías",
    NFD_TEXT,
    "fútbol!",
    "luna",
    "la",
    "qué",
    "y",
    "orden_medica",
    "otro",
    "🙏",
    "...",
    NBSP,
]
LEXICON = [
    ("copago", "copago", "dominio"),
    ("copagos", "copago", None),
    ("cita", "cita", "dominio"),
    ("citas", "cita", None),
    ("cirugia", "cirugía", "dominio"),
    ("cirugías", "cirugía", None),
    ("anexo-7", "anexo-7", "dominio"),
    ("vacuna", "vacuna", "dominio"),
    ("futbol", "fútbol", "ruido"),
    ("luna", "luna", "ruido"),
    ("la", "la", "vacia"),
    ("qué", "qué", "vacia"),
    ("o'${x}\\", "raro", None),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every table. The output is deterministic for a given seed."""
    rng = Random(seed)

    def generate_rows(
        count: int, key: str | None = None, **column_values: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in column_values.items()}
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 5)
        return (
            [row | {key: 2 * index} for index, row in enumerate(rows)] if key else rows
        )

    def generate_texts(
        fragments: list[str], separator: str, max_fragments: int
    ) -> list[str]:
        return [
            separator.join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(40)
        ]

    ids = [*range(90), *[7] * 30, None, None]
    timestamps = _generate_boundary_timestamps()
    vectors = _generate_vectors(seed)
    topics = ["A", "B", None]
    visit_values = {
        "id_cliente": CUSTOMERS,
        "fecha_proceso": DATES,
        "valor_facturado": AMOUNTS,
        "codigo_cups": CODES,
    }
    visit_values |= {
        "canal_ingreso": CHANNELS,
        "estado": [" activa\t", f"{NBSP}en revisión", "ACTIVA", " ", "null", None],
    }
    question_values = {
        "pregunta": [*generate_texts(WORDS, " ", 3), None],
        "embedding": [*vectors, None],
        "tema": topics,
    }
    question_values |= {"tipo": ["dominio", "dominio", "ruido", "Ruido", None]}
    return {
        "atenciones": generate_rows(
            160,
            "fila",
            id_atencion=ids,
            documento_cliente=NUMBERS,
            fecha_atencion=TIMESTAMP_STRINGS,
            json_detalle=DETAILS,
            **visit_values,
        ),
        "clientes": generate_rows(
            60,
            "fila",
            id_cliente=[*range(1, 40), 1001, None],
            documento=[*NUMBERS, *map(str, range(50, 80))],
            segmento=["oro ", "básico", "NULL", None],
            ciudad=CITIES,
        ),
        "eventos_app": generate_rows(
            120,
            id_evento=[*range(380, 440), None, None],
            fecha_evento=TIMESTAMP_STRINGS,
            tipo_evento=EVENT_TYPES,
            id_cliente=[
                "1001",
                "1001",
                "C-0002",
                " 3 ",
                "invitado",
                "N/A",
                "١٢",
                "9" * 19,
                str(2**63 - 1),
                "",
                None,
            ],
        ),
        "fct_atenciones": generate_rows(
            300,
            id_atencion=[*ids[40:], *range(100, 300)],
            fecha_atencion=timestamps,
            etled_at=timestamps[:3],
            documento_cliente=["007", "7", "51", "404", "000", "", None],
            diagnostico=["DX-1", "DX-1", "DX-2", "", "ERROR_JSON", None],
            medico=[
                "Dra. Ñu Pérez",
                f"DRA  ñu{NBSP}perez ",
                "Dr.Dr. X",
                "Drago",
                "Dr.",
                "ERROR_VALIDATION",
                None,
            ],
            **visit_values,
        ),
        "fct_eventos_app": generate_rows(
            500,
            id_evento=[*range(400), *[None] * 60],
            id_cliente=CUSTOMERS,
            fecha_evento=timestamps,
            tipo_evento=EVENT_TYPES,
            fecha_proceso=DATES,
        ),
        "kpi_table": [
            (date(2024, 9, 15), 5.0),
            (date(2025, 1, 1), None),
            (date(2025, 6, 24), 1.0),
        ],
        "catalogo_cups": generate_rows(
            5,
            codigo_cups=["001", "002"],
            vigente_desde=DATES[:5],
            vigente_hasta=DATES[::4],
        ),
        "kb_archivos": _folder(rng, generate_texts(MARKDOWN_LINES, "\n", 25)),
        "kb_indice": generate_rows(
            70,
            "id_fragmento",
            texto=generate_texts(WORDS, " ", 6),
            embedding=vectors,
            tema=topics,
            archivo=[
                "glosario_1.md",
                "definiciones_2.md",
                "faq_3.md",
                "politicas_4.md",
                "Glosario.md",
                "otro.md",
            ],
        ),
        "preguntas": generate_rows(50, "id_pregunta", **question_values),
        "preguntas_prueba": generate_rows(50, "id_pregunta", **question_values),
        "lexico": LEXICON,
        "documents": generate_rows(
            30,
            "doc_id",
            text=[*generate_texts(WORDS, " ", 9), "?!", "日本語", " ", None],
            lang=["es", None],
        ),
    }


def _generate_boundary_timestamps() -> list[datetime | None]:
    """Generate timestamps on, and one microsecond either side of, each reporting window boundary."""
    anchors = [
        at("2025-03-09T00:00"),
        at("2025-04-26T00:00"),
        at("2025-05-26T00:00"),
        at("2025-06-25T00:00"),
    ]
    intervals = [timedelta(minutes=minutes) for minutes in (0, 30, 60, 690, 1410, 1440)]
    offsets = [timedelta(microseconds=micros) for micros in (0, 0, 1, -1)]
    return [
        None,
        *(
            anchor + interval + offset
            for anchor in anchors
            for offset in offsets
            for interval in intervals
        ),
        None,
        None,
    ]


def _folder(rng: Random, texts: list[str]) -> list[tuple]:
    templates = [
        "glosario_{}.md",
        "faq_{}.md",
        "manual_{}.md",
        "manual_{}.md",
        "retirados/{}.md",
        ".{}.md",
        "{}.MD",
    ]
    timestamps = [
        at("2025-04-30T23:59"),
        at("2025-05-01T00:00"),
        at("2025-06-01T00:00"),
    ]
    files = [
        ("vacío.md", b"", timestamps[0]),
        ("retirados/vacío.md", b"un texto que fue retirado", timestamps[0]),
    ]
    for index, text in enumerate(texts):
        content = text.replace("\n", rng.choice(["\n", "\r\n", "\r"]))
        encoding = rng.choice(["utf-8", "utf-8-sig", "latin-1"])
        files.append(
            (
                rng.choice(templates).format(index),
                content.encode(encoding, "replace"),
                rng.choice(timestamps),
            )
        )
    return files


def _generate_vectors(seed: int) -> list[list[float | None]]:
    rng = np.random.default_rng(seed)
    vectors = (
        rng.normal(size=(40, 64))
        + 0.6 * rng.normal(size=(3, 64))[rng.integers(3, size=40)]
    )
    valid = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()
    invalid = [
        valid[0][:63] + suffix
        for suffix in ([], [None], [math.nan], [math.inf], [-math.inf], [0.0, 0.0])
    ]
    return [*valid, *[valid[0]] * 15, *invalid]
