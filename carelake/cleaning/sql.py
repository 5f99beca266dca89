"""Reference DuckDB queries that apply the cleaning rules to the input tables. Tests compare Spark against them."""

SPACE = r"[\pZ\x09-\x0D\x85]"
NOT_SPACE = r"[^\pZ\x09-\x0D\x85]"

_MISSING_VALUES = """('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {_MISSING_VALUES} THEN {expr} END"


def digits(expr: str) -> str:
    return rf"regexp_replace({expr}, '\P{{Nd}}', '', 'g')"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def instant(expr: str) -> str:
    time_pattern = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d({time_pattern})?') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"""


def normalize_city(expr: str) -> str:
    """Build the SQL expression that normalises a city name.

    DuckDB has no Unicode compatibility decomposition (NFKD), so the few compatibility characters found in Spanish
    addresses are mapped explicitly.
    """
    unaccented = strip_whitespace(
        f"strip_accents(translate(replace({null_if_missing(expr)}, 'ﬁ', 'fi'), chr(160) || 'ªº³', ' ao3'))"
    )
    tokens = rf"regexp_extract_all({unaccented}, '\pL+|\PL+')"
    return f"""CASE WHEN {null_if_missing(expr)} IS NULL THEN 'Desconocido'
        ELSE coalesce(array_to_string([upper(p[1]) || lower(p[2:]) FOR p IN {tokens}], ''), '') END"""


def status(expr: str) -> str:
    return f"coalesce(upper({strip_whitespace(null_if_missing(expr))}), 'DESCONOCIDO')"


def _build_preview_query(table: str, column: str, cleaned_expr: str) -> str:
    return f"SELECT {column} AS original, {cleaned_expr} AS cleaned, count(*) AS row_count FROM {table} GROUP BY ALL"


DIGITS_ONLY = _build_preview_query(
    "atenciones", "documento_cliente", digits(null_if_missing("documento_cliente"))
)
NORMALIZE_STATUS = _build_preview_query("atenciones", "estado", status("estado"))
NORMALIZE_SEGMENT = _build_preview_query(
    "clientes", "segmento", f"upper({null_if_missing('segmento')})"
)
NORMALIZE_CITY = _build_preview_query("clientes", "ciudad", normalize_city("ciudad"))

TYPED_VISITS = f"""
SELECT fila, id_atencion, id_cliente, {null_if_missing("documento_cliente")} AS documento_cliente,
       {instant("fecha_atencion")} AS fecha_atencion, fecha_proceso,
       CASE WHEN NOT isnan(valor_facturado) THEN valor_facturado END AS valor_facturado,
       {null_if_missing("estado")} AS estado, {null_if_missing("codigo_cups")} AS codigo_cups,
       {null_if_missing("canal_ingreso")} AS canal_ingreso, {null_if_missing("json_detalle")} AS json_detalle
FROM atenciones
"""

DEDUP_LATEST = f"""
SELECT *, count(*) OVER (PARTITION BY id_atencion) AS versions FROM ({TYPED_VISITS})
QUALIFY row_number() OVER (PARTITION BY id_atencion ORDER BY fecha_atencion DESC NULLS LAST, fila) = 1
"""

PARSE_TIMES = f"""
SELECT fila, parsed AS fecha_atencion, parsed::DATE AS visit_date,
       CASE WHEN given IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome
FROM (SELECT fila, {null_if_missing("fecha_atencion")} AS given, {instant("fecha_atencion")} AS parsed FROM atenciones)
"""

# DuckDB's JSON parser accepts trailing commas, so check for them explicitly outside string literals.
DETAIL_OBJECTS = r"""
SELECT fila, fecha_proceso, json_detalle,
       CASE WHEN json_valid(json_detalle) AND regexp_matches(json_detalle, '^\s*\{')
             AND NOT regexp_matches(regexp_replace(json_detalle, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[}\]]')
            THEN json_detalle END AS detail
FROM atenciones
"""

DETAIL_MEMBERS = f"""
SELECT fila, fecha_proceso, m.key AS json_key, m.value ->> '$' AS content,
       CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
FROM ({DETAIL_OBJECTS}) AS o, json_each(o.detail) AS m
QUALIFY row_number() OVER (PARTITION BY fila, m.key ORDER BY m.id DESC) = 1
"""

JSON_VALIDATE_FLATTEN = f"""
WITH fields AS (
    SELECT fila, bool_or(json_type NOT IN ('string', 'null')) AS mistyped,
           max(content) FILTER (json_key = 'diagnostico') AS diagnostico,
           max(content) FILTER (json_key = 'medico') AS medico
    FROM ({DETAIL_MEMBERS}) WHERE json_key IN ('diagnostico', 'medico') GROUP BY fila
), judged AS (
    SELECT *, CASE WHEN NOT regexp_matches(coalesce({null_if_missing("json_detalle")}, ''), '{NOT_SPACE}') THEN 'EMPTY'
                   WHEN detail IS NULL THEN 'ERROR_JSON' WHEN mistyped THEN 'ERROR_VALIDATION' ELSE 'OK' END AS outcome
    FROM ({DETAIL_OBJECTS}) LEFT JOIN fields USING (fila)
)
SELECT fila, if(outcome LIKE 'ERROR%', outcome, diagnostico) AS diagnostico,
       if(outcome LIKE 'ERROR%', outcome, medico) AS medico, outcome
FROM judged
"""

AUDITED_VISITS = f"""
SELECT id_atencion, id_cliente, {digits("v.documento_cliente")} AS documento_cliente, fecha_atencion, fecha_proceso,
       valor_facturado, {status("estado")} AS estado, codigo_cups, canal_ingreso,
       diagnostico, medico, v.documento_cliente AS raw_document, json_detalle, outcome
FROM ({DEDUP_LATEST}) AS v JOIN ({JSON_VALIDATE_FLATTEN}) USING (fila)
"""

CLEAN_VISITS = (
    f"SELECT * EXCLUDE (raw_document, json_detalle, outcome) FROM ({AUDITED_VISITS})"
)

CLEAN_CUSTOMERS = f"""
SELECT fila, id_cliente, {digits(null_if_missing("documento"))} AS documento, upper({null_if_missing("segmento")}) AS segmento,
       {normalize_city("ciudad")} AS ciudad
FROM clientes
"""

CLEAN_EVENTS = f"""
SELECT *, fecha_evento::DATE AS fecha_proceso
FROM (SELECT id_evento, {digits("id_cliente")} AS id_cliente, {instant("fecha_evento")} AS fecha_evento, tipo_evento
      FROM eventos_app)
"""

REPAIR_ENCODING = rf"""
WITH bytes AS (
    SELECT *, CASE WHEN regexp_full_match(ciudad, '[\x00-\xFF]+')
        THEN unhex(array_to_string([printf('%02x', unicode(c)) FOR c IN string_split(ciudad, '')], '')) END AS latin1
    FROM clientes
), decoded AS (SELECT *, coalesce(try(decode(latin1)), ciudad) AS repaired FROM bytes)
SELECT fila, repaired, repaired IS DISTINCT FROM ciudad AS was_repaired, {normalize_city("repaired")} AS ciudad_limpia
FROM decoded
"""
