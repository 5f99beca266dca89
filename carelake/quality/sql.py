"""DuckDB reference queries for the data quality checks. Tests compare the Spark output against them."""

from carelake.cleaning.sql import (
    AUDITED_VISITS,
    CLEAN_CUSTOMERS,
    DEDUP_LATEST,
    DETAIL_MEMBERS,
    NOT_SPACE,
    REPAIR_ENCODING,
    TYPED_VISITS,
    digits,
    null_if_missing,
)
from carelake.schemas import RAW_VISITS, TABLES

ORDERED_ISSUES = f"""
WITH visits AS ({AUDITED_VISITS}),
customers AS (
    SELECT c.*, {null_if_missing("r.documento")} AS raw_document, {null_if_missing("r.ciudad")} AS raw_city
    FROM ({CLEAN_CUSTOMERS}) AS c JOIN clientes AS r USING (fila)
),
candidates (dataset, category, record_id, original, cleaned, place) AS (
    SELECT 'atenciones', 'cleanups_document', id_atencion, raw_document, documento_cliente, id_atencion FROM visits
    UNION ALL SELECT 'atenciones', 'critical_errors', id_atencion, json_detalle, outcome, id_atencion
              FROM visits WHERE outcome LIKE 'ERROR%'
    UNION ALL SELECT 'clientes', 'cleanups_document', id_cliente, raw_document, documento, fila FROM customers
    UNION ALL SELECT 'clientes', 'cleanups_city', id_cliente, raw_city, ciudad, fila FROM customers
    UNION ALL SELECT 'eventos', 'cleanups_document', id_evento, id_cliente, {digits("id_cliente")}, id_evento
              FROM eventos_app
)
SELECT * FROM candidates WHERE original <> cleaned OR category = 'critical_errors'
"""

QUALITY_ISSUES = f"SELECT * EXCLUDE (place) FROM ({ORDERED_ISSUES})"

QUALITY_REPORT = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY dataset, place NULLS LAST, original) AS entry_no,
       dataset, record_id,
       'ID ' || coalesce(record_id::VARCHAR, 'N/A') || CASE category
           WHEN 'critical_errors' THEN ' - ' || cleaned
           WHEN 'cleanups_city' THEN ' - Cleaned ''' || original || ''' to ''' || cleaned || ''''
           ELSE ' (' || dataset || ') - Cleaned ''' || original || ''' to ''' || cleaned || '''' END AS message
FROM ({ORDERED_ISSUES})
QUALIFY entry_no <= 500 OR category = 'critical_errors'
"""

ISSUE_SAMPLES = f"SELECT * FROM ({QUALITY_REPORT}) WHERE category <> 'critical_errors'"

QUALITY_SUMMARY = f"""
SELECT count(*) FILTER (category = 'critical_errors') AS critical_errors,
       count(*) FILTER (category = 'cleanups_document') AS cleanups_document,
       count(*) FILTER (category = 'cleanups_city') AS cleanups_city,
       (SELECT count(*) FROM atenciones) - (SELECT count(*) FROM ({DEDUP_LATEST})) AS duplicates_removed
FROM ({QUALITY_ISSUES})
"""

_DIFFERENCES = ", ".join(
    f"if(v.{name} IS DISTINCT FROM w.{name}, '{name}', NULL)"
    for name in list(RAW_VISITS)[1:]
)

DISCARDED_DUPLICATES = f"""
SELECT fila, id_atencion, kept_fila,
       CASE WHEN len(changed_columns) = 0 THEN 'identical'
            WHEN 'fecha_atencion' IN changed_columns THEN 'older' ELSE 'tie' END AS reason,
       changed_columns
FROM (SELECT v.fila, v.id_atencion, w.fila AS kept_fila,
             [name FOR name IN [{_DIFFERENCES}] IF name IS NOT NULL] AS changed_columns
      FROM ({TYPED_VISITS}) AS v JOIN ({DEDUP_LATEST}) AS w ON v.id_atencion IS NOT DISTINCT FROM w.id_atencion
      WHERE v.fila <> w.fila)
"""

QUALITY_ERROR_RATE = f"""
SELECT if(grouping(fecha_proceso) = 1, 'load', 'day') AS scope, fecha_proceso, count(*) AS visits,
       count(*) FILTER (broken) AS bad_json, count(*) FILTER (incomplete) AS null_critical,
       count(*) FILTER (broken OR incomplete) AS bad_visits, 100 * bad_visits / nullif(visits, 0) AS error_pct
FROM (SELECT fecha_proceso, outcome LIKE 'ERROR%' AS broken,
             id_atencion IS NULL OR id_cliente IS NULL OR fecha_atencion IS NULL OR valor_facturado IS NULL
                 AS incomplete
      FROM ({AUDITED_VISITS}))
GROUP BY ROLLUP (fecha_proceso)
"""

VISIT_QUARANTINE = f"""
WITH checked AS (
    SELECT * EXCLUDE (raw_document, json_detalle, outcome), [
        if(id_atencion IS NULL, 'missing_id', NULL),
        if(NOT EXISTS (FROM clientes AS c WHERE c.id_cliente = v.id_cliente), 'unknown_customer', NULL),
        if(fecha_atencion IS NULL OR fecha_proceso IS NULL, 'missing_time', NULL),
        if(valor_facturado IS NULL OR valor_facturado < 0, 'bad_amount', NULL),
        if(estado IN ('', 'DESCONOCIDO'), 'unknown_status', NULL),
        if(outcome LIKE 'ERROR%', 'bad_detail', NULL)] AS faults
    FROM ({AUDITED_VISITS}) AS v
)
SELECT * EXCLUDE (faults), [fault FOR fault IN faults IF fault IS NOT NULL] AS reasons
FROM checked WHERE list_count(faults) > 0
"""

ORPHAN_VISITS = """
SELECT id_atencion, id_cliente, fecha_proceso, valor_facturado,
       if(id_cliente IS NULL, 'missing_customer', 'unknown_customer') AS reason
FROM fct_atenciones ANTI JOIN clientes USING (id_cliente)
"""

PROCEDURE_CODE_VALIDATION = """
SELECT id_atencion, codigo_cups, fecha_atencion, valor_facturado,
       CASE WHEN codigo_cups IS NULL THEN 'missing_code'
            WHEN codigo_cups NOT IN (SELECT codigo_cups FROM catalogo_cups) THEN 'unknown_code'
            WHEN fecha_atencion IS NULL THEN 'missing_time' ELSE 'not_in_force' END AS reason
FROM fct_atenciones AS f
WHERE fecha_atencion IS NULL OR NOT EXISTS (
    FROM catalogo_cups AS c WHERE c.codigo_cups = f.codigo_cups
    AND (vigente_desde IS NULL OR vigente_desde <= fecha_atencion::DATE)
    AND (vigente_hasta IS NULL OR vigente_hasta >= fecha_atencion::DATE))
"""

DOCUMENT_MISMATCHES = f"""
WITH on_file AS (
    SELECT DISTINCT id_cliente AS holder, documento FROM ({CLEAN_CUSTOMERS})
    WHERE id_cliente IS NOT NULL AND trim(documento, '0') <> ''
), mismatches AS (
    SELECT id_cliente, documento_cliente, count(*) AS visits FROM fct_atenciones
    WHERE trim(documento_cliente, '0') <> '' AND id_cliente IN (SELECT holder FROM on_file)
      AND NOT EXISTS (FROM on_file WHERE holder = id_cliente AND documento = documento_cliente)
    GROUP BY ALL
)
SELECT id_cliente, documento_cliente, visits, count(holder) AS owners, min(holder) AS owner_id
FROM mismatches LEFT JOIN on_file ON documento = documento_cliente GROUP BY ALL
"""

DETAIL_KEY_INVENTORY = f"""
SELECT json_key, json_type, count(*) AS row_count, min(fecha_proceso) AS first_date, max(fecha_proceso) AS last_date,
       json_key IN ('diagnostico', 'medico') AND json_type IN ('string', 'null') AS expected
FROM ({DETAIL_MEMBERS}) GROUP BY json_key, json_type
"""


def _column_profile_sql(table: str, column: str, dtype: str) -> str:
    value_expr = f"if(isnan({column}), NULL, {column})" if dtype == "double" else column
    text_expr = column if dtype == "string" else "NULL::VARCHAR"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({value_expr}) AS null_count, count(DISTINCT {value_expr}) AS distinct_count,
           if('{dtype}' = 'string', count(*) FILTER (NOT regexp_matches({text_expr}, '{NOT_SPACE}')), NULL) AS blank_count,
           max(length({text_expr}))::INT AS max_length
    FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, *column)
    for table in ("atenciones", "clientes", "eventos_app")
    for column in TABLES[table].items()
)

# DuckDB computes edit distance in bytes, so each character is first mapped to a single-byte code.
CITY_SPELLING_MERGE = f"""
WITH cities AS (
    SELECT ciudad_limpia AS ciudad, count(*) AS row_count, string_split(ciudad_limpia, '') AS letters
    FROM ({REPAIR_ENCODING}) WHERE ciudad_limpia NOT IN ('', 'Desconocido') GROUP BY ciudad_limpia
), alphabet AS (SELECT list(DISTINCT letter) AS letters FROM (SELECT unnest(letters) AS letter FROM cities)),
coded AS (
    SELECT ciudad, row_count,
           array_to_string([chr(list_position(alphabet.letters, letter)) FOR letter IN cities.letters], '') AS code
    FROM cities, alphabet
)
SELECT a.ciudad, a.row_count, b.ciudad AS canonical, levenshtein(a.code, b.code)::INT AS edit_distance
FROM coded AS a JOIN coded AS b ON length(b.code) BETWEEN length(a.code) - 2 AND length(a.code) + 2
WHERE edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY a.ciudad ORDER BY b.row_count DESC, edit_distance, b.ciudad) = 1
"""
