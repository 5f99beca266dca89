"""DuckDB reference queries for the warehouse loads. Tests compare the Spark results against them."""

from carelake.cleaning.sql import CLEAN_EVENTS, CLEAN_VISITS

BILLED = "sum(valor_facturado) FILTER (NOT isnan(valor_facturado))"

STAGING_LOAD = f"""
SELECT fecha_proceso, count(*) AS row_count, count(DISTINCT id_cliente) AS customers,
       count(DISTINCT documento_cliente) AS documents, {BILLED} AS billed
FROM ({CLEAN_VISITS}) GROUP BY ALL
"""

FACT_LOAD = (
    f"SELECT *, TIMESTAMPTZ '2025-07-01 06:00:00+00' AS etled_at FROM ({CLEAN_VISITS})"
)

FACT_MERGE = f"""
WITH accepted AS (
    SELECT * FROM ({FACT_LOAD}) AS d
    WHERE id_atencion IS NOT NULL AND NOT EXISTS (
        FROM fct_atenciones AS s WHERE s.id_atencion = d.id_atencion
        AND s.fecha_atencion > coalesce(d.fecha_atencion, TIMESTAMPTZ '-infinity'))
)
SELECT * FROM fct_atenciones ANTI JOIN accepted USING (id_atencion) UNION ALL SELECT * FROM accepted
"""

DELIVERED_EVENT_FACTS = f"""
SELECT * REPLACE (if(regexp_full_match(id_cliente, '[0-9]+'), TRY_CAST(id_cliente AS BIGINT), NULL) AS id_cliente)
FROM ({CLEAN_EVENTS})
"""

EVENT_FACT_LOAD = f"""
WITH unseen AS (({DELIVERED_EVENT_FACTS}) EXCEPT SELECT * FROM fct_eventos_app)
SELECT fecha_proceso, count(*) FILTER (NOT appended) AS stored_rows, count(*) FILTER (appended) AS appended_rows,
       count(DISTINCT id_cliente) AS customers
FROM (SELECT *, false AS appended FROM fct_eventos_app
      UNION ALL SELECT *, true FROM unseen ANTI JOIN fct_eventos_app USING (id_evento))
GROUP BY ALL
"""

FACT_REPAIR = """
WITH amounts AS (SELECT *, if(isnan(valor_facturado), NULL, valor_facturado) AS amount FROM fct_atenciones),
judged AS (
    SELECT *, id_atencion IS NULL OR 1 = row_number() OVER (
        PARTITION BY id_atencion ORDER BY fecha_atencion DESC NULLS LAST, etled_at DESC NULLS LAST,
                                          fecha_proceso DESC NULLS LAST, amount DESC NULLS LAST) AS stays
    FROM amounts
)
SELECT fecha_proceso, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       sum(amount) FILTER (stays) AS billed_after
FROM judged GROUP BY ALL
"""

DUPLICATE_KEYS = "SELECT id_atencion, count(*) AS conteo FROM fct_atenciones GROUP BY ALL HAVING count(*) > 1"

DAILY_REVENUE = f"""
SELECT fecha_proceso AS fecha, {BILLED} AS total_facturado, count(*) AS fact_rows
FROM fct_atenciones WHERE fecha_proceso IS NOT NULL GROUP BY ALL
"""

KPI_UPSERT = f"""
WITH runs AS (FROM ({DAILY_REVENUE}) WHERE fecha IN (DATE '2025-06-24', DATE '2025-06-25', DATE '2024-09-15'))
SELECT fecha, total_facturado, if(fecha IN (SELECT fecha FROM kpi_table), 'updated', 'inserted') AS outcome FROM runs
UNION ALL SELECT *, 'kept' FROM kpi_table ANTI JOIN runs USING (fecha)
"""

KPI_BACKFILL = f"""
WITH runs AS (FROM ({DAILY_REVENUE}) WHERE fecha BETWEEN DATE '2025-01-01' AND DATE '2025-06-30')
SELECT * FROM runs UNION ALL SELECT *, NULL FROM kpi_table ANTI JOIN runs USING (fecha)
"""

KPI_RECONCILIATION = f"""
SELECT fecha, k.total_facturado AS stored_total, f.total_facturado AS fact_total, coalesce(f.fact_rows, 0) AS fact_rows,
       CASE WHEN k.fecha IS NULL THEN 'missing_kpi' WHEN f.fecha IS NULL THEN 'no_facts'
            WHEN coalesce(stored_total, fact_total) IS NULL OR abs(stored_total - fact_total) < 0.5 THEN 'ok'
            ELSE 'stale' END AS verdict
FROM kpi_table AS k FULL JOIN ({DAILY_REVENUE}) AS f USING (fecha)
"""
