"""Reference DuckDB queries for the reports, written for clarity rather than scale. Tests compare Spark against them."""

from carelake.cleaning.sql import CLEAN_CUSTOMERS, CLEAN_VISITS, NOT_SPACE, TYPED_VISITS
from carelake.warehouse.sql import BILLED

_TIMED_VISITS = "SELECT * FROM fct_atenciones WHERE id_cliente IS NOT NULL AND fecha_atencion IS NOT NULL"
_TIMED_EVENTS = "SELECT DISTINCT * FROM fct_eventos_app WHERE id_cliente IS NOT NULL AND fecha_evento IS NOT NULL"
_CURRENT_CUSTOMERS = f"""
SELECT id_cliente, ciudad, segmento FROM ({CLEAN_CUSTOMERS}) WHERE id_cliente IS NOT NULL
QUALIFY fila = max(fila) OVER (PARTITION BY id_cliente)
"""

CHANNEL_COUNTS = f"""
SELECT canal_ingreso AS canal, count(*) AS conteo FROM ({CLEAN_VISITS}) WHERE canal_ingreso IS NOT NULL GROUP BY ALL
"""

HEADLINE_KPIS = f"""
SELECT count(*) AS total_atenciones, coalesce({BILLED}, 0) AS total_facturado,
       avg(valor_facturado) AS promedio_facturado,
       (SELECT coalesce(list(c ORDER BY conteo DESC, canal), []) FROM ({CHANNEL_COUNTS}) AS c) AS top_canales
FROM ({CLEAN_VISITS})
"""

DAILY_KPIS = f"""
SELECT fecha_proceso, canal_ingreso, estado, count(id_atencion) AS total_atenciones, {BILLED} AS total_facturado
FROM fct_atenciones WHERE fecha_proceso >= DATE '2025-06-18' GROUP BY ALL
"""

KPI_ROLLING_TREND = f"""
WITH days AS (
    SELECT unnest(generate_series(min(fecha_proceso), max(fecha_proceso), INTERVAL 1 DAY))::DATE AS fecha
    FROM fct_atenciones
), series AS (
    SELECT canal, fecha, count(fecha_proceso) AS visits, coalesce({BILLED}, 0) AS billed
    FROM (SELECT fecha, unnest(['APP', 'WEB', 'CALL_CENTER', 'OTRO']) AS canal FROM days)
    LEFT JOIN fct_atenciones
        ON fecha = fecha_proceso AND canal = if(canal_ingreso IN ('APP', 'WEB', 'CALL_CENTER'), canal_ingreso, 'OTRO')
    GROUP BY ALL
)
SELECT *, sum(billed) OVER (by_day ROWS 6 PRECEDING) AS billed_7d,
       coalesce(sum(billed) OVER (by_day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS billed_prior_7d,
       sum(billed) OVER (PARTITION BY canal, date_trunc('month', fecha) ORDER BY fecha) AS billed_month
FROM series WINDOW by_day AS (PARTITION BY canal ORDER BY fecha)
"""

KPI_RESTATEMENTS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id_atencion ORDER BY fecha_atencion DESC NULLS LAST, fila) AS place
    FROM ({TYPED_VISITS}) WHERE id_atencion IS NOT NULL AND fecha_proceso IS NOT NULL
), judged AS (
    SELECT *, NOT EXISTS (FROM ranked AS b WHERE b.id_atencion = a.id_atencion
                          AND b.place < a.place AND b.fecha_proceso <= a.fecha_proceso) AS published
    FROM ranked AS a
)
SELECT fecha_proceso, count(*) FILTER (published) AS published_visits,
       coalesce(sum(valor_facturado) FILTER (published), 0) AS published_total,
       count(*) FILTER (place = 1) AS final_visits, coalesce(sum(valor_facturado) FILTER (place = 1), 0) AS final_total
FROM judged GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE = """
SELECT fecha_atencion::DATE AS visit_date, count(*) AS visits, count(*) FILTER (days < 0) AS early,
       count(*) FILTER (days = 0) AS same_day, count(*) FILTER (days BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (days > 7) AS later, max(days)::INT AS max_lag,
       coalesce(sum(valor_facturado) FILTER (days > 0 AND NOT isnan(valor_facturado)), 0) AS late_billed
FROM (SELECT *, fecha_proceso - fecha_atencion::DATE AS days FROM fct_atenciones) WHERE days IS NOT NULL GROUP BY ALL
"""

REVENUE_BY_CITY_SEGMENT = f"""
SELECT ['city_segment', 'city', 'segment', 'total'][grouping(ciudad, segmento) + 1] AS grain, ciudad, segmento,
       count(*) AS visits, count(DISTINCT id_cliente) AS customers, {BILLED} AS billed,
       avg(valor_facturado) FILTER (NOT isnan(valor_facturado)) AS mean_billed
FROM (SELECT id_cliente, valor_facturado, coalesce(ciudad, 'Desconocido') AS ciudad,
             coalesce(segmento, 'DESCONOCIDO') AS segmento
      FROM fct_atenciones LEFT JOIN ({_CURRENT_CUSTOMERS}) USING (id_cliente))
GROUP BY CUBE (ciudad, segmento) HAVING count(*) > 0
"""

TOP_PROCEDURES = """
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY round(billed, 2) DESC, codigo_cups))::INT AS place,
       codigo_cups, visits, billed, billed / nullif(sum(billed) OVER (PARTITION BY month_start), 0) AS share
FROM (SELECT date_trunc('month', fecha_proceso)::DATE AS month_start, codigo_cups, count(*) AS visits,
             sum(valor_facturado) AS billed
      FROM fct_atenciones WHERE fecha_proceso IS NOT NULL AND codigo_cups IS NOT NULL AND NOT isnan(valor_facturado)
      GROUP BY ALL)
QUALIFY place <= 10
"""

BILLING_OUTLIERS = """
SELECT id_atencion, codigo_cups, valor_facturado, median(valor_facturado) OVER code AS median_amount,
       valor_facturado / median_amount AS ratio, if(ratio > 1, 'high', 'low') AS direction
FROM fct_atenciones WHERE codigo_cups IS NOT NULL AND isfinite(valor_facturado) AND valor_facturado > 0
WINDOW code AS (PARTITION BY codigo_cups)
QUALIFY count(*) OVER code >= 5 AND (valor_facturado > 4 * median_amount OR valor_facturado < median_amount / 4)
"""

DOUBLE_BILLING = f"""
WITH bills AS (
    SELECT DISTINCT id_atencion, id_cliente, codigo_cups, valor_facturado, fecha_atencion FROM ({_TIMED_VISITS})
    WHERE id_atencion IS NOT NULL AND codigo_cups IS NOT NULL AND isfinite(valor_facturado) AND valor_facturado > 0
), followed AS (
    SELECT *, lag(id_atencion) OVER alike AS previous_id,
           epoch_us(fecha_atencion) - epoch_us(lag(fecha_atencion) OVER alike) AS gap
    FROM bills
    WINDOW alike AS (PARTITION BY id_cliente, codigo_cups, valor_facturado ORDER BY fecha_atencion, id_atencion)
)
SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds FROM followed
WHERE previous_id <> id_atencion AND gap <= 3600000000
"""

RECURRING_CUSTOMERS = """
SELECT id_cliente, count(id_atencion) AS conteo FROM fct_atenciones
WHERE fecha_atencion >= TIMESTAMPTZ '2025-05-26 00:00:00+00' GROUP BY ALL HAVING count(id_atencion) > 1
"""

ROLLING_RECURRENCE = f"""
WITH visits AS (SELECT id_cliente, fecha_atencion::DATE AS seen FROM ({_TIMED_VISITS}) WHERE id_atencion IS NOT NULL),
days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS fecha FROM visits),
counted AS (
    SELECT fecha, id_cliente, count(seen) AS n FROM days LEFT JOIN visits ON seen BETWEEN fecha - 30 AND fecha
    GROUP BY ALL
)
SELECT fecha, count(id_cliente) AS active_customers, count(*) FILTER (n > 1) AS recurring_customers,
       recurring_customers / nullif(active_customers, 0) AS recurrence_rate
FROM counted GROUP BY fecha
"""

REVISIT_RATE_BY_DIAGNOSIS = f"""
WITH care_days AS (
    SELECT DISTINCT id_cliente, diagnostico, fecha_atencion::DATE AS seen FROM ({_TIMED_VISITS})
    WHERE diagnostico NOT IN ('', 'ERROR_JSON', 'ERROR_VALIDATION')
)
SELECT diagnostico, count(*) AS index_days, count(*) FILTER (gap <= 30) AS revisits,
       revisits / index_days AS revisit_rate, avg(gap) FILTER (gap <= 30) AS mean_gap_days
FROM (SELECT *, lead(seen) OVER (PARTITION BY id_cliente, diagnostico ORDER BY seen) - seen AS gap FROM care_days)
WHERE seen <= DATE '2025-05-31' GROUP BY diagnostico
"""

COHORT_RETENTION = f"""
WITH visits AS (
    SELECT *, date_trunc('month', min(fecha_atencion) OVER (PARTITION BY id_cliente))::DATE AS cohort
    FROM ({_TIMED_VISITS})
), sizes AS (SELECT cohort, count(DISTINCT id_cliente) AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort, date_diff('month', cohort, fecha_atencion::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT id_cliente) AS active_customers, active_customers / cohort_size AS retention,
       coalesce({BILLED}, 0) AS billed
FROM visits JOIN sizes USING (cohort) GROUP BY 1, 2, 3
"""

CARE_EPISODES = f"""
WITH RECURSIVE visits AS ({_TIMED_VISITS}),
episodes AS (
    SELECT id_cliente, 1 AS episode_no, min(fecha_atencion) AS episode_start FROM visits GROUP BY id_cliente
    UNION ALL
    SELECT id_cliente, episode_no + 1, min(fecha_atencion) FROM episodes JOIN visits USING (id_cliente)
    WHERE fecha_atencion > episode_start + INTERVAL 720 HOUR GROUP BY id_cliente, episode_no
)
SELECT id_cliente, episode_no, episode_start, max(fecha_atencion) AS last_visit, count(*) AS visits,
       coalesce({BILLED}, 0) AS billed
FROM episodes JOIN visits USING (id_cliente)
WHERE fecha_atencion BETWEEN episode_start AND episode_start + INTERVAL 720 HOUR GROUP BY ALL
"""

CUSTOMER_PROFILE = f"""
WITH history AS (
    SELECT id_cliente, count(*) AS visits, {BILLED} AS billed, min(fecha_atencion) AS first_visit,
           max(fecha_atencion) AS last_visit
    FROM fct_atenciones GROUP BY ALL
), channels AS (
    SELECT id_cliente, canal_ingreso AS main_channel FROM fct_atenciones WHERE canal_ingreso IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY count(*) DESC, canal_ingreso) = 1
), activity AS (
    SELECT id_cliente, count(*) AS event_count, count(*) FILTER (tipo_evento = 'ERROR') AS errors,
           count(*) FILTER (tipo_evento = 'COMPRA') AS purchases, max(fecha_evento) AS last_event
    FROM fct_eventos_app GROUP BY ALL
)
SELECT id_cliente, ciudad, segmento, coalesce(visits, 0) AS visits, coalesce(billed, 0) AS billed, first_visit,
       last_visit, main_channel, coalesce(event_count, 0) AS event_count, coalesce(errors, 0) AS errors,
       coalesce(purchases, 0) AS purchases, last_event
FROM ({_CURRENT_CUSTOMERS}) LEFT JOIN history USING (id_cliente) LEFT JOIN channels USING (id_cliente)
LEFT JOIN activity USING (id_cliente)
"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE holdings AS (
    FROM (SELECT id_cliente, documento FROM ({CLEAN_CUSTOMERS})
          UNION SELECT id_cliente, documento_cliente FROM fct_atenciones)
    WHERE id_cliente IS NOT NULL
), links AS (
    SELECT DISTINCT a.id_cliente AS origin, b.id_cliente AS other
    FROM holdings AS a JOIN holdings AS b USING (documento) WHERE trim(documento, '0') <> ''
), reached AS (
    SELECT id_cliente, id_cliente AS root FROM holdings
    UNION SELECT other, root FROM reached JOIN links ON origin = id_cliente WHERE root < other
)
SELECT id_cliente, min(root) AS cluster_id, count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reached GROUP BY id_cliente
"""

PHYSICIAN_WORKLOAD = f"""
WITH split AS (
    SELECT *, regexp_extract_all(replace(strip_accents(lower(medico)), '.', ' '), '{NOT_SPACE}+') AS words
    FROM fct_atenciones WHERE medico NOT IN ('ERROR_JSON', 'ERROR_VALIDATION')
)
SELECT array_to_string(if(words[1] IN ('dr', 'dra'), words[2:], words), ' ') AS physician,
       count(DISTINCT medico) AS spellings, count(*) AS visits, count(DISTINCT id_cliente) AS customers,
       count(DISTINCT fecha_atencion::DATE) AS active_days, {BILLED} AS billed
FROM split WHERE physician <> '' GROUP BY ALL
"""

APP_SESSIONS = f"""
WITH gaps AS (
    SELECT *, fecha_evento > lag(fecha_evento) OVER (PARTITION BY id_cliente ORDER BY fecha_evento) + INTERVAL 30 MINUTE
              AS opens
    FROM ({_TIMED_EVENTS})
), numbered AS (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY id_cliente ORDER BY fecha_evento) AS n FROM gaps)
SELECT id_cliente, min(fecha_evento) AS session_start, max(fecha_evento) AS session_end, count(*) AS event_count,
       count(*) FILTER (tipo_evento = 'ERROR') AS errors, count(*) FILTER (tipo_evento = 'COMPRA') AS purchases
FROM numbered GROUP BY id_cliente, n
"""

APP_FUNNEL = f"""
WITH days AS (
    SELECT fecha_evento::DATE AS fecha, min(fecha_evento) FILTER (tipo_evento = 'LOGIN') AS login,
           list(fecha_evento) FILTER (tipo_evento = 'CLICK') AS clicks,
           max(fecha_evento) FILTER (tipo_evento = 'COMPRA') AS purchase
    FROM ({_TIMED_EVENTS}) GROUP BY id_cliente, fecha
)
SELECT fecha, count(*) AS logged_in, count(click) AS clicked, count(*) FILTER (purchase > click) AS purchased,
       purchased / logged_in AS conversion
FROM (SELECT *, list_min([t FOR t IN clicks IF t > login]) AS click FROM days) WHERE login IS NOT NULL GROUP BY fecha
"""

PURCHASES_WITHOUT_LOGIN = f"""
SELECT DISTINCT id_evento, id_cliente, fecha_evento, last_login
FROM (SELECT *, max(fecha_evento) FILTER (tipo_evento = 'LOGIN') OVER (PARTITION BY id_cliente ORDER BY fecha_evento)
                AS last_login
      FROM ({_TIMED_EVENTS}))
WHERE tipo_evento = 'COMPRA' AND (last_login IS NULL OR last_login < fecha_evento - INTERVAL 24 HOUR)
"""

SAME_DAY_JOIN = """
SELECT id_atencion, id_cliente, fecha_atencion, tipo_evento, fecha_evento
FROM fct_atenciones AS visits JOIN fct_eventos_app USING (id_cliente)
WHERE fecha_atencion::DATE = fecha_evento::DATE AND visits.fecha_proceso >= DATE '2025-01-01'
"""

LAST_EVENT_BEFORE_VISIT = """
SELECT id_atencion, v.id_cliente, fecha_atencion, count(fecha_evento) OVER (PARTITION BY n) AS events_before,
       id_evento, tipo_evento, fecha_evento
FROM (SELECT *, row_number() OVER () AS n FROM fct_atenciones) AS v
LEFT JOIN fct_eventos_app AS e
    ON e.id_cliente = v.id_cliente AND fecha_evento BETWEEN fecha_atencion - INTERVAL 24 HOUR AND fecha_atencion
QUALIFY 1 = row_number() OVER (
    PARTITION BY n ORDER BY fecha_evento DESC, id_evento DESC NULLS LAST, tipo_evento DESC NULLS LAST)
"""

ERRORS_TO_CALL_CENTER = f"""
WITH days AS (
    SELECT id_cliente, min(fecha_evento) AS opened, count(*) FILTER (tipo_evento = 'ERROR') > 0 AS had_error
    FROM ({_TIMED_EVENTS}) GROUP BY id_cliente, fecha_evento::DATE
), judged AS (
    SELECT *, EXISTS (FROM fct_atenciones AS v WHERE v.id_cliente = days.id_cliente AND canal_ingreso = 'CALL_CENTER'
                      AND fecha_atencion BETWEEN opened AND opened + INTERVAL 24 HOUR) AS followed
    FROM days
)
SELECT date_trunc('month', opened)::DATE AS month_start, had_error, count(*) AS app_days,
       count(*) FILTER (followed) AS followed_days, followed_days / app_days AS follow_rate
FROM judged GROUP BY 1, 2
"""
