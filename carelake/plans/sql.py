"""DuckDB reference query for the warehouse build. Tests compare the Spark job's output against it."""

from carelake.analytics.sql import DAILY_KPIS, RECURRING_CUSTOMERS, SAME_DAY_JOIN
from carelake.cleaning.sql import CLEAN_VISITS
from carelake.warehouse.sql import DELIVERED_EVENT_FACTS, DUPLICATE_KEYS

WAREHOUSE_BUILD_JOB = f"""
WITH fct_atenciones AS ({CLEAN_VISITS}), fct_eventos_app AS ({DELIVERED_EVENT_FACTS})
SELECT unnest(['stg_atenciones', 'fct_atenciones']) AS table_name, count(*) AS row_count, sum(valor_facturado) AS billed
FROM fct_atenciones
UNION ALL SELECT 'fct_eventos_app', count(*), NULL FROM fct_eventos_app
UNION ALL SELECT 'daily_kpis', count(*), sum(total_facturado) FROM ({DAILY_KPIS})
UNION ALL SELECT 'recurring_customers', count(*), NULL FROM ({RECURRING_CUSTOMERS})
UNION ALL SELECT 'duplicate_keys', count(*), NULL FROM ({DUPLICATE_KEYS})
UNION ALL SELECT 'same_day_join', count(*), NULL FROM ({SAME_DAY_JOIN})
"""
