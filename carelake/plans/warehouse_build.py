"""Full build of the warehouse and its four standard reports from a single delivery."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from carelake.analytics.customers import recurring_customers
from carelake.analytics.journeys import join_same_day_events
from carelake.analytics.kpis import daily_kpis
from carelake.cleaning.events import clean_events
from carelake.cleaning.visits import clean_visits
from carelake.functions.times import as_utc
from carelake.session import run_concurrently
from carelake.sources.scratch import materialize, scratch_scope
from carelake.sources.tables import write_parquet
from carelake.warehouse.loads import to_event_facts, load_staging, load_visit_facts
from carelake.warehouse.repair import duplicate_keys
from carelake.warehouse.tables import Warehouse

_BILLING_COLUMNS = ("valor_facturado", "total_facturado")


@scratch_scope()
def build_warehouse(
    warehouse: Warehouse,
    raw_visits: DataFrame,
    raw_events: DataFrame,
    as_of: datetime | None = None,
) -> dict[str, DataFrame]:
    """Create or replace staging, both fact tables and the reports as of `as_of` (default now).

    Returns the written tables by name. Rebuilding changes only the load timestamps.
    """
    as_of = as_utc(as_of)
    visits = materialize(clean_visits(raw_visits))
    run_concurrently(
        warehouse.spark,
        lambda: load_staging(warehouse, visits),
        lambda: load_visit_facts(warehouse, visits),
        lambda: warehouse.event_facts.overwrite(
            to_event_facts(clean_events(raw_events))
        ),
    )
    facts = warehouse.visit_facts.read()
    events = warehouse.event_facts.read()
    reports = {
        "daily_kpis": daily_kpis(facts, as_of.date()),
        "recurring_customers": recurring_customers(facts, as_of),
        "duplicate_keys": duplicate_keys(facts),
        "same_day_join": join_same_day_events(facts, events),
    }
    writes = [
        partial(write_parquet, report, warehouse.path(name))
        for name, report in reports.items()
    ]
    published = dict(zip(reports, run_concurrently(warehouse.spark, *writes)))
    return {
        "stg_atenciones": warehouse.staging.read(),
        "fct_atenciones": facts,
        "fct_eventos_app": events,
    } | published


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, if it has a billing column, its total billed amount."""

    def summarize(name: str, table: DataFrame) -> DataFrame:
        amount_sql = next(
            (column for column in _BILLING_COLUMNS if column in table.columns),
            "double(NULL)",
        )
        return table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"sum({amount_sql}) AS billed",
        )

    return reduce(
        DataFrame.union, (summarize(name, table) for name, table in tables.items())
    )
