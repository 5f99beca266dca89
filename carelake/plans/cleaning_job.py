"""Cleaning job that turns a folder of raw files into three cleaned tables, an audit trail and a quality report."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carelake.cleaning.customers import CUSTOMER_AUDIT_COLUMNS, audit_customers
from carelake.cleaning.events import EVENT_AUDIT_COLUMNS, audit_events
from carelake.cleaning.visits import VISIT_AUDIT_COLUMNS, audit_visits
from carelake.functions.text import to_sql_literals
from carelake.quality.issues import all_issues, event_issues
from carelake.quality.report import dataset_counters, issue_message, write_report
from carelake.session import run_concurrently
from carelake.sources.csv_files import read_customers, read_visits
from carelake.sources.json_files import read_events
from carelake.sources.publishing import TableDirectory
from carelake.sources.scratch import materialize, scratch_scope
from carelake.sources.tables import write_parquet

# Paths relative to the input folder. Each may be a single file or a folder of files.
VISITS_FILE = "atenciones.csv"
CUSTOMERS_FILE = "clientes.csv"
EVENTS_FILE = "eventos_app.json"

# Paths relative to the output folder.
CLEANED_VISITS = "atenciones_cleaned.parquet"
CLEANED_CUSTOMERS = "clientes_cleaned.parquet"
CLEANED_EVENTS = "eventos_app_cleaned.parquet"
QUALITY_ISSUES = "quality_issues.parquet"
QUALITY_REPORT = "quality_report"


@scratch_scope()
def run_cleaning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    strict: bool = False,
    discover_fields: bool = False,
) -> DataFrame:
    """Clean a delivery and return each dataset's row counts and quality counters.

    Each table is parsed once and written once. All three are staged before anything is published, so invalid input, or
    an unparseable timestamp in `strict` mode, leaves the previous output intact. Every output is overwritten, so reruns
    are safe. With `discover_fields`, event fields are inferred from the files instead of using the declared schema.
    """
    with ExitStack() as stack:

        def stage(
            name: str, audited: DataFrame, audit_cols: tuple[str, ...]
        ) -> tuple[DataFrame, Callable[[], None]]:
            table = TableDirectory(spark, f"{output_dir}/{name}")
            staged = stack.enter_context(table.staging())
            stack.callback(audited.persist().unpersist)
            table.stage(staged, audited.drop(*audit_cols).write)
            return audited, partial(table.publish, staged)

        def stage_visits() -> tuple:
            raw = read_visits(spark, f"{input_dir}/{VISITS_FILE}")
            return stage(CLEANED_VISITS, audit_visits(raw, strict), VISIT_AUDIT_COLUMNS)

        def stage_customers() -> tuple:
            raw = read_customers(spark, f"{input_dir}/{CUSTOMERS_FILE}")
            return stage(
                CLEANED_CUSTOMERS, audit_customers(raw), CUSTOMER_AUDIT_COLUMNS
            )

        def stage_events() -> tuple:
            raw = read_events(spark, f"{input_dir}/{EVENTS_FILE}", discover_fields)
            return stage(CLEANED_EVENTS, audit_events(raw, strict), EVENT_AUDIT_COLUMNS)

        tables, publish_callbacks = zip(
            *run_concurrently(spark, stage_visits, stage_customers, stage_events)
        )

        def write_quality_outputs() -> DataFrame:
            issues = write_parquet(
                all_issues(*tables), f"{output_dir}/{QUALITY_ISSUES}"
            )
            return write_report(
                dataset_counters(*tables), issues, f"{output_dir}/{QUALITY_REPORT}"
            ).datasets

        return run_concurrently(spark, write_quality_outputs, *publish_callbacks)[0]


@scratch_scope()
def clean_event_delivery(
    spark: SparkSession, path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Clean an event delivery, inferring its fields from the files, and write it with its audit trail.

    Returns a single summary row. Counts that depend on a missing field are 0.
    """
    events = materialize(
        audit_events(read_events(spark, path, discover_fields=True), strict)
    )
    cleaned = write_parquet(
        events.drop(*EVENT_AUDIT_COLUMNS), f"{output_dir}/{CLEANED_EVENTS}"
    )
    issues = event_issues(events).withColumn("message", issue_message())
    issues = write_parquet(issues, f"{output_dir}/{QUALITY_ISSUES}")

    date_sql = "fecha_proceso" if "fecha_proceso" in cleaned.columns else "date(NULL)"
    written = cleaned.selectExpr("true AS is_event", f"{date_sql} AS day").unionByName(
        issues, allowMissingColumns=True
    )
    return written.selectExpr(
        f"CAST(array({to_sql_literals(sorted(cleaned.columns))}) AS array<string>) AS out_columns",
        "count(is_event) AS row_count",
        "count(day) AS dated_rows",
        "count(category) AS cleanups_document",
        "count(category) - count(record_id) AS cleanups_without_id",
    )
