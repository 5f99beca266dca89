"""Entry points that run the data quality checks on a data directory. Output tables are written to scratch space."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from carelake.cleaning.customers import audit_customers, clean_customers
from carelake.cleaning.events import audit_events
from carelake.cleaning.visits import audit_visits
from carelake.operators.sizing import repartition_if_small
from carelake.quality import cities, duplicates, issues, profiles, report, validity
from carelake.sources.scratch import materialize, new_scratch_path
from carelake.sources.tables import load_table, write_parquet


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full audit trail from cleaning the three raw tables."""
    audit_trail = issues.all_issues(*_load_audited_tables(spark, data_dir)).drop(
        "position"
    )
    return write_parquet(audit_trail, new_scratch_path(spark, "quality_issues"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON quality report and return its numbered messages."""
    audited = _load_audited_tables(spark, data_dir)
    audit_trail = materialize(issues.all_issues(*audited))
    counters = report.dataset_counters(*audited)
    return report.write_report(
        counters, audit_trail, new_scratch_path(spark, "quality_report")
    ).details


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's four uncapped counters."""
    return report.report_summary(
        report.dataset_counters(*_load_audited_tables(spark, data_dir))
    )


def issue_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 500 messages in each cleanup category."""
    return report.cleanup_samples(
        issues.all_issues(*_load_audited_tables(spark, data_dir))
    )


def discarded_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw visit dropped by deduplication, with the retained row, the reason and the differing columns."""
    return duplicates.find_discarded_duplicates(
        load_table(spark, data_dir, "atenciones")
    )


def quality_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of visits with malformed JSON or null critical fields, per date and overall."""
    return validity.error_rates(audit_visits(load_table(spark, data_dir, "atenciones")))


def visit_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted and quarantined visits, and return the quarantined rows with their failure reasons."""
    visits = audit_visits(load_table(spark, data_dir, "atenciones"))
    return validity.quarantine_visits(
        visits,
        load_table(spark, data_dir, "clientes"),
        new_scratch_path(spark, "visits"),
    )


def orphan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits in the fact table with no matching customer."""
    load = partial(load_table, spark, data_dir)
    return validity.find_orphan_visits(load("fct_atenciones"), load("clientes"))


def procedure_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits in the fact table whose procedure code was not valid on the visit date."""
    load = partial(load_table, spark, data_dir)
    return validity.find_invalid_procedure_codes(
        load("fct_atenciones"), load("catalogo_cups")
    )


def document_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identity numbers in the visits fact table that do not match the customer's records."""
    load = partial(load_table, spark, data_dir)
    return validity.find_document_mismatches(
        load("fct_atenciones"), clean_customers(load("clientes"))
    )


def detail_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types observed in the visits' JSON details."""
    details = load_table(spark, data_dir, "atenciones").select(
        "fecha_proceso", "json_detalle"
    )
    return profiles.detail_key_inventory(repartition_if_small(details))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw tables."""
    tables = {
        name: load_table(spark, data_dir, name)
        for name in ("atenciones", "clientes", "eventos_app")
    }
    return reduce(
        DataFrame.union,
        (profiles.profile_columns(df, name) for name, df in tables.items()),
    )


def city_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to the most frequent spelling within an edit distance of 2."""
    return cities.merge_city_spellings(load_table(spark, data_dir, "clientes"))


def _load_audited_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    load = partial(load_table, spark, data_dir)
    return (
        audit_visits(load("atenciones")),
        audit_customers(load("clientes")),
        audit_events(load("eventos_app")),
    )
