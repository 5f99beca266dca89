"""Data quality report for a cleaning run: uncapped counters, all critical errors and a sample of cleanups."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import to_sql_literals
from carelake.operators.ranking import add_global_row_number, top_k_per_key
from carelake.quality.issues import (
    CLEANUPS_CITY,
    CLEANUPS_DOCUMENT,
    CRITICAL_ERRORS,
    DATASETS,
    issue_counts,
)
from carelake.session import run_concurrently

SAMPLES_PER_CATEGORY = 500
SUMMARY_COUNTERS = (
    CRITICAL_ERRORS,
    CLEANUPS_DOCUMENT,
    CLEANUPS_CITY,
    "duplicates_removed",
)


class QualityReport(NamedTuple):
    """The sections of a written report: run totals, per-dataset counters and issue messages."""

    summary: DataFrame
    datasets: DataFrame
    details: DataFrame


def issue_message() -> Column:
    """Format the report message for an issue. A null record ID is shown as N/A."""
    record_id = F.expr("coalesce(string(record_id), 'N/A')")
    category = F.col("category")
    change = F.format_string("Cleaned '%s' to '%s'", "original", "cleaned")
    return (
        F.when(
            category == CLEANUPS_DOCUMENT,
            F.format_string("ID %s (%s) - %s", record_id, "dataset", change),
        )
        .when(
            category == CLEANUPS_CITY, F.format_string("ID %s - %s", record_id, change)
        )
        .otherwise(F.format_string("ID %s - %s", record_id, "cleaned"))
    )


def cleanup_samples(issues: DataFrame, limit: int = SAMPLES_PER_CATEGORY) -> DataFrame:
    """Return the first `limit` entries in each cleanup category. The limit is shared across datasets."""
    cleanups = issues.filter(F.col("category") != CRITICAL_ERRORS)
    return _entries(
        top_k_per_key(cleanups, ["category"], _report_sort_keys(), limit, "entry_no")
    )


def report_details(issues: DataFrame, limit: int = SAMPLES_PER_CATEGORY) -> DataFrame:
    """Return numbered messages for all critical errors and the cleanup samples."""
    # Exclude the invalid JSON from the sort: it can be large, and critical error messages do not include it.
    critical = issues.filter(F.col("category") == CRITICAL_ERRORS).withColumn(
        "original", F.lit("")
    )
    return _entries(
        add_global_row_number(critical, _report_sort_keys(), "entry_no")
    ).union(cleanup_samples(issues, limit))


def dataset_counters(
    visits: DataFrame, customers: DataFrame, events: DataFrame
) -> DataFrame:
    """Count input rows, output rows, removed duplicates and issues by category for each audited table."""
    count_exprs = (
        "dataset",
        "rows_in",
        "rows_out",
        "rows_in - rows_out AS duplicates_removed",
    )
    return issue_counts(visits, customers, events).selectExpr(
        *count_exprs, CRITICAL_ERRORS, CLEANUPS_DOCUMENT, CLEANUPS_CITY
    )


def report_summary(counters: DataFrame) -> DataFrame:
    """Sum the four summary counters across datasets."""
    return counters.agg(*(F.sum(name).alias(name) for name in SUMMARY_COUNTERS))


def write_report(
    counters: DataFrame, issues: DataFrame, report_dir: str
) -> QualityReport:
    """Write each report section as a JSON Lines directory. Details are unbounded, so they stay distributed."""
    spark = issues.sparkSession

    def write_section(df: DataFrame, name: str) -> DataFrame:
        df.write.json(f"{report_dir}/{name}", mode="overwrite", ignoreNullFields=False)
        return spark.read.json(f"{report_dir}/{name}", df.schema)

    def write_counters() -> tuple[DataFrame, DataFrame]:
        datasets = write_section(counters, "datasets")
        return write_section(report_summary(datasets), "summary"), datasets

    details, totals = run_concurrently(
        spark, lambda: write_section(report_details(issues), "details"), write_counters
    )
    return QualityReport(*totals, details)


def _report_sort_keys() -> list[Column]:
    dataset_rank = F.expr(
        f"array_position(array({to_sql_literals(DATASETS)}), dataset)"
    )
    return [dataset_rank, F.asc_nulls_last("position"), F.col("original")]


def _entries(numbered_issues: DataFrame) -> DataFrame:
    entry_no = F.col("entry_no").cast("bigint")
    return numbered_issues.select(
        "category", entry_no, "dataset", "record_id", issue_message().alias("message")
    )
