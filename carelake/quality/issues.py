"""Data quality audit trail with one row per modified identity number, modified city or invalid JSON detail.

Issues are derived from the cleaned data rather than logged as a side effect of cleaning, so task retries cannot
create duplicates.
"""

from pyspark.sql import DataFrame

CRITICAL_ERRORS = "critical_errors"
CLEANUPS_DOCUMENT = "cleanups_document"
CLEANUPS_CITY = "cleanups_city"
CATEGORIES = (CRITICAL_ERRORS, CLEANUPS_DOCUMENT, CLEANUPS_CITY)

# Listed in report order.
DATASETS = ("atenciones", "clientes", "eventos")

# Maps each category to the SQL expressions for its (original, cleaned) values.
ChangeExpressions = dict[str, tuple[str, str]]

_VISIT_CHANGES = {
    CLEANUPS_DOCUMENT: ("raw_document", "documento_cliente"),
    CRITICAL_ERRORS: ("json_detalle", "outcome"),
}
_CUSTOMER_CHANGES = {
    CLEANUPS_DOCUMENT: ("raw_document", "documento"),
    CLEANUPS_CITY: ("raw_city", "ciudad"),
}


def visit_issues(audited: DataFrame) -> DataFrame:
    """Extract issues from the output of audit_visits()."""
    return _extract_issues(
        audited, "atenciones", "id_atencion", "id_atencion", _VISIT_CHANGES
    )


def customer_issues(audited: DataFrame) -> DataFrame:
    """Extract issues from the output of audit_customers()."""
    return _extract_issues(audited, "clientes", "id_cliente", "fila", _CUSTOMER_CHANGES)


def event_issues(audited: DataFrame) -> DataFrame:
    """Extract issues from the output of audit_events(), allowing for missing source columns."""
    record_id = "id_evento" if "id_evento" in audited.columns else "bigint(NULL)"
    return _extract_issues(
        audited, "eventos", record_id, record_id, _event_changes(audited)
    )


def all_issues(visits: DataFrame, customers: DataFrame, events: DataFrame) -> DataFrame:
    """Union the issues (dataset, category, record_id, original, cleaned, position) of the three audited tables.

    `position` is the report's sort key within a dataset.
    """
    return (
        visit_issues(visits)
        .union(customer_issues(customers))
        .union(event_issues(events))
    )


def issue_counts(
    visits: DataFrame, customers: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute `rows_in`, `rows_out` and uncapped issue counts by category for each `dataset` in a single scan."""

    def count_issues(
        dataset: str, df: DataFrame, rows_in: str, changes: ChangeExpressions
    ) -> DataFrame:
        conditions = {
            category: _is_issue(f"'{category}'", *change)
            for category, change in changes.items()
        }
        counters = [
            f"count_if({conditions.get(category, 'false')}) AS {category}"
            for category in CATEGORIES
        ]
        return df.selectExpr(
            f"'{dataset}' AS dataset",
            f"{rows_in} AS rows_in",
            "count(*) AS rows_out",
            *counters,
        )

    return (
        count_issues("atenciones", visits, "coalesce(sum(versions), 0)", _VISIT_CHANGES)
        .union(count_issues("clientes", customers, "count(*)", _CUSTOMER_CHANGES))
        .union(count_issues("eventos", events, "count(*)", _event_changes(events)))
    )


def _event_changes(audited: DataFrame) -> ChangeExpressions:
    has_customer_id = "id_cliente" in audited.columns
    return {
        CLEANUPS_DOCUMENT: (
            ("raw_document", "id_cliente")
            if has_customer_id
            else ("string(NULL)", "string(NULL)")
        )
    }


def _is_issue(category: str, original: str, cleaned: str) -> str:
    return f"{original} <> {cleaned} OR ({original} IS NOT NULL AND {category} = '{CRITICAL_ERRORS}')"


def _extract_issues(
    df: DataFrame,
    dataset: str,
    record_id: str,
    position: str,
    changes: ChangeExpressions,
) -> DataFrame:
    """Extract issues for all categories in a single pass, using each category's (original, cleaned) expressions."""
    stack_args = ", ".join(
        f"'{category}', {original}, {cleaned}"
        for category, (original, cleaned) in changes.items()
    )
    return (
        df.selectExpr(
            f"'{dataset}' AS dataset",
            f"{record_id} AS record_id",
            f"{position} AS position",
            f"stack({len(changes)}, {stack_args}) AS (category, original, cleaned)",
        )
        .filter(_is_issue("category", "original", "cleaned"))
        .select("dataset", "category", "record_id", "original", "cleaned", "position")
    )
