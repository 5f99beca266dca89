"""Business rule validation for visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.cleaning.customers import is_valid_identity_number
from carelake.cleaning.detail import has_invalid_detail
from carelake.cleaning.visits import UNKNOWN_STATUS, VISIT_AUDIT_COLUMNS
from carelake.functions.text import quoted
from carelake.functions.times import utc_date
from carelake.operators.joins import semi_join, lookup_join
from carelake.session import run_concurrently
from carelake.sources.scratch import materialize, scratch_scope
from carelake.sources.tables import write_parquet

CRITICAL_FIELDS = ("id_atencion", "id_cliente", "fecha_atencion", "valor_facturado")


def error_rates(
    audited: DataFrame, critical_fields: tuple[str, ...] = CRITICAL_FIELDS
) -> DataFrame:
    """Compute the percentage of visits with an invalid JSON detail or a null critical field, per date and overall."""
    has_null_field = F.expr(" OR ".join(f"{name} IS NULL" for name in critical_fields))
    counters = {
        "visits": F.count("*"),
        "bad_json": F.count_if(has_invalid_detail()),
        "null_critical": F.count_if(has_null_field),
        "bad_visits": F.count_if(has_invalid_detail() | has_null_field),
    }
    daily_counts = materialize(
        audited.groupBy("fecha_proceso").agg(
            *(expr.alias(name) for name, expr in counters.items())
        )
    )
    totals = daily_counts.selectExpr(
        "'load'", "date(NULL)", *(f"coalesce(sum({name}), 0)" for name in counters)
    )
    error_pct = F.expr("try_divide(100D * bad_visits, visits)")
    return (
        daily_counts.selectExpr("'day' AS scope", "*")
        .union(totals)
        .withColumn("error_pct", error_pct)
    )


def with_validation_errors(audited: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the cleaned visits with a `reasons` array listing the validation rules each row fails."""
    failure_conditions = {
        "missing_id": F.expr("id_atencion IS NULL"),
        "unknown_customer": F.expr("registered IS NULL"),
        "missing_time": F.expr("fecha_atencion IS NULL OR fecha_proceso IS NULL"),
        "bad_amount": F.expr("valor_facturado IS NULL OR valor_facturado < 0"),
        "unknown_status": F.col("estado").isin("", UNKNOWN_STATUS),
        "bad_detail": has_invalid_detail(),
    }
    reasons = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    joined = lookup_join(
        audited,
        _customer_ids(customers).withColumn("registered", F.lit(True)),
        ["id_cliente"],
    )
    return joined.select(*map(quoted, audited.columns), reasons.alias("reasons")).drop(
        *VISIT_AUDIT_COLUMNS
    )


@scratch_scope()
def quarantine_visits(
    audited: DataFrame, customers: DataFrame, output_dir: str
) -> DataFrame:
    """Split visits into the `accepted` and `quarantine` tables, overwriting both, and return the quarantined rows."""
    validated = materialize(with_validation_errors(audited, customers))
    _, quarantined = run_concurrently(
        audited.sparkSession,
        lambda: write_parquet(
            validated.filter("size(reasons) = 0").drop("reasons"),
            f"{output_dir}/accepted",
        ),
        lambda: write_parquet(
            validated.filter("size(reasons) > 0"), f"{output_dir}/quarantine"
        ),
    )
    return quarantined


def find_orphan_visits(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return visits in the fact table whose customer ID is null or has no matching customer."""
    return lookup_join(
        facts, _customer_ids(customers), ["id_cliente"], "left_anti"
    ).selectExpr(
        "id_atencion",
        "id_cliente",
        "fecha_proceso",
        "valor_facturado",
        "if(id_cliente IS NULL, 'missing_customer', 'unknown_customer') AS reason",
    )


def find_invalid_procedure_codes(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return visits in the fact table whose procedure code was not valid on the visit date, with the reason."""
    validity_periods = catalogue.withColumnRenamed("codigo_cups", "code")
    in_period = F.expr(
        "day BETWEEN coalesce(vigente_desde, day) AND coalesce(vigente_hasta, day)"
    )
    join_condition = (F.col("codigo_cups") == F.col("code")) & in_period
    invalid_visits = facts.withColumn("day", utc_date("fecha_atencion")).join(
        validity_periods, join_condition, "left_anti"
    )
    known_codes = catalogue.selectExpr("codigo_cups", "true AS listed").distinct()
    return lookup_join(invalid_visits, known_codes, ["codigo_cups"]).selectExpr(
        "id_atencion",
        "codigo_cups",
        "fecha_atencion",
        "valor_facturado",
        """CASE WHEN codigo_cups IS NULL THEN 'missing_code'
                WHEN listed IS NULL THEN 'unknown_code'
                WHEN fecha_atencion IS NULL THEN 'missing_time'
                ELSE 'not_in_force' END AS reason""",
    )


def find_document_mismatches(
    facts: DataFrame, cleaned_customers: DataFrame
) -> DataFrame:
    """Return identity numbers on visits that do not match the customer's records, with any registered owners."""
    join_keys = ["id_cliente", "documento_cliente"]
    has_valid_keys = F.col("id_cliente").isNotNull() & is_valid_identity_number(
        F.col("documento_cliente")
    )
    registered_documents = cleaned_customers.selectExpr(
        "id_cliente", "documento AS documento_cliente"
    )
    registered_documents = materialize(
        registered_documents.filter(has_valid_keys).distinct()
    )
    visit_counts = (
        facts.groupBy(*join_keys)
        .agg(F.count("*").alias("visits"))
        .filter(has_valid_keys)
    )
    mismatches = semi_join(
        visit_counts.join(registered_documents, join_keys, "left_anti"),
        registered_documents,
        ["id_cliente"],
    )
    by_document = registered_documents.groupBy("documento_cliente")
    owners = by_document.agg(
        F.count("*").alias("owners"), F.min("id_cliente").alias("owner_id")
    )
    return lookup_join(mismatches, owners, ["documento_cliente"]).selectExpr(
        *join_keys, "visits", "coalesce(owners, 0) AS owners", "owner_id"
    )


def _customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("id_cliente").distinct()
