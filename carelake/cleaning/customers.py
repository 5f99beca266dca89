"""Customer cleaning: normalise the identity number, segment and city. No rows are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import (
    digits_only,
    fold_compatibility,
    null_if_missing,
    repair_mojibake,
    strip,
    title_case,
)
from carelake.operators.ranking import latest_per_key

UNKNOWN_CITY = "Desconocido"

# Columns returned by audit_customers() but excluded from the cleaned table.
CUSTOMER_AUDIT_COLUMNS = ("raw_document", "raw_city")


def normalize_city(city: Column) -> Column:
    """Remove accents, trim and title-case the city. Nulls become Desconocido."""
    return F.coalesce(title_case(strip(fold_compatibility(city))), F.lit(UNKNOWN_CITY))


def normalize_segment(segment: Column) -> Column:
    """Uppercase the segment, preserving whitespace, accents and nulls."""
    return F.upper(segment)


def audit_customers(raw_df: DataFrame) -> DataFrame:
    """Return cleaned customers with the raw identity number and city as audit columns."""
    document = null_if_missing("documento")
    city = null_if_missing("ciudad")
    return raw_df.withColumns(
        {
            "documento": digits_only(document),
            "segmento": normalize_segment(null_if_missing("segmento")),
            "ciudad": normalize_city(city),
            "raw_document": document,
            "raw_city": city,
        }
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return one cleaned row per input row, keeping duplicate and null ids."""
    return audit_customers(raw_df).drop(*CUSTOMER_AUDIT_COLUMNS)


def get_latest_customers(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned city and segment from the last input row for each customer id."""
    latest_df = latest_per_key(
        raw_df.filter("id_cliente IS NOT NULL").drop("documento"),
        ["id_cliente"],
        F.col("fila"),
    )
    return latest_df.select(
        "id_cliente",
        normalize_city(null_if_missing("ciudad")).alias("ciudad"),
        normalize_segment(null_if_missing("segmento")).alias("segmento"),
    )


def is_valid_identity_number(identity_number: Column) -> Column:
    """Check that a cleaned identity number is not null, empty or all zeros."""
    return identity_number.rlike("[^0]")


def repair_cities(raw_df: DataFrame) -> DataFrame:
    """Fix mojibake in city names, adding `repaired`, a `was_repaired` flag and the normalised `ciudad_limpia`."""
    return raw_df.withColumn("repaired", repair_mojibake(F.col("ciudad"))).withColumns(
        {
            "was_repaired": F.expr("NOT repaired <=> ciudad"),
            "ciudad_limpia": normalize_city(null_if_missing("repaired")),
        }
    )
