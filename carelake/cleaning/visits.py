"""Visit cleaning: deduplicate to the latest version, normalise fields and flatten the JSON detail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.cleaning.detail import flatten_detail, has_invalid_detail
from carelake.functions.amounts import amount
from carelake.functions.text import digits_only, null_if_missing, strip
from carelake.functions.times import parse_time, utc_date
from carelake.operators.ranking import latest_per_key
from carelake.schemas import RAW_VISITS

UNKNOWN_STATUS = "DESCONOCIDO"

# Columns returned by audit_visits() but excluded from the cleaned table.
VISIT_AUDIT_COLUMNS = ("fila", "versions", "raw_document", "json_detalle", "outcome")


def visit_version_key() -> Column:
    """Return the ordering key for deduplication: latest timestamp first, nulls last, ties broken by earliest row."""
    return F.expr("struct(fecha_atencion, ~fila AS earliness)")


def normalize_status(status: Column) -> Column:
    """Uppercase and trim the status. Nulls become DESCONOCIDO."""
    return F.coalesce(strip(F.upper(status)), F.lit(UNKNOWN_STATUS))


def parse_visits(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Convert missing values to null and parse the visit timestamp. No rows are dropped.

    With `strict`, an unparseable timestamp fails the job. If the input has no processing date column, it defaults
    to the UTC visit date.
    """
    columns = {
        name: null_if_missing(name)
        for name, dtype in RAW_VISITS.items()
        if dtype == "string"
    }
    columns |= {
        "fecha_atencion": parse_time(columns["fecha_atencion"], strict),
        "valor_facturado": amount(),
    }
    df = raw_df.withColumns(columns)
    return (
        df
        if "fecha_proceso" in raw_df.columns
        else df.withColumn("fecha_proceso", utc_date("fecha_atencion"))
    )


def deduplicate_visits(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest record per visit id, parsed but not cleaned, with its input row count in `versions`."""
    return latest_per_key(
        parse_visits(raw_df, strict),
        ["id_atencion"],
        visit_version_key(),
        count_as="versions",
    )


def audit_visits(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return cleaned visits with audit columns. The raw JSON detail is kept only when it is invalid."""
    return flatten_detail(deduplicate_visits(raw_df, strict)).withColumns(
        {
            "raw_document": F.col("documento_cliente"),
            "documento_cliente": digits_only("documento_cliente"),
            "estado": normalize_status(F.col("estado")),
            "json_detalle": F.when(has_invalid_detail(), F.col("json_detalle")),
        }
    )


def clean_visits(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return one cleaned row per visit id. Invalid rows are not filtered out, and extra columns pass through."""
    return audit_visits(raw_df, strict).drop(*VISIT_AUDIT_COLUMNS)


def validate_visit_times(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return each raw row's visit timestamp, date and parse outcome (`ok`, `missing` or `unreadable`)."""
    raw_ts = null_if_missing("fecha_atencion")
    parsed_ts = F.col("instant")
    outcome = (
        F.when(raw_ts.isNull(), "missing")
        .when(parsed_ts.isNull(), "unreadable")
        .otherwise("ok")
    )
    return raw_df.withColumn("instant", parse_time(raw_ts, strict)).select(
        "fila",
        parsed_ts.alias("fecha_atencion"),
        utc_date(parsed_ts).alias("visit_date"),
        outcome.alias("outcome"),
    )
