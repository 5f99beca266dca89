"""App event cleaning. Each rule applies only if its source column is present in the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import digits_only
from carelake.functions.times import parse_time, utc_date

# Columns returned by audit_events() but excluded from the cleaned table.
EVENT_AUDIT_COLUMNS = ("raw_document",)


def audit_events(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return cleaned events with the raw customer id as an audit column."""
    events_df = raw_df
    if "id_cliente" in raw_df.columns:
        events_df = events_df.withColumns(
            {
                "raw_document": F.col("id_cliente"),
                "id_cliente": digits_only("id_cliente"),
            }
        )
    if "fecha_evento" in raw_df.columns:
        events_df = events_df.withColumn(
            "fecha_evento", parse_time(F.col("fecha_evento"), strict)
        )
        events_df = events_df.withColumn("fecha_proceso", utc_date("fecha_evento"))
    return events_df


def clean_events(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Strip non-digits from customer ids, parse timestamps and derive the processing date. No rows are dropped.

    With `strict`, an unparseable timestamp fails the job.
    """
    return audit_events(raw_df, strict).drop(*EVENT_AUDIT_COLUMNS)
