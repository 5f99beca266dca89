"""Data profiling of the raw source tables before cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.cleaning.detail import DETAIL_FIELDS
from carelake.functions.json_objects import member_types, parse_object_members
from carelake.functions.text import is_blank, quoted, to_sql_literals


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and max length for string columns.

    The table is scanned once. Values are pre-aggregated before the shuffle, so a hot key costs one row per task.
    """
    stack_args = ", ".join(
        f"{index}, {_to_typed_slots(name, dtype)}"
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, text, whole, fraction)"
    )
    is_null = "text IS NULL AND whole IS NULL AND fraction IS NULL"
    stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.sum(F.when(is_blank("text"), F.col("count"))).alias("blank_count"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    values_sql = ", ".join(
        f"({index}, {to_sql_literals(column)})"
        for index, column in enumerate(df.dtypes)
    )
    column_metadata = df.sparkSession.sql(
        f"VALUES {values_sql} AS columns(position, column_name, kind)"
    )
    return column_metadata.join(stats, "position", "left").selectExpr(
        f"{to_sql_literals([table_name])} AS table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "if(kind = 'string', coalesce(blank_count, 0), NULL) AS blank_count",
        "if(kind = 'string', max_length, NULL) AS max_length",
    )


def detail_key_inventory(raw_visits: DataFrame) -> DataFrame:
    """List the top-level keys and value types in the JSON details, with counts, date ranges and an `expected` flag."""
    parsed = raw_visits.select(
        "fecha_proceso", parse_object_members(F.col("json_detalle")).alias("members")
    )
    return (
        parsed.select("fecha_proceso", F.inline(member_types(F.col("members"))))
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("row_count"),
            F.min("fecha_proceso").alias("first_date"),
            F.max("fecha_proceso").alias("last_date"),
        )
        .withColumn(
            "expected",
            F.col("json_key").isin(*DETAIL_FIELDS)
            & F.col("json_type").isin("string", "null"),
        )
    )


def _to_typed_slots(name: str, dtype: str) -> str:
    """Build SQL that maps a column to (text, whole, fraction) by type, to avoid casting numbers to strings."""
    column = quoted(name)
    slots_by_type = {
        "bigint": f"string(NULL), {column}, double(NULL)",
        "date": f"string(NULL), bigint(unix_date({column})), double(NULL)",
        "double": f"string(NULL), bigint(NULL), nanvl({column}, NULL)",
    }
    return slots_by_type.get(dtype, f"string({column}), bigint(NULL), double(NULL)")
