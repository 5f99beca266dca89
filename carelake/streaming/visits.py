"""Streaming jobs that process raw visits and their corrections.

Each job takes the stream, an output directory and the run_batches() polling interval, and returns its output table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.cleaning.detail import (
    ERROR_JSON,
    ERROR_VALIDATION,
    flatten_detail,
    has_invalid_detail,
)
from carelake.cleaning.visits import audit_visits, parse_visits, visit_version_key
from carelake.functions.text import digits_only, null_if_missing
from carelake.functions.times import parse_time
from carelake.operators.joins import null_safe_join
from carelake.operators.ranking import latest_per_key
from carelake.operators.upsert import upsert_latest
from carelake.schemas import CLEAN_VISITS, Schema
from carelake.sources.key_ranges import build_key_range_predicate
from carelake.sources.parquet_table import ParquetTable
from carelake.sources.partitions import distinct_partitions, is_in_partitions
from carelake.sources.scratch import materialize
from carelake.streaming.ledger import MicroBatchTable
from carelake.streaming.runner import run_batches

DAILY_TOTALS: Schema = {
    "fecha": "date",
    "total_atenciones": "bigint",
    "total_facturado": "double",
}
QUALITY_COUNTERS = (
    "rows_seen",
    "json_errors",
    "validation_errors",
    "cleanups_document",
    "unreadable_times",
)
CRITICAL_ROWS: Schema = {
    "fila": "bigint",
    "id_atencion": "bigint",
    "fecha_proceso": "date",
    "outcome": "string",
    "json_detalle": "string",
}
_BILLED_VISIT: Schema = {
    "id_atencion": "bigint",
    "fecha_atencion": "timestamp",
    "fila": "bigint",
    "fecha_proceso": "date",
    "valor_facturado": "double",
}


def maintain_latest_visits(
    raw_visits: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each micro-batch into the cleaned visits table, rewriting only the affected date partitions."""
    # Store `fila` so it can break ties against rows from later batches.
    schema = CLEAN_VISITS | {"fila": "bigint"}
    table = ParquetTable(
        raw_visits.sparkSession,
        f"{output_dir}/visits",
        schema,
        "fecha_proceso",
        ("id_atencion",),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_latest(
            table,
            materialize(audit_visits(batch_df).select(*schema)),
            "id_atencion",
            visit_version_key(),
        )

    run_batches(raw_visits, output_dir, process_batch, every)
    return table.read().drop("fila")


def maintain_daily_totals(
    raw_visits: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update daily visit counts and billed totals, retracting versions superseded by corrections.

    A changelog records each new latest version with sign +1 and the version it replaces with -1. The dates
    affected by a batch are then re-aggregated and merged into the stored totals.
    """
    spark = raw_visits.sparkSession
    schema = _BILLED_VISIT | {"sign": "int"}
    changelog = MicroBatchTable(
        spark,
        f"{output_dir}/bookings",
        schema,
        sort_by=("fecha_proceso", "id_atencion"),
    )
    totals = ParquetTable(spark, f"{output_dir}/kpi_table", DAILY_TOTALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = parse_visits(batch_df).select(*_BILLED_VISIT)
        history = changelog.before(batch_id)
        changes = changelog.record(batch_id, _build_changelog(incoming, history))
        dates = distinct_partitions(changes, "fecha_proceso") - {None}
        refreshed = _compute_net_daily_totals(
            history.unionByName(changes).filter(
                is_in_partitions("fecha_proceso", dates)
            )
        )
        totals.overwrite(
            totals.read()
            .filter(~is_in_partitions("fecha", dates))
            .unionByName(refreshed)
        )

    run_batches(raw_visits, output_dir, process_batch, every)
    return totals.read()


def monitor_quality(
    raw_visits: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain running data quality counters per processing date over all incoming rows, before deduplication.

    Each row with a critical JSON error is also written exactly once to the `critical_rows` table.
    """
    spark = raw_visits.sparkSession
    schema = {"fecha_proceso": "date"} | dict.fromkeys(QUALITY_COUNTERS, "bigint")
    critical_rows = MicroBatchTable(spark, f"{output_dir}/critical_rows", CRITICAL_ROWS)
    increments = MicroBatchTable(spark, f"{output_dir}/increments", schema)
    counters = ParquetTable(spark, f"{output_dir}/counters", schema)
    sums = [F.expr(f"sum(bigint({name})) AS {name}") for name in QUALITY_COUNTERS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged = materialize(batch_df)
        critical_rows.record(batch_id, flagged.filter(has_invalid_detail()))
        batch_counts = increments.record(
            batch_id, flagged.groupBy("fecha_proceso").agg(*sums)
        )
        counters.overwrite(
            increments.before(batch_id)
            .unionByName(batch_counts)
            .groupBy("fecha_proceso")
            .agg(*sums)
        )

    run_batches(_add_quality_flags(raw_visits), output_dir, process_batch, every)
    return counters.read()


def _build_changelog(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Build a batch's changelog entries. Versions only increase, so a visit's highest logged version is current."""
    key = ["id_atencion"]
    version = visit_version_key().alias("version")
    updates = materialize(latest_per_key(incoming, key, version))
    pruned_history = history.filter("sign = 1").filter(
        build_key_range_predicate(updates, "id_atencion")
    )
    current = latest_per_key(
        null_safe_join(pruned_history, updates, key, "left_semi"), key, version
    )
    row = F.struct(version, *_BILLED_VISIT)
    return (
        null_safe_join(
            updates.select(*key, row.alias("new")),
            current.select(*key, row.alias("old")),
            key,
            "left",
        )
        .filter("old IS NULL OR new.version > old.version")
        .selectExpr("stack(2, new, 1, old, -1) AS (visit, sign)")
        .filter("visit IS NOT NULL")
        .select("visit.*", "sign")
    )


def _compute_net_daily_totals(changelog: DataFrame) -> DataFrame:
    """Compute net visits and billing per date. Equal amounts cancel first, so retractions add no rounding error."""
    return (
        changelog.groupBy(F.col("fecha_proceso").alias("fecha"), "valor_facturado")
        .agg(F.sum("sign").alias("visits"))
        .filter("visits > 0")
        .groupBy("fecha")
        .agg(
            F.sum("visits").alias("total_atenciones"),
            F.expr("sum(visits * valor_facturado) AS total_facturado"),
        )
    )


def _add_quality_flags(raw_visits: DataFrame) -> DataFrame:
    document = null_if_missing("documento_cliente")
    visit_time = null_if_missing("fecha_atencion")
    quality_columns = {
        "json_detalle": F.when(has_invalid_detail(), F.col("json_detalle")),
        "rows_seen": F.lit(True),
        "json_errors": F.col("outcome") == ERROR_JSON,
        "validation_errors": F.col("outcome") == ERROR_VALIDATION,
        "cleanups_document": ~document.eqNullSafe(digits_only(document)),
        "unreadable_times": visit_time.isNotNull() & parse_time(visit_time).isNull(),
    }
    return (
        flatten_detail(raw_visits)
        .withColumns(quality_columns)
        .select(*CRITICAL_ROWS, *QUALITY_COUNTERS)
    )
