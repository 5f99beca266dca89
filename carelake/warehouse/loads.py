"""Idempotent loads of cleaned batches into the staging and fact tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.amounts import billed
from carelake.functions.text import digits_to_long
from carelake.functions.times import as_utc
from carelake.operators.joins import semi_join, lookup_join, find_new_rows
from carelake.operators.upsert import upsert_latest
from carelake.schemas import CLEAN_EVENTS, EVENT_FACTS
from carelake.session import run_concurrently
from carelake.sources.key_ranges import build_key_range_predicate
from carelake.sources.scratch import materialize, scratch_scope
from carelake.warehouse.tables import Warehouse


def load_staging(warehouse: Warehouse, cleaned_visits: DataFrame) -> None:
    """Overwrite the staging table after validating the schema."""
    warehouse.staging.overwrite(cleaned_visits)


def load_visit_facts(
    warehouse: Warehouse, cleaned_visits: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Overwrite the visit fact table, adding a load timestamp (default: now) to each row."""
    warehouse.visit_facts.overwrite(to_visit_facts(cleaned_visits, loaded_at))


@scratch_scope()
def merge_visit_facts(
    warehouse: Warehouse,
    cleaned_visits: DataFrame,
    loaded_at: datetime | None = None,
    before_writing: Callable[[set[str | None]], None] | None = None,
    is_stored: bool = False,
) -> None:
    """Upsert a batch into the visit facts. An existing row takes precedence only if its visit time is strictly later.

    Unchanged visits are skipped, unless `loaded_at` is given and differs from their stored load timestamp.
    Rows with a null id cannot be matched, so they are deduplicated and quarantined in a separate table.
    `before_writing` is called with the date partitions that are about to change. The batch is materialized in
    scratch storage, unless `is_stored` indicates that it is already materialized.
    """
    incoming, quarantine = (
        to_visit_facts(cleaned_visits, loaded_at),
        warehouse.unidentified_visits,
    )
    if not is_stored:
        incoming = materialize(incoming)

    def quarantine_rows_without_id() -> None:
        without_id = incoming.filter("id_atencion IS NULL").select(*quarantine.schema)
        if not (new_rows := find_new_rows(without_id, quarantine.read())).isEmpty():
            quarantine.append(new_rows)

    def upsert_rows_with_id() -> None:
        updates = incoming.filter("id_atencion IS NOT NULL")
        version = F.struct("fecha_atencion")
        update_load_time = bool(loaded_at)
        upsert_latest(
            warehouse.visit_facts,
            updates,
            "id_atencion",
            version,
            "etled_at",
            update_load_time,
            before_writing,
        )

    run_concurrently(warehouse.spark, quarantine_rows_without_id, upsert_rows_with_id)


@scratch_scope()
def append_event_facts(
    warehouse: Warehouse, cleaned_events: DataFrame, is_stored: bool = False
) -> None:
    """Append a batch's distinct events that are not already in the fact table.

    Events are matched by id, or on all columns if the id is null. The batch is materialized in scratch storage,
    unless `is_stored` indicates that it is already materialized.
    """
    existing = warehouse.event_facts.read()
    incoming = to_event_facts(cleaned_events)
    if not is_stored:
        incoming = materialize(incoming)
    # The fact table is the larger side of the join, so filter it to this batch's ids first.
    candidate_ids = existing.select("id_evento").filter(
        build_key_range_predicate(incoming.filter("id_evento IS NOT NULL"), "id_evento")
    )
    existing_ids = semi_join(candidate_ids, incoming, ["id_evento"]).distinct()
    # Deduplicate after the join so both operations share one shuffle.
    new_with_id = lookup_join(
        incoming.filter("id_evento IS NOT NULL"),
        existing_ids,
        ["id_evento"],
        "left_anti",
    ).distinct()
    new_without_id = find_new_rows(
        incoming.filter("id_evento IS NULL"), existing.filter("id_evento IS NULL")
    )
    warehouse.event_facts.append(new_with_id.unionByName(new_without_id))


def to_visit_facts(
    cleaned_visits: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp (default: now) to cleaned visits."""
    return cleaned_visits.withColumn("etled_at", F.lit(as_utc(loaded_at)))


def to_event_facts(cleaned_events: DataFrame) -> DataFrame:
    """Conform cleaned events to the fact schema. Non-numeric customer ids and missing columns become null."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in CLEAN_EVENTS.items()
        if name not in cleaned_events.columns
    }
    events = cleaned_events.withColumns(missing_columns)
    return events.withColumn("id_cliente", digits_to_long(F.col("id_cliente"))).select(
        *EVENT_FACTS
    )


def summarize_visit_partitions(visits: DataFrame) -> DataFrame:
    """Return the row count, distinct customer and document counts, and billed total per processing date."""
    return visits.groupBy("fecha_proceso").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id_cliente").alias("customers"),
        F.count_distinct("documento_cliente").alias("documents"),
        billed().alias("billed"),
    )
