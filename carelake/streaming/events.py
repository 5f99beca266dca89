"""Streaming jobs for app events. Redelivered events are deduplicated no matter how late they arrive.

Each job takes a stream, an output directory and the trigger interval for run_batches(), and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.analytics.app_activity import (
    SESSION_COUNTERS,
    SESSION_GAP,
    filter_attributable_events,
    merge_sessions,
    build_partial_sessions,
)
from carelake.cleaning.events import clean_events
from carelake.functions.times import utc_date, utc_hour
from carelake.operators.joins import semi_join, find_new_rows
from carelake.operators.upsert import upsert
from carelake.schemas import CLEAN_EVENTS, EVENT_FACTS, Schema
from carelake.sources.parquet_table import ParquetTable
from carelake.sources.partitions import distinct_partitions, is_in_partitions
from carelake.sources.scratch import materialize
from carelake.streaming.ledger import MicroBatchTable
from carelake.streaming.runner import run_batches

HOURLY_COUNTS: Schema = {
    "hour_start": "timestamp",
    "event_count": "bigint",
    "logins": "bigint",
    "errors": "bigint",
    "purchases": "bigint",
    "alert": "boolean",
}
SESSIONS: Schema = {
    "id_cliente": "bigint",
    "session_start": "timestamp",
    "session_end": "timestamp",
    **dict.fromkeys(SESSION_COUNTERS, "bigint"),
}


def store_clean_events(
    raw_events: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Clean incoming events and append the new ones, deduplicating against only the batch's date partitions."""
    table = ParquetTable(
        raw_events.sparkSession, f"{output_dir}/events", CLEAN_EVENTS, "fecha_proceso"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        cleaned_df = materialize(batch_df)
        partition_filter = is_in_partitions(
            "fecha_proceso", distinct_partitions(cleaned_df, "fecha_proceso")
        )
        table.append(find_new_rows(cleaned_df, table.read().filter(partition_filter)))

    run_batches(clean_events(raw_events), output_dir, process_batch, trigger_interval)
    return table.read()


def monitor_error_surges(
    events: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    min_events: int = 10,
    error_percent: int = 30,
) -> DataFrame:
    """Maintain event counts per UTC hour, flagging hours that reach both `min_events` and `error_percent`."""
    seen_table = _open_seen_events_table(events.sparkSession, output_dir)
    hourly_table = ParquetTable(
        events.sparkSession, f"{output_dir}/hours", HOURLY_COUNTS
    )
    is_surge = F.expr(
        f"event_count >= {min_events} AND 100 * errors >= {error_percent} * event_count"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df, days = _append_new_events(seen_table, batch_df, batch_id)
        hourly_counts_df = (
            seen_table.before(batch_id)
            .filter(is_in_partitions("day", days))
            .unionByName(new_events_df)
            .groupBy(utc_hour("fecha_evento").alias("hour_start"))
            .agg(
                F.count("*").alias("event_count"),
                F.expr("count_if(tipo_evento = 'LOGIN') AS logins"),
                F.expr("count_if(tipo_evento = 'ERROR') AS errors"),
                F.expr("count_if(tipo_evento = 'COMPRA') AS purchases"),
            )
        )
        upsert(
            hourly_table, hourly_counts_df.withColumn("alert", is_surge), "hour_start"
        )

    run_batches(
        events.filter("fecha_evento IS NOT NULL"),
        output_dir,
        process_batch,
        trigger_interval,
    )
    return hourly_table.read()


def maintain_sessions(
    events: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Sessionize app events incrementally, extending and merging sessions as late events arrive.

    Each batch writes only a changelog: sign +1 for new or extended sessions and -1 to retract superseded ones.
    Historical events are not reaggregated, because a session's bounds and counters are enough to extend it.
    """
    seen_table = _open_seen_events_table(events.sparkSession, output_dir)
    changes_table = _open_session_changes_table(events.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events_df, _ = _append_new_events(seen_table, batch_df, batch_id)
        min_session_end = new_events_df.select(
            F.min("fecha_evento") - F.lit(SESSION_GAP)
        ).scalar()
        candidates_df = changes_table.before(batch_id).filter(
            F.col("session_end") >= min_session_end
        )
        affected_df = _compute_net_changes(
            semi_join(candidates_df, new_events_df, ["id_cliente"])
        ).drop("sign")
        merged_df = merge_sessions(
            affected_df.unionByName(build_partial_sessions(new_events_df))
        )
        changes_df = merged_df.withColumn("sign", F.lit(1)).unionByName(
            affected_df.withColumn("sign", F.lit(-1))
        )
        changes_table.record(batch_id, _compute_net_changes(changes_df))

    run_batches(
        filter_attributable_events(events), output_dir, process_batch, trigger_interval
    )
    return read_current_sessions(events.sparkSession, output_dir)


def read_current_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the sessions written by maintain_sessions() that have not been retracted."""
    return _compute_net_changes(
        _open_session_changes_table(spark, output_dir).read()
    ).drop("sign")


def _open_seen_events_table(spark: SparkSession, output_dir: str) -> MicroBatchTable:
    return MicroBatchTable(
        spark,
        f"{output_dir}/seen_events",
        EVENT_FACTS | {"day": "date"},
        sort_by=("day",),
    )


def _open_session_changes_table(
    spark: SparkSession, output_dir: str
) -> MicroBatchTable:
    return MicroBatchTable(
        spark,
        f"{output_dir}/session_changes",
        SESSIONS | {"sign": "bigint"},
        sort_by=("session_end",),
    )


def _append_new_events(
    seen_table: MicroBatchTable, batch_df: DataFrame, batch_id: int
) -> tuple[DataFrame, set[str | None]]:
    """Append the events not seen in earlier batches and return them along with the days the batch covers."""
    incoming_df = batch_df.select(*EVENT_FACTS, utc_date("fecha_evento").alias("day"))
    days = distinct_partitions(incoming_df, "day")
    return (
        seen_table.record(
            batch_id,
            find_new_rows(
                incoming_df,
                seen_table.before(batch_id).filter(is_in_partitions("day", days)),
            ),
        ),
        days,
    )


def _compute_net_changes(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy(*SESSIONS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
