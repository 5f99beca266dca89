"""Incremental stream-stream join of visits and app events on customer and day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.analytics.journeys import (
    SAME_DAY_JOIN_START_DATE,
    prepare_events_for_join,
    join_on_customer_day,
    prepare_visits_for_join,
)
from carelake.schemas import Schema
from carelake.sources.partitions import distinct_partitions, is_in_partitions
from carelake.streaming.ledger import MicroBatchTable
from carelake.streaming.runner import run_batches

PAIRS: Schema = {
    "id_atencion": "bigint",
    "id_cliente": "bigint",
    "fecha_atencion": "timestamp",
    "tipo_evento": "string",
    "fecha_evento": "timestamp",
}


def maintain_same_day_pairs(
    visits: DataFrame,
    events: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    start_date: date = SAME_DAY_JOIN_START_DATE,
) -> DataFrame:
    """Join visits to same-day events, appending each pair in the first batch where both sides have arrived."""
    spark = visits.sparkSession
    visits, events = prepare_visits_for_join(
        visits, start_date
    ), prepare_events_for_join(events)
    combined_df = visits.withColumn("is_visit", F.lit(True)).unionByName(
        events.withColumn("is_visit", F.lit(False)), allowMissingColumns=True
    )
    history_table = MicroBatchTable(
        spark, f"{output_dir}/history", dict(combined_df.dtypes), sort_by=("day",)
    )
    pairs_table = MicroBatchTable(spark, f"{output_dir}/pairs", PAIRS)

    def build_pairs(
        visit_source_df: DataFrame, event_source_df: DataFrame
    ) -> DataFrame:
        visits_df = visit_source_df.filter("is_visit").select(visits.columns)
        return join_on_customer_day(
            visits_df, event_source_df.filter("NOT is_visit").select(events.columns)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = history_table.record(batch_id, batch_df)
        prior_df = history_table.before(batch_id).filter(
            is_in_partitions("day", distinct_partitions(new_df, "day"))
        )
        pairs_table.record(
            batch_id,
            build_pairs(new_df, prior_df.unionByName(new_df)).union(
                build_pairs(prior_df, new_df)
            ),
        )

    run_batches(combined_df, output_dir, process_batch, trigger_interval)
    return pairs_table.read()
