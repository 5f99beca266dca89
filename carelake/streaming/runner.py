"""Streaming file sources and a foreachBatch runner."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.json_objects import parse_object_members
from carelake.functions.text import is_blank
from carelake.schemas import Schema, to_ddl
from carelake.session import apply_defaults
from carelake.sources.json_files import EVENT_RECORD, parse_events
from carelake.sources.scratch import scratch_scope


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: Schema, files_per_batch: int = 1000
) -> DataFrame:
    """Read a directory of Parquet files as a stream."""
    reader = apply_defaults(spark).readStream.schema(to_ddl(schema))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def read_event_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw app events from a directory of JSON Lines files. A malformed line fails the query."""
    lines_df = (
        apply_defaults(spark)
        .readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(input_dir)
    )
    line = F.col("value")
    file = F.col("_metadata.file_path")
    parse_error = F.raise_error(
        F.concat(file, F.lit(" has a line that is not one JSON object"))
    )
    record = F.when(parse_object_members(line).isNull(), parse_error).otherwise(line)
    records_df = lines_df.filter(~is_blank(line)).select(
        file.alias("file"), record.alias("record")
    )
    return parse_events(records_df, list(EVENT_RECORD))


def run_batches(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Call `process_batch(batch_df, batch_id)` for each micro-batch, resuming from the checkpoint in `output_dir`.

    By default, this returns once all available data is processed. With a `trigger_interval`, such as "1 minute", it
    keeps polling. After a restart, Spark replays the uncommitted batch with the same ID and the same rows.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(scratch_scope()(process_batch)).trigger(
        **trigger
    )
    query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
