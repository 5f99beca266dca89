"""Single-pass detection of frequent keys (heavy hitters), using a bounded-size summary per task."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.scratch import materialize


def frequent_keys(
    df: DataFrame, key: str, min_support: float, max_error: float
) -> DataFrame:
    """Return all non-null keys with frequency of at least `min_support`, with a count `estimate` and the exact `total`.

    Uses lossy counting (Manku and Motwani, 2002). After each batch, a task prunes keys that cannot account for
    `max_error` of the rows it has read, leaving a small multiple of 1 / `max_error` entries. Estimates therefore
    undercount by less than `max_error` of the total, and no key below `min_support - max_error` is returned.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, rows_seen = [], 0
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(batch[key].value_counts())
            new_entries = counts.append_column(
                "missed", pa.repeat(max_error * rows_seen, len(counts))
            )
            rows_seen += len(batch)
            summary = _filter_frequent_counts(
                pa.Table.from_batches([*summary, new_entries]), max_error * rows_seen
            ).to_batches()
            yield pa.record_batch([[None], [len(batch)]], counts.schema)
        yield from (counts.drop_columns("missed") for counts in summary)

    keys = df.select(key).dropna()
    summaries = keys.mapInArrow(
        summarise_partition, f"values {keys.dtypes[0][1]}, counts bigint"
    )
    merged = materialize(
        summaries.groupBy(F.col("values").alias(key)).agg(
            F.sum("counts").alias("estimate")
        )
    )
    # Batch row counts are emitted with a null sentinel key.
    total = merged.filter(F.col(key).isNull()).agg(F.sum("estimate")).first()[0] or 0
    frequent = merged.dropna().filter(
        F.col("estimate") >= (min_support - max_error) * total
    )
    return frequent.withColumn("total", F.lit(total).cast("bigint"))


def _filter_frequent_counts(counts: pa.Table, threshold: float) -> pa.Table:
    """Sum counts per key and keep keys whose count plus maximum undercount (`missed`) reaches `threshold`."""
    sums = counts.group_by("values", use_threads=False).aggregate(
        [("counts", "sum"), ("missed", "min")]
    )
    sums = sums.select(["values", "counts_sum", "missed_min"]).rename_columns(
        counts.column_names
    )
    return sums.filter(
        pc.greater_equal(pc.add(sums["counts"], sums["missed"]), threshold)
    )
