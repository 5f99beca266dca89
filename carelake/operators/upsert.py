"""MERGE for plain Parquet tables."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.joins import null_safe_join
from carelake.operators.sizing import shuffle_partitions
from carelake.sources.key_ranges import build_key_range_predicate
from carelake.sources.parquet_table import ParquetTable
from carelake.sources.partitions import is_in_partitions
from carelake.sources.scratch import materialize

_ROWS_PER_BUCKET = 1 << 18


def upsert(table: ParquetTable, updates: DataFrame, key: str) -> None:
    """Upsert rows by key into a small, unpartitioned table. Nulls in `updates` also overwrite existing values."""
    existing = table.read().withColumn("_is_update", F.lit(False))
    candidates = existing.unionByName(
        updates.select(*table.schema, F.lit(True).alias("_is_update"))
    )
    values = [
        F.max_by(name, "_is_update").alias(name) for name in table.schema if name != key
    ]
    table.overwrite(candidates.groupBy(key).agg(*values))


def upsert_latest(
    table: ParquetTable,
    incoming: DataFrame,
    key: str,
    version: Column,
    audit_col: str | None = None,
    compare_audit_col: bool = False,
    before_writing: Callable[[set[str | None]], None] | None = None,
) -> None:
    """Upsert rows, unique by integer key, into a partitioned table. Null keys are treated as equal.

    An incoming row replaces all existing rows for its key, across partitions, unless one has a greater `version` struct
    or the only existing row is identical. A change to `audit_col` alone counts only if `compare_audit_col` is set.
    `before_writing` is called with the partitions that will have changes other than to `audit_col`.

    Matching scans only the incoming key ranges, and only partitions with inserted or deleted rows are rewritten.
    Rows are matched by key, version and hash, and compared in full only when the hashes match. Replaced and rejected
    rows are dropped in the shuffle the write already needs. `incoming` is scanned repeatedly, so materialize it first.
    """
    existing = table.read()
    partition_col = table.partition_by
    values = F.struct(*(name for name in table.schema if name != audit_col)).alias(
        "values"
    )
    row_hash = F.hash(
        *(
            F.col(name).cast(dtype)
            for name, dtype in table.schema.items()
            if name != audit_col
        )
    ).alias("_digest")
    candidates = existing.filter(build_key_range_predicate(incoming, key))
    matches = null_safe_join(
        candidates.select(key, partition_col, row_hash, version.alias("old")),
        incoming.select(key, row_hash.alias("new_digest"), version.alias("new")),
        [key],
    )
    matches = matches.selectExpr(
        key,
        partition_col,
        "_digest",
        "old > new AS is_newer",
        "_digest = new_digest AS is_alike",
    )
    matches = materialize(matches)

    same_hash_keys = materialize(matches.filter("is_alike").select(key).distinct())
    row_struct = F.struct(
        version.alias("version"),
        values,
        (F.col(audit_col) if compare_audit_col else F.lit(0)).alias("stamp"),
    )
    in_key_range = build_key_range_predicate(same_hash_keys, key)
    old, new = (
        null_safe_join(df.filter(in_key_range), same_hash_keys, [key], "left_semi")
        for df in (existing, incoming)
    )
    old = old.select(key, partition_col, row_struct.alias("old"))
    new = new.select(key, row_struct.alias("new"))
    compared = null_safe_join(old, new, [key]).selectExpr(
        key,
        partition_col,
        "old.values <=> new.values AS same_values",
        "old <=> new AS same_row",
    )

    merge_plan = matches.select(key, partition_col, "is_newer").unionByName(
        compared, allowMissingColumns=True
    )
    merge_plan = merge_plan.unionByName(
        incoming.select(key, partition_col, row_hash), allowMissingColumns=True
    )
    agg_exprs = [
        f"count_if({name}) AS {name}"
        for name in ("is_newer", "same_values", "same_row")
    ]
    agg_exprs += ["count(is_newer) AS stored_rows", "max(_digest) AS _digest"]
    over_key = f"OVER (PARTITION BY {key})"
    merge_plan = merge_plan.groupBy(key, partition_col).agg(*map(F.expr, agg_exprs))
    merge_plan = merge_plan.selectExpr(
        key,
        partition_col,
        "_digest",
        "stored_rows",
        "stored_rows <> 1 OR same_values = 0 AS differs",
        f"sum(is_newer) {over_key} = 0 AND (sum(stored_rows) {over_key} <> 1 OR sum(same_row) {over_key} = 0) AS is_accepted",
    )
    merge_plan = materialize(merge_plan)
    accepted = merge_plan.filter("is_accepted")
    rejected = merge_plan.filter("NOT is_accepted AND _digest IS NOT NULL")
    affected_partitions = dict(
        accepted.groupBy(F.col(partition_col).cast("string"))
        .agg(F.max("differs"))
        .collect()
    )
    if before_writing:
        before_writing(
            {value for value, has_changes in affected_partitions.items() if has_changes}
        )
    if not affected_partitions:
        return

    def union_affected(
        existing_df: DataFrame, incoming_df: DataFrame, *columns: Column | str
    ) -> DataFrame:
        rows = existing_df.select(*columns, F.lit(False).alias("_is_incoming"))
        return rows.union(incoming_df.select(*columns, F.lit(True))).filter(
            is_in_partitions(partition_col, affected_partitions)
        )

    replaced = null_safe_join(
        matches, accepted.filter("stored_rows > 0").select(key), [key], "left_semi"
    )
    rows = union_affected(existing, incoming, *table.schema, row_hash)
    tombstones = union_affected(replaced, rejected, key, partition_col, "_digest")
    table.rewrite(
        _repartition_and_anti_join(
            rows, tombstones, partition_col, [key, "_is_incoming"]
        ),
        affected_partitions,
        rebalance=False,
    )


def _repartition_and_anti_join(
    df: DataFrame, tombstones: DataFrame, partition_col: str, join_keys: list[str]
) -> DataFrame:
    """Anti join `df` with `tombstones` within each table partition and repartition for writing, in a single shuffle.

    Large partitions are bucketed by `_digest`, which each tombstone shares with the row it deletes.
    """
    row_counts = dict(df.groupBy(F.col(partition_col).cast("string")).count().collect())
    by_bucket_count: dict[int, list[str | None]] = {}
    for value, row_count in row_counts.items():
        by_bucket_count.setdefault(math.ceil(row_count / _ROWS_PER_BUCKET), []).append(
            value
        )
    bucket_cases = [
        F.when(is_in_partitions(partition_col, values), count)
        for count, values in by_bucket_count.items()
        if count > 1
    ]
    num_buckets = F.coalesce(*bucket_cases, F.lit(1))
    flagged = df.unionByName(
        tombstones.withColumn("_lost", F.lit(True)), allowMissingColumns=True
    )
    flagged = flagged.withColumn("_bucket", F.pmod("_digest", num_buckets)).drop(
        "_digest"
    )
    num_tasks = math.ceil(sum(row_counts.values()) / _ROWS_PER_BUCKET)
    shuffle_keys = [partition_col, "_bucket"]
    shuffled = (
        flagged.repartition(num_tasks, *shuffle_keys)
        if num_tasks > shuffle_partitions(df)
        else flagged.repartition(*shuffle_keys)
    )
    return shuffled.withColumn(
        "_lost", F.max("_lost").over(Window.partitionBy(*shuffle_keys, *join_keys))
    ).filter("_lost IS NULL")
