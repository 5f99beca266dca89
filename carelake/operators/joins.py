"""Skew-tolerant equi-joins that avoid processing a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.sizing import fits_broadcast
from carelake.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregated lookup table with one row per key.

    Adaptive query execution (AQE) splits a hot key only when both inputs are shuffled for the join, not when one
    reuses the partitioning of its aggregation. A lookup table too large to broadcast is therefore materialized
    first. Spark then broadcasts it if its actual size is small enough, and otherwise splits the hot keys.
    """
    return df.join(
        lookup if fits_broadcast(lookup) else materialize(lookup), list(on), how
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a left semi join, deduplicating the right keys first because AQE cannot split that side."""
    return lookup_join(left, right.select(*on).distinct(), on, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {name: f"_other_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows not in `existing` (null-safe). Duplicates are combined map-side before the only shuffle."""
    tagged = incoming.withColumn("_stored", F.lit(False)).unionByName(
        existing.withColumn("_stored", F.lit(True))
    )
    return (
        tagged.groupBy(*incoming.columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys with more than `threshold` rows and their `count`, or None if there are none."""
    hot_keys = materialize(df.groupBy(*keys).count().filter(F.col("count") > threshold))
    return None if hot_keys.isEmpty() else hot_keys


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_salt: int = 256
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute their output across tasks.

    AQE detects skew by input size and misses keys whose output explodes. For each hot key, left rows are
    distributed across salts and right rows are replicated to every salt. Pass the smaller side as `left`.
    Duplicate left rows hash identically, so they are counted and the count is split across salts.
    """
    hot_keys = find_hot_keys(left, on, rows_per_salt)
    if hot_keys is None:
        return left.join(right, list(on))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = hot_keys.selectExpr(
        *on, f"least(ceil(count / {rows_per_salt}), {num_partitions}) AS _salts"
    )
    hot_row_counts = (
        left.join(salt_counts, list(on))
        .groupBy(*left.columns, "_salts")
        .agg(F.count("*").alias("_rows"))
    )
    salted_left = hot_row_counts.selectExpr(
        "*", "explode(sequence(0, least(_rows, _salts) - 1)) AS _turn"
    ).select(
        *left.columns,
        (
            (F.pmod(F.xxhash64(*left.columns), "_salts") + F.col("_turn"))
            % F.col("_salts")
        ).alias("_salt"),
        F.expr("int((_rows - _turn - 1) div _salts + 1) AS _repeats"),
    )
    regular_left = left.join(salt_counts, list(on), "left_anti").withColumns(
        {"_salt": F.lit(0), "_repeats": F.lit(1)}
    )
    all_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    replicated_right = (
        right.join(salt_counts, list(on), "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    joined = salted_left.unionByName(regular_left).join(
        replicated_right, [*on, "_salt"]
    )
    return joined.withColumn(
        "_repeats", F.expr("explode(array_repeat(0, _repeats))")
    ).drop("_salt", "_repeats")
