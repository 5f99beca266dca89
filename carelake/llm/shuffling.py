"""Running totals over randomly ordered groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.text import quoted
from carelake.operators.sizing import shuffle_partitions


def with_shuffled_offsets(
    df: DataFrame,
    group_col: Column | str,
    sort_hash: Column,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive running total of `weight` within each group, ordered by the 64-bit `sort_hash`.

    Each group is bucketed by the hash's leading bits. Buckets are summed separately and offset by the preceding totals,
    so no task sorts a whole group. The result does not depend on the bucket count. Null keys form their own group.
    """
    bucket = F.shiftright(sort_hash, 64 - shuffle_partitions(df).bit_length())
    bucket_key = F.struct(
        (F.col(group_col) if isinstance(group_col, str) else group_col).alias("group"),
        bucket.alias("stretch"),
    )
    row = F.struct(*(quoted(name) for name in df.columns if name != output_col))
    keyed = df.select(
        bucket_key.alias("place"),
        sort_hash.alias("draw"),
        weight.alias("weight"),
        row.alias("row"),
    )

    def sum_preceding_weights(partition_col: str, order_col: str) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("weight").over(window) - F.col("weight")

    bucket_totals = keyed.groupBy("place").agg(F.sum("weight").alias("weight"))
    bucket_offsets = bucket_totals.select(
        "place", sum_preceding_weights("place.group", "place.stretch").alias("base")
    )
    return keyed.join(bucket_offsets, "place").select(
        "row.*",
        (F.col("base") + sum_preceding_weights("place", "draw")).alias(output_col),
    )
