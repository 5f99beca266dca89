"""Shared validation and padding for tables with `vec_id` and `embedding` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.scratch import materialize


def select_valid_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid (`vec_id`, `vector`, *extra_cols) rows, deduplicated by keeping the greatest row per id.

    Rows are dropped if the id is null, or if the vector is null, empty, zero, or has a null or non-finite component.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    max_row = F.max(F.struct(F.col("embedding").alias("vector"), *extra_cols)).alias(
        "row"
    )
    return materialize(
        valid_df.groupBy("vec_id")
        .agg(max_row)
        .selectExpr("bigint(vec_id) AS vec_id", "row.*")
    )


def padded(width: int) -> Column:
    """Zero-pad or truncate `vector` to exactly `width` components."""
    zero_padded = (
        f"concat(vector, array_repeat(vector[0] - vector[0], {width} - size(vector)))"
    )
    return F.expr(
        f"if(size(vector) = {width}, vector, slice({zero_padded}, 1, {width})) AS vector"
    )
