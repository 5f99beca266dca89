"""Expressions for vectors stored as float arrays, and conversions between Arrow and NumPy inside tasks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(width: int, col_name: str = "embedding") -> Column:
    """Check whether the named column holds exactly `width` finite, non-null numbers."""
    # A null element makes array_contains() null, and NaN sorts above infinity.
    return F.expr(
        f"size({col_name}) = {width} AND NOT array_contains({col_name}, float('-inf')) AND array_max({col_name}) < float('inf')"
    )


def squared_distance(left: str, right: str) -> Column:
    """Compute the squared Euclidean distance between two named vector columns, in double precision."""
    return F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) - b), 0D, (sum, gap) -> sum + gap * gap)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more non-null vectors of equal dimension as the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def to_lists(
    values: np.ndarray, lengths: np.ndarray, is_null: np.ndarray | None = None
) -> pa.Array:
    """Split a flat array into consecutive Arrow lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, pa.array(values), mask=None if is_null is None else pa.array(is_null)
    )
