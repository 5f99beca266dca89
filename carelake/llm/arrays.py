"""Executor-side helpers for bounded batches and ragged NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import or_
from typing import TypeVar

import numpy as np
import pyarrow as pa

T = TypeVar("T")


def each(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Iterate over an Arrow column, lazily converting each value to a Python object."""
    return (value.as_py() for value in column)


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], threshold: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding a batch as soon as its total weight reaches `threshold`."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= threshold:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def slices(length: int, step: int) -> Iterator[slice]:
    """Split range(length) into consecutive slices of at most `step` elements."""
    return (slice(start, min(start + step, length)) for start in range(0, length, step))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = reduce(or_, [column[1:] != column[:-1] for column in columns])
    (bounds,) = is_boundary.nonzero()
    return bounds[:-1], bounds[1:] - bounds[:-1]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate range(start, start + length) for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of non-null lists, returning the row index and value of each element."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return row_indices, lists.flatten().to_numpy(zero_copy_only=False)


def look_up(
    sorted_keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: float | np.ndarray,
) -> np.ndarray:
    """Return the value for each query key, or `default` if the key is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], default)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each (left, right) pair in place (union-find). `roots` maps an element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def splitmix64_finalise(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
