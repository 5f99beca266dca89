"""Exact k-nearest-neighbour join by squared Euclidean distance.

The cross join is never materialized. Each task uses blocked matrix multiplication and emits only its local top k
per query. A window function then merges the results, with Spark pushing its limit below the shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from carelake.functions.vectors import to_matrix
from carelake.operators.ranking import top_k_per_key
from carelake.operators.sizing import repartition_if_small
from carelake.sources.scratch import materialize

MAX_BROADCAST_QUERIES = 10_000
TILE_SHAPE = (4096, 32768)

_QUERIES_PER_MATMUL = 64
_POINTS_PER_MATMUL = 4096


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    max_broadcast: int = MAX_BROADCAST_QUERIES,
    tile: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return each query's `k` nearest points, with `distance` and `knn_rank`. Ties are broken by ascending point key.

    Both inputs must have a valid `embedding`; their remaining columns form a unique key. Up to `max_broadcast`
    queries are broadcast so the points can be scanned in place. Larger query sets use a tiled join.
    """
    query_table = queries.limit(max_broadcast + 1).toArrow()
    if query_table.num_rows > max_broadcast:
        return search_cells(
            queries.withColumn("cell", F.lit(0)),
            points.withColumn("cell", F.lit(0)),
            k,
            tile,
        )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(query_table)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _top_k_pairs(broadcast_queries.value, batches, k)

    return _merge(
        repartition_if_small(points).mapInArrow(
            search_partition, _pair_schema(queries, points)
        ),
        queries,
        points,
        k,
    )


def search_cells(
    queries: DataFrame, points: DataFrame, k: int, tile: tuple[int, int] = TILE_SHAPE
) -> DataFrame:
    """Return each query's `k` nearest points across the cells it probes, given one query row per `cell`.

    Cells are split into tiles of about `tile` = (queries, points) rows, which bounds task size for skewed cells.
    """
    query_tile_counts = queries.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {tile[0]}) AS tile_rows")
    )
    point_tile_counts = points.groupBy("cell").agg(
        F.expr(f"ceil(count(*) / {tile[1]}) AS tile_columns")
    )
    grid = materialize(query_tile_counts.join(point_tile_counts, "cell"))
    tile_key = ["cell", "tile_row", "tile_column"]

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        hash_expr = (
            f"pmod(xxhash64({', '.join(key_columns(df))}), {hash_axis}s) AS {hash_axis}"
        )
        replicate_expr = (
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}"
        )
        return (
            df.join(grid, "cell")
            .selectExpr(*df.columns, hash_expr, replicate_expr)
            .groupBy(*tile_key)
        )

    def search_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        results = _top_k_pairs(
            tile_queries.drop_columns(tile_key),
            tile_points.drop_columns(tile_key).to_batches(),
            k,
        )
        return pa.Table.from_batches(results) if results else pa.table({})

    tiles = group_by_tile(queries, "tile_row", "tile_column").cogroup(
        group_by_tile(points, "tile_column", "tile_row")
    )
    return _merge(
        tiles.applyInArrow(search_tile, _pair_schema(queries, points)),
        queries,
        points,
        k,
    )


def key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a query or a point."""
    return [name for name in df.columns if name not in ("embedding", "cell")]


def top_k_per_row(
    query_matrix: np.ndarray,
    batches: Iterable[tuple[np.ndarray, pa.RecordBatch]],
    k: int,
) -> pa.Table | None:
    """Return the sorted top `k` pairs (row, distance, *point keys) per query row, or None if nothing is compared.

    Each point batch is paired with the indices of the queries to compare it to. Memory is independent of batch count.
    """
    kth_distances = np.full(len(query_matrix), np.inf)

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        pairs = pa.concat_tables(tables).sort_by(
            [(name, "ascending") for name in tables[0].column_names]
        )
        rows = pairs["row"].to_numpy()
        ranks = _positions_within_runs(rows)
        kth_distances[rows[ranks == k - 1]] = pairs["distance"].to_numpy()[
            ranks == k - 1
        ]
        return pairs.filter(ranks < k)

    results, unmerged_count = [], 0
    for query_indices, batch in batches:
        for start in range(
            0, batch.num_rows if len(query_indices) else 0, _POINTS_PER_MATMUL
        ):
            candidates = _score_candidates(
                query_matrix[query_indices],
                batch.slice(start, _POINTS_PER_MATMUL),
                kth_distances[query_indices],
                k,
            )
            results.append(
                candidates.set_column(
                    0, "row", pa.array(query_indices[candidates["row"].to_numpy()])
                )
            )
            unmerged_count += candidates.num_rows
            if 2 * unmerged_count >= k * len(query_matrix):
                results = [merge_top_k(results)]
                unmerged_count = 0
    return merge_top_k(results) if results else None


def _pair_schema(queries: DataFrame, points: DataFrame) -> StructType:
    key_schema = StructType(
        [df.schema[name] for df in (queries, points) for name in key_columns(df)]
    )
    return key_schema.add("distance", DoubleType()).toNullable()


def _merge(
    pairs: DataFrame, queries: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    return top_k_per_key(
        pairs, key_columns(queries), ["distance", *key_columns(points)], k, "knn_rank"
    )


def _top_k_pairs(
    queries: pa.Table, batches: Iterable[pa.RecordBatch], k: int
) -> list[pa.RecordBatch]:
    """Return each query's top `k` pairs over a stream of point batches, using bounded memory."""
    if queries.num_rows == 0:
        return []
    query_indices = np.arange(queries.num_rows)
    top_k = top_k_per_row(
        to_matrix(queries["embedding"]),
        ((query_indices, batch) for batch in batches),
        k,
    )
    if top_k is None:
        return []
    query_keys = queries.drop_columns("embedding").take(top_k["row"])
    point_keys = top_k.drop_columns(["row", "distance"])
    names = [*query_keys.column_names, *point_keys.column_names, "distance"]
    return pa.table(
        [*query_keys.columns, *point_keys.columns, top_k["distance"]], names=names
    ).to_batches()


def _score_candidates(
    query_matrix: np.ndarray, batch: pa.RecordBatch, kth_distances: np.ndarray, k: int
) -> pa.Table:
    """Return the pairs (row, distance, *point keys) from one batch that could be in their query's top `k`.

    Distances are computed from element-wise differences in double precision, so identical vectors tie exactly.
    """
    batch = batch.sort_by(
        [(name, "ascending") for name in batch.column_names if name != "embedding"]
    )
    vectors = to_matrix(batch["embedding"])
    eligible = _first_k_duplicate_indices(vectors, k)
    scored_chunks = [
        (
            rows,
            np.square(query_matrix[rows] - vectors[eligible[columns]]).sum(axis=1),
            eligible[columns],
        )
        for rows, columns in _prefilter_candidates(
            query_matrix, vectors[eligible], kth_distances, k
        )
    ]
    rows, distances, point_indices = map(np.concatenate, zip(*scored_chunks))
    point_keys = batch.drop_columns("embedding").take(point_indices)
    return pa.table(
        [rows, distances, *point_keys.columns],
        names=["row", "distance", *point_keys.column_names],
    )


def _prefilter_candidates(
    queries: np.ndarray, points: np.ndarray, kth_distances: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, point) indices that pass a float32 distance filter, allowing for rounding error."""
    query_sq_norms, point_sq_norms = (
        np.square(vectors).sum(axis=1) for vectors in (queries, points)
    )
    scale = max(query_sq_norms.max(), point_sq_norms.max()) or 1.0
    tolerance = 8 * (points.shape[1] + 2) * np.finfo(np.float32).eps
    upper_bounds = np.minimum((kth_distances - query_sq_norms) / scale, 4).astype(
        np.float32
    )
    queries, points = (
        (vectors / np.sqrt(scale)).astype(np.float32) for vectors in (queries, points)
    )
    # Augment the matrices so that one multiplication gives each squared distance minus the query's squared norm.
    queries = np.column_stack([-2 * queries, np.ones(len(queries), np.float32)])
    points = np.vstack([points.T, (point_sq_norms / scale).astype(np.float32)])
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        query_slice = slice(start, start + _QUERIES_PER_MATMUL)
        scores = queries[query_slice] @ points
        thresholds = upper_bounds[query_slice, None]
        candidate_mask = scores <= thresholds + tolerance
        if np.count_nonzero(candidate_mask) > 2 * k * len(scores):
            candidate_mask = (
                scores
                <= np.minimum(
                    thresholds, np.partition(scores, k - 1, axis=1)[:, [k - 1]]
                )
                + tolerance
            )
        rows, columns = np.divmod(np.flatnonzero(candidate_mask), scores.shape[1])
        yield rows + start, columns


def _first_k_duplicate_indices(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's first `k` occurrences. Tie-breaking excludes later ones from the top `k`."""
    row_bytes = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
    order = np.argsort(row_bytes, kind="stable")
    return order[_positions_within_runs(row_bytes[order]) < k]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    positions = np.arange(len(sorted_values))
    is_run_start = np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    return positions - np.maximum.accumulate(np.where(is_run_start, positions, 0))
