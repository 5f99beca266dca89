"""Approximate k-nearest-neighbour join using an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

K-means clusters all n distinct vectors into sqrt(n) cells. Cells are grouped into coarser clusters (districts), so
assigning a vector to a cell takes about 2 * n^(1/4) centroid comparisons. Each query estimates its neighbour count
per cell from the cell's size and variance, then probes the most promising cells until the expected recall reaches
the target. The same algorithm is used for all input sizes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.vectors import to_lists, to_matrix
from carelake.operators.joins import lookup_join
from carelake.operators.neighbours import key_columns, search_cells
from carelake.operators.shards import assign_cells_to_shards, search_shards
from carelake.operators.workers import broadcast_model
from carelake.sources.scratch import materialize

_KMEANS_ITERATIONS = 4
_DISTANCES_PER_BATCH = 1 << 18
_BISECTION_STEPS = 16


@dataclass(frozen=True)
class Cells:
    """Per-cell centroids, vector counts and variances, with the district centroids and cell-to-district mapping.

    `spreads` holds the variances (mean squared distance to the centroid); `dimensions` is their effective dimensionality.
    """

    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray
    dimensions: float
    district_centres: np.ndarray
    district_of: np.ndarray

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the nearest cell within its nearest district."""
        district_ids = _squared_distances(vectors, self.district_centres).argmin(axis=1)
        cell_ids = np.zeros(len(vectors), np.int32)
        for district_id in np.unique(district_ids):
            mask = district_ids == district_id
            district_cells = np.flatnonzero(self.district_of == district_id)
            cell_ids[mask] = district_cells[
                _squared_distances(vectors[mask], self.centres[district_cells]).argmin(
                    axis=1
                )
            ]
        return cell_ids

    def to_search(self, queries: np.ndarray, k: int, target_recall: float) -> pa.Array:
        """Select enough cells per query to reach an expected `target_recall` at `k` and cover at least `k` vectors.

        Squared distances from a query to a cell's vectors are modelled as normally distributed, with a standard
        deviation derived from the cell's variance parallel and orthogonal to the query direction.
        """
        centroid_distances = _squared_distances(queries, self.centres)
        pooled_variance = np.average(self.spreads, weights=self.sizes)
        means = centroid_distances + self.spreads
        variances = (self.spreads + pooled_variance) / 2
        stddevs = np.sqrt(
            (4 * centroid_distances + 2 * variances) * variances / self.dimensions
        )
        stddevs += 1e-6 * (means.max() or 1)

        def estimate_counts_within(thresholds: np.ndarray) -> np.ndarray:
            z_scores = (thresholds[:, None] - means) / stddevs
            return (
                self.sizes
                * (1 + np.tanh(z_scores * (0.7979 + 0.0357 * z_scores**2)))
                / 2
            )  # Normal CDF approximation (Page, 1977)

        low = (means - 8 * stddevs).min(axis=1)
        high = (means + 8 * stddevs).max(axis=1)
        for _ in range(_BISECTION_STEPS):
            reaches_k = estimate_counts_within((low + high) / 2).sum(axis=1) >= k
            low, high = np.where(reaches_k, low, (low + high) / 2), np.where(
                reaches_k, (low + high) / 2, high
            )
        order = ((means - high[:, None]) / stddevs).argsort(axis=1).astype(np.int32)
        expected = np.take_along_axis(estimate_counts_within(high), order, axis=1)
        sizes = self.sizes[order]
        below_target = expected.cumsum(
            axis=1
        ) - expected < target_recall * expected.sum(axis=1, keepdims=True)
        probe_mask = (below_target | (sizes.cumsum(axis=1) - sizes < k)) & (sizes > 0)
        return to_lists(order[probe_mask], probe_mask.sum(axis=1))


@dataclass(frozen=True)
class InvertedFile:
    """A reusable IVF index of materialized points and their assigned `cell`. `cells` is None if the index is empty."""

    placed: DataFrame
    cells: Cells | None

    def search(
        self, queries: DataFrame, k: int, target_recall: float = 0.92
    ) -> DataFrame:
        """Approximate nearest_neighbours(), possibly missing some neighbours. Query vectors are deduplicated first.

        Distances are exact, and every query returns `k` distinct points if the index contains that many.
        """
        if self.cells is None:
            return search_cells(queries.withColumn("cell", F.lit(0)), self.placed, k)
        cell_counts = [
            column.to_numpy()
            for column in self.placed.groupBy("cell").count().toArrow().columns
        ]
        shard_layout = assign_cells_to_shards(
            self.cells.centres, np.bincount(*cell_counts, len(self.cells.centres))
        )
        get_cells, get_shards = (
            broadcast_model(queries.sparkSession, model)
            for model in (self.cells, shard_layout)
        )

        @F.arrow_udf("array<struct<shard: int, slots: binary>>")
        def route_to_shards(vectors: pa.Array) -> pa.Array:
            num_batches = min(
                len(vectors),
                math.ceil(len(vectors) * len(get_cells().sizes) / _DISTANCES_PER_BATCH),
            )
            batches = np.array_split(to_matrix(vectors), num_batches)
            return pa.concat_arrays(
                [
                    get_shards().visits(get_cells().to_search(batch, k, target_recall))
                    for batch in batches
                ]
            )

        hashed_queries = queries.withColumn(
            "_vector",
            F.expr("concat(xxhash64(embedding), ':', xxhash64(1, embedding))"),
        )
        distinct_vectors = hashed_queries.select("_vector", "embedding").distinct()
        routed = materialize(
            distinct_vectors.withColumn("visits", route_to_shards("embedding"))
        )
        results = lookup_join(
            hashed_queries.drop("embedding"),
            search_shards(routed, self.placed, shard_layout, k),
            ["_vector"],
            "inner",
        )
        query_keys = queries.drop("embedding").columns
        pairs = results.select(
            *query_keys, F.posexplode("nearest").alias("_place", "_pair")
        )
        point_keys = [f"_pair.{name}" for name in key_columns(self.placed)]
        return pairs.select(
            *query_keys,
            *point_keys,
            "_pair.distance",
            (F.col("_place") + 1).alias("knn_rank"),
        )


def approximate_neighbours(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Build an IVF index over the points and search it once."""
    return build_inverted_file(points).search(queries, k)


def build_inverted_file(points: DataFrame) -> InvertedFile:
    """Fit k-means on all distinct vectors and assign each point to a cell. 10^12 vectors yield 10^6 centroids."""
    vectors = materialize(points.select("embedding").distinct())
    if not (num_cells := math.isqrt(vectors.count())):
        return InvertedFile(points.withColumn("cell", F.lit(0)), None)
    buckets = vectors.groupBy(
        F.pmod(F.xxhash64("embedding"), F.lit(num_cells)).alias("cell")
    )
    seeds = (
        buckets.agg(F.min_by("embedding", F.xxhash64("embedding")).alias("seed"))
        .toArrow()
        .sort_by("cell")
    )
    cells = _group_cells(
        to_matrix(seeds["seed"]), np.ones(len(seeds)), np.zeros(len(seeds)), 1.0
    )
    for _ in range(_KMEANS_ITERATIONS):
        previous_cells = cells
        cells = _run_kmeans_iteration(vectors, cells)
    get_previous_cells = broadcast_model(points.sparkSession, previous_cells)

    @F.arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(get_previous_cells().home(to_matrix(embeddings)))

    return InvertedFile(
        materialize(points.withColumn("cell", assign_cell("embedding"))), cells
    )


def _run_kmeans_iteration(vectors: DataFrame, cells: Cells) -> Cells:
    """Assign vectors to cells, then recompute each cell's centroid and statistics."""
    get_cells, (num_cells, dim) = (
        broadcast_model(vectors.sparkSession, cells),
        cells.centres.shape,
    )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_cells, dim + 2))
        gram_matrix = np.zeros((dim, dim))
        for batch in batches:
            matrix = to_matrix(batch["embedding"])
            terms = np.column_stack(
                [matrix, np.square(matrix).sum(axis=1), np.ones(len(matrix))]
            )
            np.add.at(sums, get_cells().home(matrix), terms)
            gram_matrix += matrix.T @ matrix
        flat = np.append(sums, gram_matrix)
        yield pa.record_batch({"place": np.flatnonzero(flat), "sum": flat[flat != 0]})

    totals = (
        vectors.mapInArrow(accumulate_moments, "place bigint, sum double")
        .groupBy("place")
        .agg(F.sum("sum"))
        .toArrow()
    )
    flat = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), num_cells * (dim + 2) + dim**2
    )
    sums = flat[: -(dim**2)].reshape(num_cells, -1)
    gram_matrix = flat[-(dim**2) :].reshape(dim, dim)
    sizes = sums[:, -1]
    means = sums / np.maximum(sums[:, -1:], 1)
    centroids = np.where(sizes[:, None] > 0, means[:, :dim], cells.centres)
    scatter = gram_matrix - (centroids.T * sizes) @ centroids
    effective_dim = max(np.trace(scatter) ** 2 / (np.square(scatter).sum() or 1), 1)
    return _group_cells(
        centroids,
        sizes,
        np.maximum(means[:, dim] - np.square(centroids).sum(axis=1), 0),
        effective_dim,
    )


def _group_cells(
    centroids: np.ndarray,
    sizes: np.ndarray,
    variances: np.ndarray,
    effective_dim: float,
) -> Cells:
    district_centroids = centroids[: math.isqrt(len(centroids))]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(
            centroids,
            math.ceil(len(centroids) * len(district_centroids) / _DISTANCES_PER_BATCH),
        )
        nearest = np.concatenate(
            [
                _squared_distances(batch, district_centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        district_ids, cell_to_district = np.unique(nearest, return_inverse=True)
        district_centroids = np.array(
            [
                centroids[nearest == district_id].mean(axis=0)
                for district_id in district_ids
            ]
        )
    return Cells(
        centroids, sizes, variances, effective_dim, district_centroids, cell_to_district
    )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sq_norms = np.square(vectors).sum(axis=1, keepdims=True) + np.square(centroids).sum(
        axis=1
    )
    return np.maximum(sq_norms - 2 * vectors @ centroids.T, 0)
