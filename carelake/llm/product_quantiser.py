"""Near-duplicate detection for embeddings using product quantisation (Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest coarse centroid, and its residual is encoded as one
byte per subspace. Each vector then probes the lists whose cell boundary it is close to, using lookup tables to compute
its distance to the reconstruction of every vector indexed there. Widening the search radius by the indexed vector's
quantisation error gives a filter with no false negatives. Candidates are verified with exact cosine similarity.

Identical vectors are deduplicated first, skewed lists are split into tiles, and each task emits only link counts and a
spanning forest, so a cluster of duplicates never produces a quadratic number of rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.vectors import to_lists, to_matrix
from carelake.llm.arrays import each, flatten_lists, slices, union_sets
from carelake.llm.embeddings import padded, select_valid_vectors
from carelake.llm.tiles import assign_tiles
from carelake.operators.components import connected_components
from carelake.operators.workers import broadcast_model
from carelake.sources.scratch import materialize

_CODEBOOK_SIZE = 256
_SAMPLE_PER_LIST = 8
_KMEANS_ITERATIONS = 6
_CELLS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Index tuning parameters. Only `reach` affects which links are found.

    A vector probes the lists whose cell boundary is within `reach` times half the distance threshold. A value of 1
    guarantees full recall. At 0.5, a pair is missed only if its separation perpendicular to a boundary exceeds half its
    distance. In 64 dimensions that affects fewer than 1 in 10,000 pairs, even among pairs right at the threshold.
    """

    reach: float = 0.5
    list_size: int = 512
    subspaces: int = 8
    sample_size: int = 16_384
    tile: int = 1024


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    def encode(
        self, unit_vectors: np.ndarray, probe_margin: float
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return each vector's assigned list (`home`), `codes`, quantisation `error` and lists to probe (`visits`)."""
        distances = _squared_distances(unit_vectors, self.centres)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centres[list_ids], self.centres)
        )
        probe_mask = (
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * centroid_distances * probe_margin + _ROUNDING_TOLERANCE
        )
        subvectors = _split_subspaces(
            unit_vectors - self.centres[list_ids], len(self.codebooks)
        )
        codes = np.stack(
            [
                _nearest_centroids(part, codebook)
                for part, codebook in zip(subvectors, self.codebooks)
            ]
        )
        reconstructed = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return {
            "home": list_ids,
            "codes": pa.array(map(bytes, codes.T.astype(np.uint8)), pa.binary()),
            "error": np.sqrt(((subvectors - reconstructed) ** 2).sum(axis=(0, 2))),
            "visits": to_lists(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)),
        }

    def look_up(
        self, query_vectors: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances, with one row per encoded vector in a list and one column per query."""
        distances = np.zeros((len(codes), len(query_vectors)), np.float32)
        for part, codebook, code in zip(
            _split_subspaces(
                query_vectors - self.centres[list_id], len(self.codebooks)
            ),
            self.codebooks,
            codes.T,
        ):
            distances += _squared_distances(codebook, part).astype(np.float32)[code]
        return distances


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for every row.

    Two ids are linked if they have the same non-null `label` and a cosine similarity of at least `min_cosine`.
    `component_id` is the smallest id in the connected component. Rows rejected by select_valid_vectors() have no links
    and are kept. Duplicate rows count as one vector and are all returned, shorter vectors are zero-padded, and other
    columns are ignored. The quantiser is fitted on at most `settings.sample_size` vectors, and the number of lists is
    capped at an eighth of that; all vectors are indexed. Empty input produces empty output.
    """
    vectors = select_valid_vectors(embeddings.filter("label IS NOT NULL"), "label")
    grouped = vectors.groupBy("label", "vector")
    nodes = materialize(
        grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    tile_links = materialize(_find_links(nodes, min_cosine, settings))
    components = connected_components(tile_links.selectExpr("node AS a", "root AS b"))
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    linked_nodes = (
        tile_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_nodes = materialize(linked_nodes.join(min_ids, "component"))
    results = (
        vectors.join(nodes, ["label", "vector"])
        .join(linked_nodes, "node", "left")
        .selectExpr(
            "vec_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(smallest, node) AS component_id",
        )
    )
    return (
        embeddings.select("vec_id")
        .join(results, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
            "coalesce(component_id = vec_id, true) AS kept",
        )
    )


def fit_quantiser(
    unit_vectors: np.ndarray, n_lists: int, n_subspaces: int
) -> Quantiser:
    """Fit the coarse centroids and residual codebooks. The input vectors must be in random order."""
    centroids = _fit_kmeans(unit_vectors, n_lists)
    residuals = unit_vectors - centroids[_nearest_centroids(unit_vectors, centroids)]
    return Quantiser(
        centroids,
        np.stack(
            [
                _fit_kmeans(part, _CODEBOOK_SIZE)
                for part in _split_subspaces(residuals, n_subspaces)
            ]
        ),
    )


def _find_links(
    nodes: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return one row per tile and linked `node`, with its count of linked vectors (`links`) and tile-local `root`."""
    label_stats = nodes.groupBy("label").agg(
        F.count("*").alias("n"), F.max(F.size("vector")).alias("width")
    )
    n_nodes, max_label_count, max_dim = label_stats.agg(
        F.sum("n"), F.max("n"), F.max("width")
    ).first()
    if not n_nodes:
        return nodes.selectExpr("node", "copies AS links", "node AS root")
    nodes = nodes.withColumn(
        "vector", padded(ceil(max_dim / settings.subspaces) * settings.subspaces)
    )
    sample_key = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40
    sample = (
        nodes.filter(sample_key < 2 * settings.sample_size / n_nodes)
        .orderBy(sample_key, "node")
        .limit(settings.sample_size)
    )
    n_lists = min(
        ceil(max_label_count / settings.list_size),
        ceil(settings.sample_size / _SAMPLE_PER_LIST),
    )
    quantiser = fit_quantiser(
        _l2_normalize(sample.toArrow()["vector"]), n_lists, settings.subspaces
    )
    get_quantiser = broadcast_model(nodes.sparkSession, quantiser)
    radius = sqrt(2 - 2 * min_cosine)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[part]
            for batch in batches
            for part in slices(len(batch), _CELLS_PER_BATCH // n_lists + 1)
        ):
            encoded = get_quantiser().encode(
                _l2_normalize(chunk["vector"]), settings.reach * radius / 2
            )
            yield pa.record_batch(
                dict(zip(chunk.column_names, chunk.columns)) | encoded
            )

    index_schema = f"{nodes.schema.toDDL()}, home bigint, codes binary, error double, visits array<bigint>"
    index = materialize(nodes.mapInArrow(encode_batches, index_schema))
    indexed = index.selectExpr("*", "home AS list", "true AS resident")
    probes = index.selectExpr(
        *nodes.columns, "home", "explode(visits) AS list", "false AS resident"
    )
    tiles = assign_tiles(
        indexed.unionByName(probes, allowMissingColumns=True),
        ["label", "list"],
        "node",
        settings.tile,
    )
    return tiles.groupBy("label", "list", "tile").applyInArrow(
        lambda table: _find_tile_links(table, get_quantiser(), min_cosine, radius),
        "node bigint, links bigint, root bigint",
    )


def _find_tile_links(
    table: pa.Table, quantiser: Quantiser, min_cosine: float, radius: float
) -> pa.Table:
    indexed = table.filter(table["resident"])
    probes = table.filter(pc.invert(table["resident"]))
    left, right = _find_linked_pairs(indexed, probes, quantiser, min_cosine, radius)
    combined = pa.concat_tables([indexed, probes])
    right = right + len(indexed)
    (nodes, node_indices), copies = (
        np.unique(combined["node"].to_numpy(), return_inverse=True),
        combined["copies"].to_numpy(),
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    np.add.at(link_counts, node_indices[left], copies[right])
    np.add.at(link_counts, node_indices[right], copies[left])
    union_sets(roots, node_indices[left], node_indices[right])
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _find_linked_pairs(
    indexed: pa.Table,
    probes: pa.Table,
    quantiser: Quantiser,
    min_cosine: float,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked (indexed, probe) pairs. Each pair is reported by only one tile."""
    if not len(indexed) or not len(probes):
        return np.zeros(0, np.intp), np.zeros(0, np.intp)
    list_id = indexed["home"][0].as_py()
    probe_list_ids = probes["home"].to_numpy()
    probe_vectors = _l2_normalize(probes["vector"])
    codes = np.frombuffer(b"".join(each(indexed["codes"])), np.uint8).reshape(
        len(indexed), -1
    )
    thresholds = (radius + indexed["error"].to_numpy()) ** 2 + _ROUNDING_TOLERANCE
    candidates = quantiser.look_up(probe_vectors, list_id, codes) <= thresholds[:, None]

    # Vectors that probe each other's lists are paired twice. Keep the pair with the smaller id on the indexed side.
    probe_mask = np.zeros((len(indexed), len(quantiser.centres)), bool)
    probe_mask[flatten_lists(indexed["visits"])] = True
    candidates &= ~probe_mask[:, probe_list_ids] | (
        indexed["node"].to_numpy()[:, None] < probes["node"].to_numpy()
    )

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    cosines = _l2_normalize(indexed["vector"])[rows] @ probe_vectors[columns].T
    left, right = np.nonzero(
        candidates[np.ix_(rows, columns)] & (cosines >= min_cosine)
    )
    return rows[left], columns[right]


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _split_subspaces(vectors: np.ndarray, n_subspaces: int) -> np.ndarray:
    return np.stack(np.split(vectors, n_subspaces, axis=1))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = slices(len(points), _CELLS_PER_BATCH // len(centroids) + 1)
    return np.concatenate(
        [
            (points[chunk] @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in chunks
        ]
    )


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
