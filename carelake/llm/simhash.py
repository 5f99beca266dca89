"""Near-duplicate text detection using SimHash (Charikar, 2002) and a similarity join on a segment-popcount embedding.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming distance.

Points are range-joined on grids, each covering a subset of the axes. The grids are chosen so that any pair within the
distance threshold falls in the same or adjacent cells on at least one grid. Candidate pairs from those cells are
filtered by the Manhattan bound over all axes, then verified by exact Hamming distance. There are no false negatives.
Larger corpora use more grids with more axes each, trading higher replication for fewer candidates per cell.

Identical fingerprints are deduplicated before the join, skewed cells are split into tiles, and each task emits only a
spanning forest of its matches, so a cluster of duplicates never produces a quadratic number of rows.
"""

from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carelake.functions.text import quoted
from carelake.llm.arrays import each, concat_ranges, find_runs, slices, union_sets
from carelake.llm.texts import split_lowercase_words, text_bytes
from carelake.llm.tiles import assign_tiles
from carelake.operators.components import connected_components
from carelake.operators.ranking import top_k_per_key
from carelake.operators.sizing import shuffle_partitions
from carelake.sources.scratch import materialize

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_ROWS_PER_GROUP = 380_000
_PAIR_BATCH_SIZE = 1 << 19
# The cost model assumes that shuffling one extra row costs as much as checking this many candidates.
_CANDIDATES_PER_ROW = 200
_MAX_GRIDS = 256

# A grid's axes, each represented by the bitmask of its segment.
Grid = tuple[int, ...]


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (the smallest id in its connected component).

    Texts match when their fingerprints differ in at most `max_distance` bits. A text shorter than `shingle_words` is
    a single shingle; null or blank text has fingerprint 0 and is matched normally. Duplicate rows are all returned.
    Rows with null ids are also matched, and a cluster with only null ids has a null `component_id`. Other columns are
    ignored. Texts are never truncated, and a tied vote leaves the bit unset. Empty input produces empty output.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per cluster from cluster_by_simhash(), choosing the smallest id (nulls last)."""
    clustered = _assign_components(documents, shingle_words, max_distance)
    canonical_keys = materialize(
        clustered.filter("identity = keeper").groupBy("identity").count()
    )
    keyed = documents.select(
        _row_key().alias("identity"),
        F.struct(*map(quoted, documents.columns)).alias("row"),
    )
    deduplicated = keyed.join(
        canonical_keys.filter("count = 1"), "identity", "left_semi"
    )
    if not (
        duplicate_keys := materialize(canonical_keys.filter("count > 1"))
    ).isEmpty():
        tied_rows = keyed.join(duplicate_keys, "identity", "left_semi")
        row_hash = F.xxhash64(F.col("row").cast("string"))
        deduplicated = deduplicated.union(
            top_k_per_key(tied_rows, ["identity"], [row_hash], 1, "rank").drop("rank")
        )
    return deduplicated.select("row.*")


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full `text`. A bit is set if it is set in over half of the shingles' XXH64 hashes."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in each(texts)], pa.int64()
        )

    return simhash(text_bytes())


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    tile_size: int = 1024,
    expected_count: int | None = None,
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all `fingerprint` pairs within `max_distance`.

    Grids are sized for `expected_count` distinct fingerprints (default: the actual count). This only affects cost.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("segment_bits must be 2, 4, 8 or 16.")
    points = materialize(
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("point", _unary_popcount_embedding(segment_bits))
    )
    n_points = points.count()
    grids = choose_grids(expected_count or n_points, max_distance, segment_bits)
    cell_assignments = _assign_grid_cells(points, grids)
    tiles = assign_tiles(cell_assignments, ["grid", "cell"], "fingerprint", tile_size)
    keyed = tiles.select(
        F.xxhash64("grid", "cell", "tile").alias("key"),
        "resident",
        "point",
        "fingerprint",
    )
    n_groups = max(
        n_points * _replication_factor(grids) // _ROWS_PER_GROUP,
        4 * shuffle_partitions(points),
    )
    grouped = keyed.groupBy(F.pmod("key", F.lit(n_groups)))
    return grouped.applyInArrow(
        lambda table: _build_spanning_edges(table, max_distance), "a bigint, b bigint"
    )


def choose_grids(n_points: int, max_distance: int, segment_bits: int) -> list[Grid]:
    """Choose the lowest-cost grids for `n_points` such that every matching pair is within distance 1 on some grid.

    Axes are assigned round-robin to blocks, and each fixed-size combination of blocks forms a grid. By the pigeonhole
    principle, one of `max_distance // 2 + 1` blocks has a distance of at most 1. The same bound holds for all blocks
    combined after excluding the `max_distance - 1` with the largest distances.
    """
    axes = [2**segment_bits - 1 << shift for shift in range(0, 64, segment_bits)]
    n_excluded = max(max_distance - 1, 0)
    finer_splits = [
        (n, n - n_excluded)
        for n in range(n_excluded + 2, len(axes) + 1)
        if comb(n, n_excluded) <= _MAX_GRIDS
    ]
    layouts = (
        [
            tuple(axis for block in blocks for axis in axes[block::n])
            for blocks in combinations(range(n), blocks_per_grid)
        ]
        for n, blocks_per_grid in [(max_distance // 2 + 1, 1), *finer_splits]
    )

    def estimate_cost(grids: list[Grid]) -> float:
        return _replication_factor(
            grids
        ) * _CANDIDATES_PER_ROW + n_points * estimate_candidate_fraction(
            grids, segment_bits
        )

    return sorted(set(min(layouts, key=estimate_cost)))


def estimate_candidate_fraction(grids: list[Grid], segment_bits: int) -> float:
    """Estimate the number of candidates per point as a fraction of all points, assuming random fingerprints."""
    p_equal, p_one_lower = (
        comb(2 * segment_bits, segment_bits + delta) / 4**segment_bits
        for delta in (0, 1)
    )
    return sum(
        p_equal ** len(axes) * (1 + len(axes) * p_one_lower / p_equal) for axes in grids
    )


def _replication_factor(grids: list[Grid]) -> int:
    return sum(len(axes) + 2 for axes in grids)


def _row_key() -> Column:
    """Build a row key that sorts by id (nulls last) and uses the text hash to disambiguate null or duplicate ids."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        documents.select(
            _row_key().alias("identity"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labelled = fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = materialize(
        labelled.groupBy("component").agg(F.min("identity").alias("keeper"))
    )
    id_cols = {
        "doc_id": F.col("identity.doc_id"),
        "component_id": F.col("keeper.doc_id"),
    }
    return labelled.join(canonical_keys, "component").withColumns(id_cols)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = split_lowercase_words(text)
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for part in slices(n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            np.fromiter(hashes, np.uint64, part.stop - part.start).view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _unary_popcount_embedding(segment_bits: int) -> Column:
    """Replace each segment with its popcount in unary, so the popcount of an XOR gives the Manhattan distance."""
    segment_exprs = (
        f"shiftleft(shiftleft(1L, bit_count(shiftright(fingerprint, {shift}) & {2**segment_bits - 1})) - 1, {shift})"
        for shift in range(0, 64, segment_bits)
    )
    return F.expr(" | ".join(segment_exprs))


def _assign_grid_cells(points: DataFrame, grids: list[Grid]) -> DataFrame:
    """For each point and `grid`, emit the `cell` it is indexed in (`resident`) and the cells it probes.

    A point probes its own cell and the next lower cell on each axis. The pair's other point covers the reverse case.
    """
    role_structs = [
        f"struct({np.uint64(sum(axes)).view(np.int64)}L, {np.uint64(axis).view(np.int64)}L, {is_indexed})"
        for axes in grids
        for axis, is_indexed in [(0, True), (0, False), *zip(axes, repeat(False))]
    ]
    exploded = points.selectExpr(
        "*", f"inline(array({', '.join(role_structs)})) AS (grid, axis, resident)"
    )
    cell = F.expr("point & grid & (~axis | shiftrightunsigned(point & axis, 1))")
    return exploded.filter("axis = 0 OR (point & axis) <> 0").withColumn("cell", cell)


def _build_spanning_edges(table: pa.Table, max_distance: int) -> pa.Table:
    keys, is_indexed, points, fingerprints = (
        table[name].to_numpy() for name in ("key", "resident", "point", "fingerprint")
    )
    order = np.argsort(keys)
    indexed = order[is_indexed[order]]
    probes = order[~is_indexed[order]]
    match_starts = np.searchsorted(keys[indexed], keys[probes], "left")
    match_counts = np.searchsorted(keys[indexed], keys[probes], "right") - match_starts
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for start, length in zip(*find_runs(np.cumsum(match_counts) // _PAIR_BATCH_SIZE)):
        part = slice(start, start + length)
        left = np.repeat(probes[part], match_counts[part])
        right = indexed[concat_ranges(match_starts[part], match_counts[part])]
        for values in (
            points,
            fingerprints,
        ):  # Filter by the Manhattan lower bound, then by exact Hamming distance.
            within_distance = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= max_distance
            )
            left = left[within_distance]
            right = right[within_distance]
        union_sets(roots, node_indices[left], node_indices[right])
    is_non_root = nodes != nodes[roots]
    return pa.table({"a": nodes[roots][is_non_root], "b": nodes[is_non_root]})
