"""Approximate maximum inner product search on a graph built by NN-descent (Dong, Charikar and Li, 2011).

The graph is initialised from random groups. Each round runs a local join that scores every node's neighbours against
each other, and each node keeps its top candidates. Queries use greedy beam search: each keeps a beam of its best nodes
and scores the neighbours of newly added ones, until the beam converges.

The graph is a table and each round or hop is a few joins, so neither it nor the vectors need to fit on one machine.
Vectors are scored in bounded-size blocks and shuffled to each block once, however many pairs use them there.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.vectors import to_lists, to_matrix
from carelake.llm.arrays import (
    flatten_lists,
    look_up,
    batch_by_weight,
    concat_ranges,
    find_runs,
    splitmix64_finalise,
    slices,
)
from carelake.llm.embeddings import padded, select_valid_vectors
from carelake.llm.tiles import assign_tiles
from carelake.operators.ranking import top_k_per_key
from carelake.sources.scratch import materialize

# A node's current top neighbours by descending score. `fresh` flags those added in the last iteration.
_NEIGHBOUR_LIST_SCHEMA = (
    "node bigint, neighbours array<bigint>, scores array<double>, fresh array<boolean>"
)
_NODES_PER_BLOCK = 8192
_FIRST_GROUPS, _FIRST_GROUP_SIZE = 3, 128
_NUM_ENTRY_NODES = 32
_SCORE_BATCH_SIZE = 1 << 17
_CANDIDATE_BATCH_SIZE = 1 << 19

CandidateEdges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index with one `node` per distinct `vector`, plus each node's adjacency list (`links`) and `vec_id`s."""

    nodes: DataFrame
    links: DataFrame
    members: DataFrame
    size: int
    width: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    tolerance: float = 0.2,
    max_rounds: int = 20,
) -> NeighbourGraph:
    """Build a neighbour graph over the rows accepted by select_valid_vectors().

    Iteration stops once the fraction of neighbours that changed in a round is at most `tolerance`. Identical vectors
    share one node, shorter vectors are zero-padded, and other columns are ignored.
    """
    vectors = select_valid_vectors(embeddings)
    nodes = materialize(vectors.groupBy("vector").agg(F.min("vec_id").alias("node")))
    members = vectors.join(nodes, "vector").select("node", "vec_id")
    n_nodes, dimension = (
        nodes.agg(F.count("*"), F.max(F.size("vector"))).fillna(1).first()
    )
    nodes, n_blocks = nodes.select("node", padded(dimension)), _choose_num_blocks(
        nodes, n_nodes
    )

    n_groups = n_nodes // _FIRST_GROUP_SIZE + 1
    hubs = F.array(
        *(
            seed * n_groups + _hash_bucket("node", n_groups, seed + 1)
            for seed in range(_FIRST_GROUPS)
        )
    )
    neighbourhoods = nodes.select(
        "node", F.explode(hubs).alias("hub"), F.lit(True).alias("fresh")
    )
    neighbour_lists = _merge_candidates(
        _run_local_join(
            neighbourhoods,
            _with_score_thresholds(nodes, None, degree),
            degree,
            n_blocks,
        ),
        None,
        degree,
        n_blocks,
    )
    for seed in range(max_rounds):
        candidates = _run_local_join(
            _sample_neighbourhoods(neighbour_lists, degree, seed),
            _with_score_thresholds(nodes, neighbour_lists, degree),
            degree,
            n_blocks,
        )
        neighbour_lists = _merge_candidates(
            candidates, neighbour_lists, degree, n_blocks
        )
        if _count_new_neighbours(neighbour_lists) <= tolerance * n_nodes * degree:
            break
    links = (
        _sample_neighbourhoods(neighbour_lists, degree, seed=0)
        .groupBy("hub")
        .agg(F.collect_set("node").alias("links"))
    )
    return NeighbourGraph(
        nodes,
        materialize(links.withColumnRenamed("hub", "node")),
        members,
        n_nodes,
        dimension,
    )


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam: int = 256
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and exact inner product `score`.

    Queries also have `vec_id` and `embedding` columns, and never match their own id. Ties are broken by smallest id.
    Queries rejected by select_valid_vectors() return no rows, and an empty graph gives an empty result. Duplicate
    queries produce one set of results. A wider `beam` improves recall.
    """
    beam = max(beam, k + 1)
    n_blocks = _choose_num_blocks(graph.nodes, graph.size)
    query_vectors = select_valid_vectors(queries).select(
        F.col("vec_id").alias("node"), padded(graph.width)
    )
    query_candidates = _with_score_thresholds(
        _select_entry_nodes(graph, query_vectors), None, beam
    )
    beams = _merge_candidates(
        _score_candidates(query_candidates, graph.nodes, beam, n_blocks),
        None,
        beam,
        n_blocks,
    )
    while not beams.filter(F.array_contains("fresh", True)).isEmpty():
        frontier = beams.selectExpr(
            "node AS query", "explode(filter(neighbours, (n, i) -> fresh[i])) AS node"
        )
        expanded = frontier.join(graph.links, "node").groupBy(
            F.col("query").alias("node")
        )
        expanded = expanded.agg(F.flatten(F.collect_list("links")).alias("candidates"))
        query_candidates = _with_score_thresholds(
            query_vectors.join(expanded, "node"), beams, beam
        )
        beams = _merge_candidates(
            _score_candidates(query_candidates, graph.nodes, beam, n_blocks),
            beams,
            beam,
            n_blocks,
        )

    top_nodes = beams.selectExpr(
        "node", f"inline(slice(arrays_zip(neighbours, scores), 1, {k + 1}))"
    )
    first_members = top_k_per_key(graph.members, ["node"], ["vec_id"], k + 1, "place")
    matches = (
        top_nodes.toDF("query_id", "node", "score")
        .join(materialize(first_members), "node")
        .filter("vec_id <> query_id")
    )
    ranked = top_k_per_key(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _choose_num_blocks(nodes: DataFrame, n_nodes: int) -> int:
    return max(
        n_nodes // _NODES_PER_BLOCK,
        2 * nodes.sparkSession.sparkContext.defaultParallelism,
    )


def _hash_bucket(column: str, n_buckets: int, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(n_buckets))


def _count_new_neighbours(neighbour_lists: DataFrame) -> int:
    return (
        neighbour_lists.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0]
        or 0
    )


def _with_score_thresholds(
    rows: DataFrame, neighbour_lists: DataFrame | None, k: int
) -> DataFrame:
    """Add `floor`, the minimum score a candidate needs to enter the node's top `k` neighbours."""
    if neighbour_lists is None:
        return rows.withColumn("floor", F.lit(-np.inf))
    thresholds = neighbour_lists.select("node", F.get("scores", k - 1).alias("floor"))
    return rows.join(thresholds, "node", "left").fillna({"floor": -np.inf})


def _sample_neighbourhoods(
    neighbour_lists: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Pair each `hub` node with its neighbours and a random sample of up to `degree` reverse neighbours."""
    edges = neighbour_lists.selectExpr("node", "inline(arrays_zip(neighbours, fresh))")
    forward = edges.toDF("hub", "node", "fresh")
    reverse = edges.toDF("node", "hub", "fresh")
    sampled = top_k_per_key(
        reverse, ["hub"], [F.xxhash64("hub", "node", F.lit(seed))], degree, "draw"
    )
    return forward.unionByName(sampled.drop("draw"))


def _run_local_join(
    neighbourhoods: DataFrame, nodes: DataFrame, degree: int, n_blocks: int
) -> DataFrame:
    """Return each node's top-scoring candidates among the nodes that share a hub with it."""
    hubs = F.collect_list(F.struct("hub", "fresh")).alias("hubs")
    block_members = neighbourhoods.groupBy(
        "node", _hash_bucket("hub", n_blocks).alias("block")
    ).agg(hubs)
    block_vectors = block_members.select(
        "node", "block", "hubs.hub", "hubs.fresh"
    ).join(nodes, "node")
    return block_vectors.groupBy("block").applyInArrow(
        lambda rows: _reduce_top_k(_score_neighbour_pairs(rows, degree), degree),
        _NEIGHBOUR_LIST_SCHEMA,
    )


def _select_entry_nodes(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Select each query's initial `candidates`: a random group of nodes, plus the node with the same vector, if any."""
    group = _hash_bucket("node", max(graph.size // _NUM_ENTRY_NODES, 1)).alias("group")
    groups = graph.nodes.groupBy(group).agg(F.collect_list("node").alias("candidates"))
    keyed_queries = queries.join(
        graph.nodes.withColumnRenamed("node", "own"), "vector", "left"
    ).select("*", group)
    candidates = F.array_compact(F.array_append("candidates", F.col("own"))).alias(
        "candidates"
    )
    return keyed_queries.join(groups, "group").select("node", "vector", candidates)


def _score_candidates(
    query_candidates: DataFrame, nodes: DataFrame, beam: int, n_blocks: int
) -> DataFrame:
    """Route each query to the blocks holding its `candidates`, and return those that meet its score threshold."""

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slices(len(batch), 64)
        ):
            row_indices, candidates = flatten_lists(rows["candidates"])
            block_ids = (
                splitmix64_finalise(candidates.view(np.uint64)).view(np.int64)
                % n_blocks
            )
            order = np.argsort(row_indices * n_blocks + block_ids)
            starts, lengths = find_runs(row_indices[order], block_ids[order])
            routed = rows.drop_columns("candidates").take(row_indices[order[starts]])
            routed = routed.append_column(
                "candidates", to_lists(candidates[order], lengths)
            )
            yield routed.append_column("block", pa.array(block_ids[order[starts]]))

    candidates = F.array_distinct("candidates").alias("candidates")
    queries = query_candidates.select(
        "node", "vector", "floor", F.lit(False).alias("resident"), candidates
    )
    combined = queries.union(
        nodes.selectExpr("node", "vector", "0D", "true", "array(node)")
    )
    routed = materialize(
        combined.mapInArrow(
            route_to_blocks, f"{combined.schema.toNullable().toDDL()}, block bigint"
        )
    )
    tiles = assign_tiles(routed, ["block"], "node", 2 * _NODES_PER_BLOCK).groupBy(
        "block", "tile"
    )
    return tiles.applyInArrow(
        lambda rows: _reduce_top_k(_score_tile(rows), beam), _NEIGHBOUR_LIST_SCHEMA
    )


def _merge_candidates(
    candidates: DataFrame, neighbour_lists: DataFrame | None, k: int, n_blocks: int
) -> DataFrame:
    """Merge candidates into each node's neighbour list and keep the top `k`. Only new entries are marked `fresh`."""

    def merge(rows: pa.Table) -> pa.Table:
        (row_indices, neighbours), (_, scores) = flatten_lists(
            rows["neighbours"]
        ), flatten_lists(rows["scores"])
        nodes = rows["node"].to_numpy()[row_indices]
        is_new = rows["offered"].to_numpy()[row_indices]
        existing_first = np.argsort(is_new, kind="stable")
        top_indices = existing_first[
            _top_k_indices(
                nodes[existing_first],
                neighbours[existing_first],
                scores[existing_first],
                k,
            )
        ]
        return _to_neighbour_lists(
            nodes[top_indices],
            neighbours[top_indices],
            scores[top_indices],
            is_new[top_indices],
        )

    rows = candidates.withColumn("offered", F.lit(True))
    rows = (
        rows
        if neighbour_lists is None
        else rows.union(neighbour_lists.withColumn("offered", F.lit(False)))
    )
    return materialize(
        rows.drop("fresh")
        .groupBy(_hash_bucket("node", 4 * n_blocks))
        .applyInArrow(merge, _NEIGHBOUR_LIST_SCHEMA)
    )


def _score_neighbour_pairs(rows: pa.Table, degree: int) -> Iterator[CandidateEdges]:
    """Score each hub's members pairwise, skipping pairs already compared there (neither member is new)."""
    nodes = rows["node"].to_numpy()
    thresholds = rows["floor"].to_numpy()
    vectors = to_matrix(rows["vector"])
    (members, hubs), (_, is_new) = flatten_lists(rows["hub"]), flatten_lists(
        rows["fresh"]
    )
    order = np.lexsort((is_new, members, hubs))
    order = order[find_runs(hubs[order], members[order])[0]]
    starts, sizes = find_runs(hubs[order])
    for size in np.unique(sizes[sizes > 1]).tolist():
        group_indices = order[starts[sizes == size, None] + np.arange(size)]
        for chunk in slices(len(group_indices), _SCORE_BATCH_SIZE // size**2 + 1):
            chunk_members = members[group_indices[chunk]]
            chunk_is_new = is_new[group_indices[chunk]]
            chunk_vectors = vectors[chunk_members]
            scores = chunk_vectors @ chunk_vectors.transpose(0, 2, 1)
            min_scores = thresholds[chunk_members]
            if size > 2 * degree:
                min_scores = np.maximum(
                    min_scores,
                    np.partition(scores, -degree - 1, axis=2)[:, :, -degree - 1],
                )
            hub, left, right = np.nonzero(scores >= min_scores[:, :, None])
            is_candidate = (left != right) & (
                chunk_is_new[hub, left] | chunk_is_new[hub, right]
            )
            hub = hub[is_candidate]
            left = left[is_candidate]
            right = right[is_candidate]
            yield nodes[chunk_members[hub, left]], nodes[
                chunk_members[hub, right]
            ], scores[hub, left, right]


def _score_tile(rows: pa.Table) -> Iterator[CandidateEdges]:
    nodes = rows.filter(rows["resident"]).sort_by("node")
    queries = rows.filter(pc.invert(rows["resident"]))
    if not len(nodes) or not len(queries):
        return
    node_vectors = to_matrix(nodes["vector"])
    query_vectors = to_matrix(queries["vector"])
    node_ids = nodes["node"].to_numpy()
    query_ids = queries["node"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    query_indices, candidates = flatten_lists(queries["candidates"])
    node_indices = look_up(node_ids, np.arange(len(node_ids)), candidates, -1)
    query_indices = query_indices[node_indices >= 0]
    node_indices = node_indices[node_indices >= 0]
    for chunk in slices(
        len(node_indices), _SCORE_BATCH_SIZE // node_vectors.shape[1] + 1
    ):
        scores = np.einsum(
            "ij,ij->i",
            query_vectors[query_indices[chunk]],
            node_vectors[node_indices[chunk]],
        )
        meets_threshold = scores >= thresholds[query_indices[chunk]]
        yield query_ids[query_indices[chunk][meets_threshold]], node_ids[
            node_indices[chunk][meets_threshold]
        ], scores[meets_threshold]


def _reduce_top_k(candidates: Iterator[CandidateEdges], k: int) -> pa.Table:
    """Reduce a stream of (node, neighbour, score) edges to the top `k` per node, in bounded memory."""
    top_edges = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for batch in batch_by_weight(
        candidates, lambda edges: len(edges[0]), _CANDIDATE_BATCH_SIZE
    ):
        columns = [np.concatenate(column) for column in zip(top_edges, *batch)]
        top_indices = _top_k_indices(*columns, k)
        top_edges = tuple(column[top_indices] for column in columns)
    return _to_neighbour_lists(*top_edges, np.ones(len(top_edges[0]), bool))


def _top_k_indices(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each node's top `k` neighbours in rank order, keeping the first of any duplicate pairs."""
    order = np.lexsort((neighbours, nodes))
    order = order[find_runs(nodes[order], neighbours[order])[0]]
    order = order[np.lexsort((-scores[order], nodes[order]))]
    starts, counts = find_runs(nodes[order])
    return order[concat_ranges(starts, np.minimum(counts, k))]


def _to_neighbour_lists(nodes: np.ndarray, *columns: np.ndarray) -> pa.Table:
    starts, lengths = find_runs(nodes)
    list_columns = [to_lists(column, lengths) for column in columns]
    return pa.table(
        [nodes[starts], *list_columns], ["node", "neighbours", "scores", "fresh"]
    )
