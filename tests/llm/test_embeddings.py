"""Test graph search and product-quantised deduplication against brute-force baselines."""

import math

import numpy as np
import pytest

from carelake.llm.neighbour_graph import build_graph, search_graph
from carelake.llm.product_quantiser import IndexSettings, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [-math.inf, 1.0],
]


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<float>, label int", rows)
    )


def test_graph_search_finds_top_k_by_inner_product(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(6000, 24)) * rng.uniform(0.5, 2, (6000, 1))).astype(
        np.float32
    )
    vectors[4000:] = vectors[0]
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    results = collect_sorted_rows(
        search_graph(build_graph(df, degree=16), df.filter("vec_id % 20 = 0"), beam=64)
    )

    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    exact_top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :20]
    assert [row[:2] for row in results] == [
        (query, rank) for query in range(0, 6000, 20) for rank in range(1, 21)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(scores[query // 20, vec_id], rel=1e-12)
        for query, _, vec_id, score in results
    )
    assert (
        np.mean([vec_id in exact_top_k[query // 20] for query, _, vec_id, _ in results])
        >= 0.95
    )


def test_graph_search_handles_small_input_with_edge_cases(spark):
    rows = [
        (0, [1.0, 1.0], 0),
        (0, [1.0, 1.0], 0),
        (5, [0.0, 2.0], None),
        (-3, [2.0], 0),
        (9, [-1.0, 0.0], 0),
    ]
    df = embeddings(
        spark,
        [
            *rows,
            (None, [9.0, 9.0], 0),
            *((20 * n, v, 0) for n, v in enumerate(INVALID_VECTORS, 1)),
        ],
    )
    queries = df.filter("vec_id % 20 = 0").unionByName(
        embeddings(spark, [(7, [-1.0, 0.0, 4.0], 0)])
    )
    assert collect_sorted_rows(search_graph(build_graph(df), queries)) == [
        *[(0, 1, -3, 2.0), (0, 2, 5, 2.0), (0, 3, 9, -1.0)],
        *[(7, 1, 9, 1.0), (7, 2, 5, 0.0), (7, 3, 0, -1.0), (7, 4, -3, -2.0)],
    ]


@pytest.mark.parametrize(
    ("width", "settings"),
    [
        (64, IndexSettings(list_size=60)),
        (7, IndexSettings(reach=1, list_size=150, sample_size=200, tile=150)),
    ],
)
def test_quantised_deduplication_matches_brute_force(spark, width, settings):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(400, width))[
        np.minimum(rng.integers(0, 600, 1500), 399)
    ]
    vectors = (centroids + 0.27 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (1500, 1)
    )
    vectors = vectors.astype(np.float32).astype(float)
    labels = rng.integers(0, 2, 1500)
    vectors[:100] = vectors[100]
    df = embeddings(spark, list(zip(range(1500), vectors.tolist(), labels.tolist())))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(1500, dtype=bool)
    )
    components = find_connected_components(
        list(range(1500)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(1500)
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(df, 0.93, settings)) == expected
    )


def test_invalid_rows_have_no_near_duplicates(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [3e38], 0),
        (3, [1.0, 0.0], 1),
        (4, [1.0, 0.0], None),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        *((n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2, 6)),
        (None, [1.0], 0),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows))
    ) == [
        *[(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False)],
        *((n, 0, n, True) for n in range(3, 20)),
        (None, 0, None, True),
    ]
