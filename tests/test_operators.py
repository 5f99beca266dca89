"""Test each code path of the generic operators against brute-force reference results."""

from bisect import bisect_right
from collections import Counter
from datetime import timedelta
from functools import cache
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.operators import fuzzy
from carelake.operators.approx_neighbours import (
    approximate_neighbours,
    build_inverted_file,
)
from carelake.operators.as_of import trailing_activity
from carelake.operators.components import connected_components
from carelake.operators.fuzzy import match_within_two_edits
from carelake.operators.joins import find_new_rows, salted_join
from carelake.operators.medians import positive_medians
from carelake.operators.neighbours import nearest_neighbours
from carelake.operators.ranking import latest_per_key, add_global_row_number
from carelake.operators.timeline import period_starts
from carelake.operators.word_table import WordTable
from carelake.sources.scratch import materialize
from tests.support import (
    assert_tables_equal,
    at,
    create_df,
    recorded_shuffles,
    collect_sorted_rows,
)


def test_latest_per_key_ranks_nulls_lowest_and_groups_null_keys(spark):
    rows = [
        (1, None, "a"),
        (1, 5, "b"),
        (1, 4, "c"),
        (None, 1, "d"),
        (None, 2, "e"),
        (2, None, None),
    ]
    df = create_df(spark, "key int, version int, `odd.name` string", rows)
    latest_df = latest_per_key(df, ["key"], F.struct("version"), count_as="copies")
    assert collect_sorted_rows(latest_df) == [
        (1, 5, "b", 3),
        (2, None, None, 1),
        (None, 2, "e", 2),
    ]


def test_global_row_numbers_span_partitions(spark):
    numbered_df = add_global_row_number(
        spark.range(100_000).repartition(5), [F.desc("id")], "number"
    )
    assert numbered_df.filter("number = 100000 - id").count() == 100_000


@pytest.mark.usefixtures("no_broadcast")
def test_salted_join_matches_unsalted_join(spark):
    left_df = create_df(
        spark,
        "key int, a int",
        [(key, a // 2) for key in (1, 1, 1, 2, None) for a in range(9)] + [(3, 0)],
    )
    right_df = create_df(
        spark,
        "key int, b int",
        [(key, b) for key in (1, 1, 3, 4, None) for b in range(4)],
    )
    assert_tables_equal(
        salted_join(left_df, right_df, ["key"], rows_per_salt=4),
        left_df.join(right_df, "key"),
    )


def test_find_new_rows_treats_nulls_as_equal(spark):
    df = create_df(
        spark, "a int, b int", [(1, None), (2, None), (2, None), (None, None)]
    )
    assert collect_sorted_rows(
        find_new_rows(df, create_df(spark, "a int, b int", [(1, None), (9, 9)]))
    ) == [(2, None), (None, None)]


def test_medians_are_exact(spark):
    rng = np.random.default_rng(0)
    groups = {
        size: rng.lognormal(10, 2, size).tolist() for size in (1, 2, 3, 4, 11, 500)
    }
    groups |= {
        -1: [7.0] * 6,
        -2: (1000 + rng.random(400)).tolist(),
        -3: [1e-300, 1e300],
        -4: [1.0, 1.0, 2.0],
    }
    df = create_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    expected = sorted(
        (key, len(values), float(np.median(values))) for key, values in groups.items()
    )
    assert collect_sorted_rows(positive_medians(df, "key", "x")) == expected


@pytest.mark.parametrize("rows_per_slot", [10**6, 25, 0])
def test_trailing_activity_matches_brute_force_range_join(spark, rows_per_slot):
    rng, lookback = Random(0), timedelta(hours=2)
    start = at("1969-12-31T20:00")
    timestamps = [
        start + timedelta(minutes=20 * step, microseconds=offset)
        for step in range(30)
        for offset in (0, 0, 1)
    ]

    def generate_rows(count):
        return [
            (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*timestamps, None]), n // 2)
            for n in range(count)
        ]

    probes = generate_rows(150) + [(4, start, 0)] * 2
    events = generate_rows(120)
    expected = []
    for key, probe_ts, label in probes:
        candidates = [
            (ts, n)
            for event_key, ts, n in events
            if None not in (key, probe_ts, ts) and event_key == key
        ]
        window_events = [
            (ts, n) for ts, n in candidates if probe_ts - lookback <= ts <= probe_ts
        ]
        expected.append(
            (
                key,
                probe_ts,
                label,
                len(window_events),
                *max(window_events, default=(None, None)),
            )
        )

    result_df = trailing_activity(
        create_df(spark, "key int, at timestamp, label int", probes),
        create_df(spark, "key int, at timestamp, payload int", events),
        lookback,
        rows_per_slot,
    )
    flattened_df = result_df.selectExpr(
        "key", "at", "label", "events", "latest.at AS latest_at", "latest.payload"
    )
    assert Counter(collect_sorted_rows(flattened_df)) == Counter(expected)


@pytest.mark.parametrize("rows_per_key", [10**6, 30])
def test_period_starts_match_greedy_reference(spark, rows_per_key):
    rng = Random(0)
    ticks = {
        1: rng.choices(range(60), k=200),
        2: [0, 10, 11, 21, 22, 500],
        3: [5],
        4: [3] * 40 + [900],
    }

    def expected_starts(values):
        values = sorted(values)
        return (
            [
                values[0],
                *expected_starts(values[bisect_right(values, values[0] + 10) :]),
            ]
            if values
            else []
        )

    ticks_df = create_df(
        spark,
        "key int, tick bigint",
        [(key, tick) for key, values in ticks.items() for tick in values],
    )
    result_df = period_starts(ticks_df, timedelta(microseconds=10), rows_per_key)
    assert collect_sorted_rows(result_df) == [
        (key, expected_starts(values)) for key, values in ticks.items()
    ]


def test_connected_components_on_large_path_and_star_graphs(spark):
    path_nodes = Random(0).sample(range(1000), 1000)
    components = [path_nodes, list(range(2000, 2500)), [-5, 2**62], [3000, 3001, 3002]]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2499, leaf) for leaf in components[1]),
        (-5, 2**62),
        (2**62, -5),
    ]
    edges += [(3000, 3001), (3001, 3002), (3002, 3000)]
    labels_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    result_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted(nodes for _, nodes in collect_sorted_rows(result_df)) == sorted(
        map(sorted, components)
    )


@cache
def edit_distance(left, right, budget=3):
    """Return the Levenshtein distance, capped at `budget`."""
    if budget == 0 or not (left and right):
        return min(len(left + right), budget)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:], budget)
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(edit_distance(*pair, budget - 1) for pair in suffix_pairs)


@pytest.mark.parametrize("crowd", [10**6, 3, 1])
def test_fuzzy_join_finds_all_pairs_within_two_edits(spark, crowd):
    rng = Random(0)

    def mutate(text):
        position = rng.randint(0, len(text))
        return (
            text[:position]
            + rng.choice(["", "a", "b", "🙏"])
            + text[position + rng.randrange(2) :]
        )

    bases = [
        "",
        "ab",
        "abba",
        "San Blas",
        "Puerto Abanabo",
        "Abo" + ", vereda alta" * 6,
    ]
    texts = {
        mutate(mutate(base)) if i % 3 else mutate(base)
        for base in bases
        for i in range(25)
    } | set(bases)
    expected = sorted(
        (a, b, edit_distance(a, b))
        for a in texts
        for b in texts
        if edit_distance(a, b) <= 2
    )
    df = create_df(
        spark, "probe string, target string", [(text, text) for text in texts]
    )
    assert collect_sorted_rows(match_within_two_edits(df, df, crowd)) == expected


def test_fuzzy_join_refines_once_for_long_texts_differing_in_one_word(spark):
    rng = Random(0)
    texts = {
        "".join(rng.choices("abcdefghij", k=10)) + ", vereda alta" * 50
        for _ in range(300)
    }
    df = create_df(
        spark, "probe string, target string", [(text[:-1], text) for text in texts]
    )
    with patch.object(
        fuzzy, "_describe_crowds", wraps=fuzzy._describe_crowds
    ) as refinement_spy:
        assert collect_sorted_rows(match_within_two_edits(df, df)) == sorted(
            (text[:-1], text, 1) for text in texts
        )
    assert refinement_spy.call_count == 1


@pytest.mark.parametrize("inline_limit", [100, 0])
def test_word_table_supports_inline_and_join_lookups(spark, inline_limit):
    entries_df = create_df(
        spark,
        "word string, value string",
        [("citas", "cita"), ("la", None), ("o'x", "ox")],
    )
    word_table = WordTable(entries_df, inline_limit)
    texts = ["la citas otro citas", "la citas otro citas", "", "solicitas o'xo"]
    df = create_df(
        spark,
        "n int, text string, words array<string>",
        [(n, t, t.split()) for n, t in enumerate(texts)],
    )

    def run_lookup(method, input_col):
        return [
            result
            for _, result in collect_sorted_rows(
                method(df, input_col, "found"), "n", "found"
            )
        ]

    assert run_lookup(word_table.translate, "words") == [
        ["cita", "otro", "cita"]
    ] * 2 + [[], ["solicitas", "o'xo"]]
    assert run_lookup(word_table.select_listed, "words") == [["cita", "cita"]] * 2 + [
        [],
        [],
    ]
    assert list(map(sorted, run_lookup(word_table.find_in_text, "text"))) == [
        ["cita"],
        ["cita"],
        [],
        ["cita", "ox"],
    ]


def create_vector_tables(spark, queries, points):
    dfs = []
    for key, vectors in (("query", queries), ("point", points)):
        dfs.append(
            create_df(
                spark,
                f"{key} bigint, embedding array<float>",
                list(enumerate(vectors.tolist())),
            )
        )
    distances = np.square(queries.astype(float)[:, None] - points.astype(float)).sum(
        axis=2
    )
    return *dfs, distances


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast": 5, "tile": (1, 1000)}, {"max_broadcast": 5}]
)
@pytest.mark.parametrize("size", [3, 10_000])
def test_nearest_neighbours_are_exact_and_break_ties_by_key(spark, options, size):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (size, 6)).astype(np.float32) / 7
    points[::3] = points[1]
    queries = np.concatenate([points[:2], rng.normal(size=(30, 6)).astype(np.float32)])
    queries_df, points_df, distances = create_vector_tables(spark, queries, points)

    neighbours_df = nearest_neighbours(queries_df, points_df, 5, **options)
    actual = collect_sorted_rows(
        neighbours_df, "query", "knn_rank", "point", "distance"
    )
    nearest_ids = distances.argsort(axis=1, kind="stable")[:, :5]
    assert actual == [
        (q, rank + 1, point, distances[q, point])
        for (q, rank), point in np.ndenumerate(nearest_ids)
    ]


@pytest.mark.parametrize(("size", "k"), [(4000, 10), (100, 40)])
def test_approximate_neighbours_return_k_results_with_high_recall(spark, size, k):
    rng = np.random.default_rng(0)
    centroids = 2 * rng.normal(size=(12, 16))
    points, queries = (
        (centroids[rng.integers(12, size=count)] + rng.normal(size=(count, 16))).astype(
            np.float32
        )
        for count in (size, 1500)
    )
    points[::3] = points[0]
    queries_df, points_df, distances = create_vector_tables(spark, queries, points)

    neighbours_df = approximate_neighbours(queries_df, points_df, k)
    actual = np.array(
        collect_sorted_rows(neighbours_df, "query", "knn_rank", "point", "distance")
    ).reshape(len(queries), k, 4)
    neighbour_ids = actual[..., 2].astype(int)
    neighbour_distances = actual[..., 3]
    assert all(len(set(row)) == k for row in neighbour_ids)
    assert np.allclose(
        neighbour_distances, np.take_along_axis(distances, neighbour_ids, axis=1)
    )
    assert (np.diff(neighbour_distances, axis=1) >= 0).all()
    assert (
        neighbour_distances <= np.sort(distances, axis=1)[:, [k - 1]] + 1e-9
    ).mean() >= 0.9


def test_ivf_search_is_exact_within_probed_cells_despite_skew(spark):
    rng = np.random.default_rng(0)
    points, queries = (
        rng.normal(size=(count, 32)).astype(np.float32) for count in (6000, 100)
    )
    points[::3] = queries[0]
    queries_df, points_df, distances = create_vector_tables(spark, queries, points)
    index = build_inverted_file(points_df)

    with recorded_shuffles() as count_shuffled:
        actual = collect_sorted_rows(
            materialize(index.search(queries_df, 5)),
            "query",
            "knn_rank",
            "point",
            "distance",
        )
    assigned_cells = [
        cell for _, cell in collect_sorted_rows(index.placed, "point", "cell")
    ]
    probed_mask = [
        np.isin(assigned_cells, cells)
        for cells in index.cells.to_search(queries.astype(float), 5, 0.92).to_pylist()
    ]
    nearest_ids = np.where(probed_mask, distances, np.inf).argsort(
        axis=1, kind="stable"
    )[:, :5]
    assert actual == [
        (q, rank + 1, point, distances[q, point])
        for (q, rank), point in np.ndenumerate(nearest_ids)
    ]
    assert count_shuffled("distance") <= 16 * len(queries)


def test_ivf_search_does_not_replicate_queries_per_probed_cell(spark):
    vectors = np.random.default_rng(0).normal(size=(5000, 64)).tolist()
    index = build_inverted_file(
        create_df(
            spark,
            "point bigint, embedding array<float>",
            list(enumerate(vectors[:3000])),
        )
    )

    def count_shuffled_vectors(num_queries):
        queries_df = create_df(
            spark,
            "query bigint, embedding array<float>",
            list(enumerate(vectors[-num_queries:])),
        )
        with recorded_shuffles() as count_shuffled:
            assert materialize(index.search(queries_df, 5)).count() == 5 * num_queries
        return count_shuffled("embedding")

    assert count_shuffled_vectors(2000) - count_shuffled_vectors(1000) <= 20 * 1000
