"""Tests for SimHash clustering against reference fingerprints and a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from carelake.llm import queries
from carelake.llm.simhash import (
    estimate_candidate_fraction,
    choose_grids,
    drop_near_duplicates,
    find_hamming_edges,
    cluster_by_simhash,
)
from tests.llm.corpus import documents, generate_text, find_connected_components
from tests.support import create_df, collect_sorted_rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_clusters(fingerprints, max_distance=4):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(list(fingerprints), edges)


@pytest.mark.parametrize("n_points", [0, 10**8, 10**9, 10**11])
@pytest.mark.parametrize(
    ("distance", "segment_bits"),
    [(0, 2), (1, 4), (2, 2), (4, 2), (4, 8), (7, 2), (9, 16)],
)
def test_near_duplicates_are_adjacent_on_at_least_one_grid(
    n_points, distance, segment_bits
):
    rng = Random(0)
    masks = [sum(axes) for axes in choose_grids(n_points, distance, segment_bits)]
    for _ in range(1000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any((flipped_bits & mask).bit_count() <= 1 for mask in masks)


def test_candidate_fraction_decreases_with_corpus_size():
    small_corpus_fraction, large_corpus_fraction = (
        estimate_candidate_fraction(choose_grids(n_points, 4, 2), 2)
        for n_points in (10**6, 10**11)
    )
    assert large_corpus_fraction < small_corpus_fraction / 300


@pytest.mark.parametrize(
    ("distance", "segment_bits", "tile", "sized_for"),
    [
        (4, 2, 1024, None),
        (4, 2, 3, None),
        (3, 8, 1024, None),
        (7, 4, 20, None),
        (4, 2, 1024, 10**9),
    ],
)
def test_grid_join_components_match_brute_force(
    spark, distance, segment_bits, tile, sized_for
):
    rng = Random(distance)

    def flip_random_bits(value, n_bits):
        return (value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))) - 2**63

    seeds = [0, 2**63, 2**63 - 1, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = {
        flip_random_bits(seed, n_bits)
        for seed in seeds
        for n_bits in (0, distance, distance + 1)
    }
    fingerprints |= {flip_random_bits(seeds[-1], rng.randint(0, 3)) for _ in range(150)}
    fingerprints_df = create_df(spark, "fingerprint bigint", list(zip(fingerprints)))
    edges_df = find_hamming_edges(
        fingerprints_df, distance, segment_bits, tile, sized_for
    )
    assert find_connected_components(
        list(fingerprints), collect_sorted_rows(edges_df)
    ) == reference_simhash_clusters(dict(zip(fingerprints, fingerprints)), distance)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = Random(1)
    long_text = generate_text(rng, 40_000)
    short_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    texts = [
        None,
        "",
        " \t\x0b",
        "Ka",
        "kA\n",
        "É\xa0a\x1fb",
        long_text,
        long_text + " ka",
        short_text,
        short_text.upper(),
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            (8, short_text),
            (None, short_text),
            (None, null_id_text),
            (None, null_id_text),
        ],
    )
    actual = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in collect_sorted_rows(
            cluster_by_simhash(docs_df)
        )
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert actual[:11] == sorted(
        (n, fingerprints[n], [0, 0, 0, 3, 3, 5, 6, 6, 8, 8][n])
        for n in [*fingerprints, 8]
    )
    assert {
        (fingerprint, cluster_id) for _, fingerprint, cluster_id in actual[11:]
    } == {(fingerprints[8], 8), (plain_fingerprint(null_id_text), None)}

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *((n, texts[n]) for n in (0, 3, 5, 6, 8)),
        (None, null_id_text),
    ]


def test_simhash_dedup_matches_reference_on_sample_corpus(spark, data_dirs):
    rows = collect_sorted_rows(
        queries.load_corpus_table(spark, data_dirs["sf0.001"], "documents"),
        "doc_id",
        "text",
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in reference_simhash_clusters(fingerprints).items()
    ]
    assert (
        collect_sorted_rows(queries.simhash_dedup(spark, data_dirs["sf0.001"]))
        == expected
    )
