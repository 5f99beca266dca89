"""Tests for induced suffix sorting and substring deduplication against brute-force references."""

import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import queries
from carelake.llm.induced_sort import Workspace, sort_suffixes
from carelake.llm.repeats import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows


def reference_substring_dedup(rows, min_bytes):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        raw[n : n + min_bytes]
        for _, raw in encoded_docs
        for n in range(len(raw) - min_bytes + 1)
    )
    for doc_id, raw in encoded_docs:
        duplicate_mask = bytearray(len(raw))
        for n in range(len(raw) - min_bytes + 1):
            if window_counts[raw[n : n + min_bytes]] > 1:
                duplicate_mask[n : n + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(raw), spans, bytes(
            byte for byte, is_duplicate in zip(raw, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=40),
    st.integers(1, 6),
    st.integers(1, 30),
    st.integers(3, 99),
)
def test_induced_sort_matches_naive_sort(pattern, n_repeats, max_lcp, page_size):
    text = [*pattern * n_repeats, 0]
    suffix_array, lcp_array = sort_suffixes(
        np.array(text, np.uint16), 5, max_lcp, Workspace(page_size)
    )
    suffixes = sorted(text[n:] for n in range(len(text)))
    assert suffix_array.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    assert lcp_array.tolist() == [
        0,
        *(min(len(os.path.commonprefix(pair)), max_lcp) for pair in pairwise(suffixes)),
    ]


def test_suffix_sort_peak_memory_is_below_input_size():
    text = np.append(np.random.default_rng(0).integers(1, 5, 400_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    suffix_array, _ = sort_suffixes(text, 5, 20, Workspace(4096))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    raw = text.astype(np.uint8).tobytes()
    assert peak_bytes < text.nbytes
    assert suffix_array.tolist() == sorted(
        range(len(raw)), key=lambda n: raw[n : n + 64]
    )


@pytest.mark.parametrize(
    ("min_bytes", "page", "crowded_pieces"), [(200, 2000, 100_000), (12, 1 << 20, 3)]
)
def test_repeated_spans_match_brute_force(spark, min_bytes, page, crowded_pieces):
    rng = Random(min_bytes)

    def random_text(length):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    at_threshold, below_threshold, split_text, shared_passage, duplicate_text = (
        random_text(min_bytes),
        random_text(min_bytes - 1),
        random_text(min_bytes),
        *(generate_text(rng, 60, "south") for _ in range(2)),
    )
    texts = [
        None,
        "",
        "ñ",
        at_threshold,
        f"<{at_threshold}>",
        f"({below_threshold})",
        f"[{below_threshold}]",
    ]
    texts += [
        split_text[:5],
        split_text[5:],
        split_text,
        "1" * min_bytes,
        "2" * (min_bytes + 1),
        "3" * 70_000,
        "45" * min_bytes + "!",
    ]
    texts += [
        random_text(65_400)
        + shared_passage
        + random_text(70_000)
        + shared_passage[:300]
    ]
    texts += [
        random_text(rng.randint(0, 300))
        + shared_passage
        + random_text(rng.randint(0, 300))
        for _ in range(40)
    ]
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, random_text(300)),
        (None, shared_passage),
        (None, random_text(300)),
    ]
    actual = find_repeated_spans(
        documents(spark, rows), min_bytes, page, crowded_pieces
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert Counter(actual) == Counter(reference_substring_dedup(rows, min_bytes))


def test_span_removal_preserves_utf8_boundaries_and_columns(spark):
    shared = "0123456789"
    docs_df = documents(
        spark,
        [
            (1, f"a{shared}é!", "x"),
            (2, f"b{shared}è?"),
            (3, shared),
            (4, None),
            (5, ""),
            (6, "ñ"),
        ],
    )
    cleaned_df = remove_repeated_spans(docs_df, min_bytes=10)
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "a!"),
        (2, "b?"),
        (4, None),
        (5, ""),
        (6, "ñ"),
    ]


def test_suffix_dedup_matches_reference_on_sample_corpus(spark, data_dirs):
    rows = collect_sorted_rows(
        queries.load_corpus_table(spark, data_dirs["sf0.001"], "documents"),
        "doc_id",
        "text",
    )
    assert collect_sorted_rows(queries.suffix_dedup(spark, data_dirs["sf0.001"])) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in reference_substring_dedup(
            rows, 200
        )
    ]
