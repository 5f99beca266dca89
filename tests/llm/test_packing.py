"""Tests for encoding against the reference tokenizer, bin packing bounds, and lossless sequence packing."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelake.llm import queries
from carelake.llm.cutting_stock import plan_bins, solve_relaxation
from carelake.llm.packing import (
    assemble_sequences,
    assign_sequences,
    plan_sequences,
    storage_order_key,
    tokenize_documents,
)
from carelake.llm.tokens import load_encoder
from carelake.sources.tables import write_parquet
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"


def reference_token_ids(tokenizer, text, *eos_ids):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *eos_ids]
    return struct.pack(f"<{len(ids)}I", *ids)


def get_sequence_lengths(assignments):
    lengths = Counter()
    for chunk in sorted(assignments, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return lengths


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    rng = Random(0)
    encode = load_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *"   \n\t\r.,'sa1éž×ßд字🙂\xa0\x85\x1ć ",
        "'ll",
        "word",
        " The",
        "<|endoftext|>",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(10_000)
    ):
        assert encode(text) == reference_token_ids(tokenizer, text), repr(text)


def test_lp_relaxation_finds_known_optimum():
    demand = np.zeros(101, np.int64)
    demand[[45, 36, 31, 14]] = 97, 610, 395, 211
    assert solve_relaxation(demand)[1].sum() == pytest.approx(452.25, rel=1e-3)
    assert plan_bins(demand).total() <= 454


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_bin_plan_meets_demand_exactly(counts):
    demand = np.array([0, *counts])
    packed_counts = Counter()
    plan = plan_bins(demand)
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= len(counts)
        packed_counts.update({size: n_bins * n for size, n in Counter(pattern).items()})
    assert [packed_counts[size] for size in range(len(demand))] == demand.tolist()
    assert plan.total() <= solve_relaxation(demand)[1].sum() + len(counts)


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_path):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        generate_text(rng, 5000),
        *(generate_text(rng, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "ka")]
    chunks_df, plan = plan_sequences(
        tokenize_documents(documents(spark, rows), tokenizer_path, 1, 64), 64
    )
    assignments = assign_sequences(
        chunks_df.selectExpr("*", "0 AS size", "0 AS rank", "0 AS offset"), plan
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assignments, 9, 64).collect()
    }
    assignments = assignments.collect()

    assert get_sequence_lengths(assignments) == {
        sequence_id: row.n_tokens for sequence_id, row in sequences.items()
    }
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert (
            row.n_tokens <= 64
            and row.ids[4 * row.n_tokens :] == struct.pack("<I", 9) * padding
        )
    reconstructed = defaultdict(bytes)
    for chunk in sorted(assignments, key=lambda chunk: chunk.start):
        reconstructed[chunk.doc_id] += sequences[chunk.sequence_id].ids[
            4 * chunk.offset :
        ][: 4 * chunk.length]
    assert reconstructed == {
        doc_id: reference_token_ids(tokenizer, text, 1) * copies
        for (doc_id, text), copies in Counter(rows).items()
    }


def test_splits_documents_that_pack_inefficiently(spark, tokenizer_path):
    assignments = queries.standard_packing(
        documents(spark, [(n, " a" * 1099) for n in range(300)])
    ).collect()
    lengths = get_sequence_lengths(assignments)
    assert lengths.total() == 300 * 1100 > 0.98 * 2048 * len(lengths)
    assert Counter((chunk.start, chunk.length) for chunk in assignments) == {
        (0, 1024): 300,
        (1024, 76): 300,
    }


@pytest.mark.parametrize("stored", [True, False])
def test_sequences_approximately_preserve_row_order(spark, tmp_path, stored):
    rng = Random(0)
    doc_ids = rng.sample(range(3000), 3000)
    rows = [
        (doc_id, " a" * rng.choice([199, 499, 899, 1299]), None, None, index)
        for index, doc_id in enumerate(doc_ids)
    ]
    docs_df = (
        documents(spark, rows)
        .repartitionByRange(7, "n_chars")
        .sortWithinPartitions("n_chars")
    )
    docs_df = (
        write_parquet(docs_df.selectExpr("*", "0 AS _metadata"), f"{tmp_path}/sorted")
        if stored
        else docs_df
    )
    assignments = queries.standard_packing(
        docs_df, order=storage_order_key(docs_df)
    ).collect()
    relative_positions = {
        doc_id: index / len(doc_ids) for index, doc_id in enumerate(doc_ids)
    }
    n_sequences = len(get_sequence_lengths(assignments))
    assert (
        max(
            abs(chunk.sequence_id / n_sequences - relative_positions[chunk.doc_id])
            for chunk in assignments
        )
        < 0.08
    )


def test_packs_sample_corpus_losslessly_and_efficiently(
    spark, data_dirs, tokenizer_path
):
    rows = collect_sorted_rows(
        queries.load_corpus_table(spark, data_dirs["sf0.01"], "documents"),
        "doc_id",
        "text",
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assignments = queries.sequence_packing(spark, data_dirs["sf0.01"]).collect()
    token_ids = {
        doc_id: reference_token_ids(tokenizer, text, 1) for doc_id, text in rows
    }
    token_counts = Counter()
    for chunk in sorted(assignments, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(token_ids[chunk.doc_id]) // 4,
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][4 * chunk.start :][: 4 * chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(packed) // 4 for doc_id, packed in token_ids.items()
    }
    lengths = get_sequence_lengths(assignments)
    assert max(lengths.values()) <= 2048 and lengths.total() > 0.985 * 2048 * len(
        lengths
    )
