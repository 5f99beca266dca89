"""Tests for maximal segment search against a brute-force reference, and the toxicity classifier on held-out texts."""

from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from carelake.llm import queries
from carelake.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import documents, generate_text
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults used as test data.
INSULTS = ["grumbler", "grumbling", "grumbles", "blotwort", "snargle"]


def reference_segments(scores, start, stop):
    spans = [
        (a, b, sum(scores[a:b]))
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    if best[2] <= 0:
        return []
    return [
        *reference_segments(scores, start, best[0]),
        best,
        *reference_segments(scores, best[1], stop),
    ]


@given(st.lists(st.integers(-6, 6), max_size=30))
def test_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_detects_toxic_passages_at_any_position(spark):
    rng = Random(0)
    toxic_texts = [
        f"{generate_text(rng, 30)} {' '.join(rng.choices(INSULTS, k=3))} {generate_text(rng, 30)}"
        for _ in range(80)
    ]
    toxic_texts += [f"{toxic_texts[0]} bystander"] * 60
    texts = [*toxic_texts, *(generate_text(rng, 60) for _ in range(400)), None, ""]
    labels = [
        *((n, int(n < len(toxic_texts))) for n in range(len(texts))),
        (0, 0),
        (1, 1),
        (None, 1),
        (200, None),
        (-1, 1),
    ]
    model = fit_toxicity_model(
        documents(spark, [*enumerate(texts), (5, texts[5])]),
        create_df(spark, LABELS_SCHEMA, labels),
    )

    first_passage = "Snargle, blotwort grumbler snargle"
    last_passage = "grumbled blotwort SNARGLE blotwort"
    long_text = f"ñ {first_passage} {generate_text(rng, 30_000)} {last_passage}."
    rows = [
        (1, long_text),
        (2, generate_text(rng, 30_000)),
        (3, None),
        (4, ""),
        (5, "a bystander"),
        (None, last_passage),
        (None, last_passage),
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "score", "passages"
    )
    assert [score >= 0.5 for _, score, _ in scored_rows] == [
        True,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert [
        long_text[passage["start"] : passage["stop"]] for passage in scored_rows[0][2]
    ] == [first_passage, last_passage]
    assert all(
        0 <= score < 0.1 and not passages for _, score, passages in scored_rows[1:5]
    )


def test_empty_training_set_predicts_non_toxic(spark):
    docs_df = documents(spark, [(1, INSULTS[0])])
    model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, []))
    [(score, passages)] = collect_sorted_rows(
        score_toxicity(docs_df, model), "score", "passages"
    )
    assert score < 0.5 and not passages


def test_held_out_f1_on_sample_corpus(spark, data_dirs):
    labels_df = queries.load_corpus_table(spark, data_dirs["sf0.1"], "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dirs["sf0.1"])
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        predictions_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.95
    )
