"""Tests for the Bloom filter and n-gram language model against exact counts."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from carelake.llm import queries
from carelake.llm.bloom import LogFrequencyFilter, build_slice, quantise_counts
from carelake.llm.ngram_model import (
    count_words,
    fit_ngram_model,
    score_documents,
    score_unigram_baseline,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_tables_equal, collect_sorted_rows


def tokens(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        None,
    ]


def reference_baseline_score(text, counts):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens(text)
    )
    return (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
        pytest.approx(score, rel=1e-9),
    )


def test_bloom_filter_counts_are_within_quantisation_error():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.7, len(keys))
    bit_words = build_slice(keys, counts)
    bloom = LogFrequencyFilter(bit_words, np.array([0, len(bit_words)]))
    ratios = bloom.counts(keys) / counts
    assert ratios.min() > 0.8
    assert np.mean(ratios > 1.25) < 0.03
    assert np.mean(bloom.counts(absent_keys) > 0) < 0.03


def test_baseline_is_exact_when_vocabulary_exceeds_broadcast_limit(spark):
    rng = Random(0)
    train_texts = [None, "", "KA ka É é", *(generate_text(rng, 80) for _ in range(30))]
    texts = [*train_texts, "unseen ka\x0bka\xa0ka", generate_text(rng, 300_000)]
    rows = [*enumerate(texts), (99, texts[2]), (99, texts[2]), (None, texts[3])]
    vocabulary = count_words(documents(spark, list(enumerate(train_texts))))
    scored_df = score_unigram_baseline(
        documents(spark, rows), vocabulary, broadcast_words=20
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    expected = [
        (doc_id, *reference_baseline_score(text, counts)) for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score")
        == expected
    )


def test_scores_reflect_word_order_with_and_without_broadcast(spark):
    rng = Random(1)
    phrases = [generate_text(rng, 5) for _ in range(20)]
    model = fit_ngram_model(
        documents(
            spark, [(n, " ".join(rng.choices(phrases, k=30))) for n in range(200)]
        ),
        3,
    )
    fluent_words = " ".join(rng.choices(phrases, k=30)).split()
    texts = [
        " ".join(fluent_words),
        " ".join(rng.sample(fluent_words, 150)),
        generate_text(rng, 150, "east"),
        None,
        "",
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, texts[0]), (None, texts[0])])
    scored_df = score_documents(docs_df, model)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert 0 > scores[0] > 0.5 * scores[1] > 0.5 * scores[2]
    assert scores[3] == scores[4] and scores[0] == scores[5] == scores[6]
    assert_tables_equal(
        score_documents(docs_df, model, max_broadcast_bytes=0)
        .toArrow()
        .select(scored_df.columns),
        scored_df,
    )


def test_empty_training_set_gives_zero_scores(spark):
    model = fit_ngram_model(documents(spark, []))
    scored_df = score_unigram_baseline(
        score_documents(documents(spark, [(1, "ka tor")]), model), model.vocabulary
    )
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]


def test_scores_match_exact_count_model_on_sample_corpus(spark, data_dirs):
    texts = dict(
        collect_sorted_rows(
            queries.load_corpus_table(spark, data_dirs["sf0.001"], "documents"),
            "doc_id",
            "text",
        )
    )
    scored_rows = queries.lm_scores(spark, data_dirs["sf0.001"]).collect()
    train_docs = [tokens(texts[row.doc_id]) for row in scored_rows if not row.held_out]
    unigrams = Counter(token for doc_tokens in train_docs for token in doc_tokens)
    bigrams = Counter(
        bigram
        for doc_tokens in train_docs
        for bigram in zip([None, *doc_tokens], doc_tokens)
    )
    smoothed_total = unigrams.total() + 0.5 * (len(unigrams) + 1)

    def interpolate_probability(prev_token, token):
        context_count, unigram_count, bigram_count = quantise_counts(
            [unigrams[prev_token], unigrams[token], bigrams[prev_token, token]]
        )
        weight = 0.5 * context_count / (context_count + 20)
        return (
            weight * bigram_count / max(context_count, 1)
            + (1 - weight) * (unigram_count + 0.5) / smoothed_total
        )

    assert len(scored_rows) == len(texts)
    relative_errors = []
    for row in scored_rows:
        doc_tokens = tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score) == reference_baseline_score(
            texts[row.doc_id], unigrams
        )
        assert row.train_tokens == unigrams.total()
        expected = sum(
            map(
                math.log10,
                map(interpolate_probability, [None, *doc_tokens], doc_tokens),
            )
        )
        assert row.score == pytest.approx(expected, rel=0.03, abs=4)
        relative_errors.append(abs(row.score / expected - 1))
    assert np.median(relative_errors) < 0.001
