"""Detect toxic passages with maximal-scoring segment search and use them to score documents.

1. Each token's score is its toxic-versus-clean log-odds under Dirichlet priors (Monroe et al., 2008), minus a small
   drift so that ordinary text scores negative. A rare word's prior comes from the words that share its stem.
2. One linear scan finds every maximal-scoring segment of a text (Ruzzo and Tompa, 1999).
3. In clean text of n tokens, about K n exp(-lambda S) segments reach a score S (Karlin and Altschul, 1990). K and
   lambda are fitted on clean examples, which gives every passage a p-value adjusted for text length.
4. Logistic regression converts the combined significance of a text's passages into a probability.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from carelake.llm.arrays import each, look_up, batch_by_weight, splitmix64_finalise
from carelake.llm.texts import text_bytes, hash_words
from carelake.operators.workers import broadcast_model
from carelake.sources.scratch import materialize, scratch_scope

_WORD = re.compile(r"\w+")
_STEM_MASKS = [256**size - 1 for size in (4, 5, 6)]
# Corpus and stem prior weights, as pseudo-counts of examples. _STEM_PRIOR also caps a word's contribution to its stem.
_CORPUS_PRIOR, _STEM_PRIOR = 20, 2
_DRIFT = 0.05
_MIN_PASSAGE_SCORE = 0.5
_SIGNIFICANCE_LEVEL = 0.05
_CALIBRATION_FOLDS = 4
_NUM_MINHASHES = 3
_PRIOR_COEFFICIENTS = (-3.0, 2.0)
_COUNT_BATCH_SIZE = 1 << 21
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word and stem features with log-odds, clean-text extreme-value parameters, and logistic coefficients."""

    features: np.ndarray
    log_odds: np.ndarray
    passages_per_token: float = 1.0
    decay: float = 1.0
    curve: tuple[float, float] = _PRIOR_COEFFICIENTS

    def segments(self, text: str) -> tuple[int, list[Segment]]:
        """Return the token count and segments meeting the minimum score. Out-of-vocabulary words are scored by stem."""
        word_hashes, prefixes = _tokenize(text)
        stem_scores = np.max(
            [
                look_up(self.features, self.log_odds, prefixes & mask, 0)
                for mask in _STEM_MASKS
            ],
            axis=0,
        )
        scores = look_up(self.features, self.log_odds, word_hashes, stem_scores)
        return len(scores), [
            segment
            for segment in find_maximal_segments(scores - _DRIFT)
            if segment[2] >= _MIN_PASSAGE_SCORE
        ]

    def log_p_values(self, n_tokens: int, scores: list[float]) -> np.ndarray:
        """Return, for each score, the log probability that a clean text of this length has a segment reaching it."""
        excess = np.array(scores) - _MIN_PASSAGE_SCORE
        log_expected = (
            np.log(self.passages_per_token * max(n_tokens, 1)) - self.decay * excess
        )
        return np.minimum(
            log_expected, np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        )


@scratch_scope()
def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_features: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on the full `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Up to `max_examples` labels are sampled by hash, and `max_features` caps the model size. Label rows with nulls are
    dropped, an ID with conflicting labels is treated as toxic, and exact and near duplicates count as one example.
    Calibration scores a held-out quarter of the examples using log-odds fitted on the rest. If either class has no
    examples, the model detects no passages.
    """
    deduped_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0"))
    )
    sample = materialize(
        deduped_labels.toDF("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = documents.select("doc_id", text_bytes().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    examples = examples.join(
        F.broadcast(_deduplicate_by_minhash(examples)), "doc_id", "left_semi"
    )
    is_holdout = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(_CALIBRATION_FOLDS)) == 0
    counts = _count_words_by_label(examples.where(~is_holdout))
    calibrated_model = _calibrate_model(
        _fit_log_odds(counts, max_features), examples.where(is_holdout)
    )
    full_model = _fit_log_odds(
        _sum_word_counts(
            counts.union(_count_words_by_label(examples.where(is_holdout)))
        ),
        max_features,
    )
    return replace(
        calibrated_model, features=full_model.features, log_odds=full_model.log_odds
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability (`score`) and significant `passages` to each row, based only on `text`.

    Each passage has character offsets [start, stop), `log_odds` and `p_value`. Null or empty text gets no passages and
    the minimum score. Existing `score` and `passages` columns are overwritten, and other columns pass through.
    Text is never truncated, duplicate rows get the same score, and empty input returns an empty DataFrame.
    """
    get_model = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _score_text(text.decode(errors="replace"), get_model())
                for text in each(texts)
            ],
            _PREDICTION_TYPE,
        )

    scored = documents.withColumn("score", score_batch(text_bytes()))
    return scored.withColumns(
        {"score": F.col("score.score"), "passages": F.col("score.passages")}
    )


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return (start, stop, total) for every maximal-scoring segment, in order. Runs in linear time."""
    prefix_sums = np.append(0, np.cumsum(scores))
    positive_indices = np.flatnonzero(scores > 0)
    # Each candidate stores the prefix sums at both ends and the index of the nearest earlier candidate with a lower
    # starting prefix sum.
    candidates: list[tuple[int, int, float, float, int]] = []
    for position, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, prev_idx = position, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx][2] >= start_sum:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            start, _, start_sum, _, prev_idx = candidates[merge_idx]
            del candidates[merge_idx:]
        candidates.append((start, position + 1, start_sum, end_sum, prev_idx))
    return [
        (start, stop, end_sum - start_sum)
        for start, stop, start_sum, end_sum, _ in candidates
    ]


def _tokenize(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and the eight-byte prefix used to derive its stems."""
    words = " ".join(_WORD.findall(text)).lower().encode().split()
    return hash_words(words), np.array(words, "S8").view("<i8")


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Return each `doc_id` that is the smallest for its label in all of its MinHash buckets.

    This prevents a heavily duplicated text from inflating the toxicity of its words.
    """

    @F.arrow_udf("array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(map(_compute_minhashes, each(texts)), pa.list_(pa.int64()))

    signatures = materialize(
        examples.select(
            "doc_id", "toxic", F.explode(compute_signatures("text")).alias("signature")
        )
    )
    min_ids = signatures.groupBy("signature", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return materialize(
        min_ids.groupBy("doc_id")
        .count()
        .where(F.col("count") >= _NUM_MINHASHES)
        .select("doc_id")
    )


def _compute_minhashes(text: bytes) -> np.ndarray:
    word_hashes = hash_words([*text.split(), b"", b"", b""]).view(np.uint64)
    shingles = (
        splitmix64_finalise(splitmix64_finalise(word_hashes[:-2]) + word_hashes[1:-1])
        + word_hashes[2:]
    )
    return (
        splitmix64_finalise(
            shingles + np.arange(_NUM_MINHASHES, dtype=np.uint64)[:, None]
        )
        .min(axis=1)
        .view(np.int64)
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Return each `word` with its prefix (`opening`) and its `toxic` and `clean` document frequencies."""

    def extract_unique_words(
        toxic: bool, text: bytes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_hashes, prefixes = _tokenize(text.decode(errors="replace"))
        word_hashes, first_indices = np.unique(word_hashes, return_index=True)
        return word_hashes, prefixes[first_indices], np.full(len(word_hashes), toxic)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (
            extract_unique_words(*row)
            for batch in batches
            for row in zip(each(batch["toxic"]), each(batch["text"]))
        )
        for chunk in batch_by_weight(
            tokenized, lambda example: len(example[0]), _COUNT_BATCH_SIZE
        ):
            word_hashes, prefixes, is_toxic = map(np.concatenate, zip(*chunk))
            word_hashes, first_indices, inverse_indices, total_counts = np.unique_all(
                word_hashes
            )
            toxic_counts = np.bincount(
                inverse_indices[is_toxic], minlength=len(word_hashes)
            )
            yield pa.record_batch(
                {
                    "word": word_hashes,
                    "opening": prefixes[first_indices],
                    "toxic": toxic_counts,
                    "clean": total_counts - toxic_counts,
                }
            )

    return _sum_word_counts(
        examples.mapInArrow(
            count_partition, "word bigint, opening bigint, toxic bigint, clean bigint"
        )
    )


def _sum_word_counts(counts: DataFrame) -> DataFrame:
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    return materialize(counts.groupBy("word", "opening").agg(*sums))


def _fit_log_odds(counts: DataFrame, max_features: int) -> ToxicityModel:
    """Fit log-odds for words and stems significantly associated with toxicity, and for all words with those stems.

    The significance threshold grows with vocabulary size to correct for multiple testing.
    """
    total_toxic, total_clean, n_words = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not total_toxic or not total_clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0))
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_rate = total_toxic / (total_toxic + total_clean)

    def compute_log_odds(prior_odds: Column, prior_weight: int) -> Column:
        smoothing = prior_weight / (toxic_rate * prior_odds + 1 - toxic_rate)
        return F.log(
            (toxic / toxic_rate + smoothing * prior_odds)
            / (clean / (1 - toxic_rate) + smoothing)
        )

    log_likelihood_ratio = sum(
        F.when(n > 0, n * F.log(n / (toxic + clean) / expected_rate)).otherwise(0)
        for n, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    log_odds = compute_log_odds(F.lit(1), _CORPUS_PRIOR)
    significant_log_odds = F.when(
        (log_odds > _DRIFT) & (log_likelihood_ratio > float(np.log(n_words))), log_odds
    )

    stemmed = counts.withColumn(
        "stem", F.explode(F.array(*map(F.col("opening").bitwiseAND, _STEM_MASKS)))
    )
    word_weight = F.least(_STEM_PRIOR / (toxic + clean), F.lit(1))
    stems = stemmed.groupBy("stem").agg(
        F.sum(toxic * word_weight).alias("toxic"),
        F.sum(clean * word_weight).alias("clean"),
    )
    stems = materialize(
        stems.select(
            "stem",
            significant_log_odds.alias("log_odds"),
            log_likelihood_ratio.alias("evidence"),
        ).dropna()
    )
    word_priors = (
        stemmed.join(stems, "stem")
        .groupBy("word", "toxic", "clean")
        .agg(F.max("log_odds").alias("prior"))
    )
    smoothed_words = word_priors.select(
        "word",
        F.least(compute_log_odds(F.exp("prior"), _STEM_PRIOR), "prior"),
        log_likelihood_ratio,
    )
    candidates = stems.union(smoothed_words).union(
        counts.select("word", significant_log_odds, log_likelihood_ratio)
        .toDF(*stems.columns)
        .dropna()
    )
    features = candidates.groupBy(F.col("stem").alias("feature")).agg(
        F.max("log_odds"), F.max("evidence").alias("evidence")
    )
    top_features = (
        features.orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(top_features[0].to_numpy(), top_features[1].to_numpy())


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the clean-text score distribution using peaks over threshold, then fit the logistic calibration curve."""
    get_model = broadcast_model(examples.sparkSession, model)

    @F.arrow_udf("n_tokens bigint, scores array<double>")
    def score_segments(texts: pa.Array) -> pa.Array:
        token_counts, segments_per_text = zip(
            *(
                get_model().segments(text.decode(errors="replace"))
                for text in each(texts)
            )
        )
        scores = pa.array(
            [[score for _, _, score in segments] for segments in segments_per_text],
            pa.list_(pa.float64()),
        )
        return pa.StructArray.from_arrays(
            [pa.array(token_counts), scores], ["n_tokens", "scores"]
        )

    scored = examples.select(
        "doc_id", "toxic", score_segments("text").alias("scan")
    ).dropDuplicates(["doc_id"])
    rows = (
        scored.select("doc_id", "toxic", "scan.*")
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    clean_rows = [row for row in rows if not row["toxic"]]
    excesses = [
        score - _MIN_PASSAGE_SCORE for row in clean_rows for score in row["scores"]
    ]
    model = replace(
        model,
        passages_per_token=(len(excesses) + 1)
        / (sum(row["n_tokens"] for row in clean_rows) + 1),
        decay=(len(excesses) + 1) / (sum(excesses) + 1),
    )
    log_fisher_stats = np.array(
        [
            _log_fisher_statistic(model.log_p_values(row["n_tokens"], row["scores"]))
            for row in rows
        ]
    )
    return replace(
        model,
        curve=_fit_logistic_regression(
            log_fisher_stats, np.array([row["toxic"] for row in rows], float)
        ),
    )


def _log_fisher_statistic(log_p_values: np.ndarray) -> float:
    """Combine the significant passages' p-values using Fisher's sum of negative logs, on a log1p scale."""
    return np.log1p(-log_p_values[log_p_values <= np.log(_SIGNIFICANCE_LEVEL)].sum())


def _fit_logistic_regression(
    feature_values: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope with damped Newton steps. A unit-variance normal prior regularizes small samples."""
    inputs = np.stack([np.ones_like(feature_values), feature_values])
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = _sigmoid(coefficients @ inputs)
        hessian = (inputs * predicted * (1 - predicted)) @ inputs.T + np.eye(2)
        step = np.linalg.solve(
            hessian, inputs @ (labels - predicted) + _PRIOR_COEFFICIENTS - coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _score_text(text: str, model: ToxicityModel) -> dict:
    n_tokens, segments = model.segments(text)
    log_p_values = model.log_p_values(n_tokens, [score for _, _, score in segments])
    significant = [
        (*segment, p)
        for segment, p in zip(segments, np.exp(log_p_values))
        if p <= _SIGNIFICANCE_LEVEL
    ]
    spans = [word.span() for word in _WORD.finditer(text)] if significant else []
    return {
        "score": _sigmoid(
            model.curve[0] + model.curve[1] * _log_fisher_statistic(log_p_values)
        ),
        "passages": [
            (spans[start][0], spans[stop - 1][1], score, p)
            for start, stop, score, p in significant
        ],
    }
