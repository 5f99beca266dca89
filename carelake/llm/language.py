"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates n-gram counts in each task, so only counts are shuffled. The model has one log-probability per
language and hash bucket, regardless of corpus size. It is broadcast, so texts are scored without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import each, batch_by_weight
from carelake.llm.texts import text_bytes
from carelake.operators.workers import broadcast_model
from carelake.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_WINDOW_CHARACTERS = 1 << 16
_BATCH_NGRAMS = 1 << 18
_MAX_MODEL_BYTES = 256 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model: languages in code-point order, each with a log prior and per-bucket log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hash_bits: int


@scratch_scope()
def fit_language_model(
    examples: DataFrame, hash_bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full `text` and the `lang` label of every example.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. If no rows remain,
    the model has no languages. A model over 256 MB raises ValueError; lower `hash_bits` in that case.
    """
    n_buckets = 1 << hash_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                counts = np.zeros(n_buckets + 1, np.int64)
                has_letter = np.zeros(len(texts), bool)
                for text_indices, _, ngrams in _iter_sparse_batches(
                    each(texts), hash_bits
                ):
                    counts += np.bincount(ngrams, minlength=n_buckets + 1)
                    has_letter[text_indices] = True
                counts[n_buckets] = (
                    has_letter.sum()
                )  # The extra bucket holds the document count for the priors.
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(nonzero)),
                        "bucket": nonzero,
                        "n": counts[nonzero],
                    }
                )

    labelled_df = examples.filter(F.col("lang").isNotNull()).select(
        "lang", text_bytes().alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, bucket bigint, n bigint"
    )
    totals_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    n_languages = totals_df.filter(F.col("bucket") == n_buckets).count()
    if n_languages * n_buckets * 4 > _MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_languages} languages with {hash_bits} hash bits make a model too large to broadcast."
        )

    table = totals_df.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), n_buckets + 1))
    row_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[row_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
    ngram_counts = counts[:, :n_buckets] + smoothing
    doc_counts = counts[:, n_buckets]
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities, hash_bits
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score` to every row, based only on the full `text`.

    Text that is null or has no letters gets `und` and 0, as does every text if the model has no languages. Ties go
    to the first language. Existing columns with these two names are overwritten, and all others pass through.
    Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    get_model = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = _predict(texts, get_model())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    predictions_df = documents.withColumn("lang_pred", predict(text_bytes()))
    return predictions_df.withColumns(
        {"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")}
    )


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    log_likelihoods = np.zeros((len(model.languages), len(texts)))
    has_letter = np.zeros(len(texts), bool)
    for text_indices, offsets, ngrams in _iter_sparse_batches(
        each(texts), model.hash_bits
    ):
        has_letter[text_indices] = True
        for total, weights in zip(log_likelihoods, model.log_probabilities):
            np.add.at(
                total, text_indices, np.add.reduceat(weights.take(ngrams), offsets)
            )
    # Each character is counted once per n-gram length, which would inflate the log-likelihood by that factor.
    log_joint = log_likelihoods / _MAX_NGRAM_LENGTH + model.log_priors[:, None]
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    predictions = np.array(model.languages, object)[log_joint.argmax(axis=0)]
    return np.where(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, posterior, 0.0
    )


def _iter_sparse_batches(
    texts: Iterable[bytes], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a sparse count matrix in bounded batches of (text index per row, row offsets, column indices)."""
    rows = (
        (text_index, ngrams)
        for text_index, text in enumerate(texts)
        for ngrams in _hash_ngrams(text, hash_bits)
    )
    for batch in batch_by_weight(rows, lambda row: len(row[1]), _BATCH_NGRAMS):
        text_indices, ngrams = zip(*batch)
        offsets = np.cumsum([0, *map(len, ngrams[:-1])])
        yield np.array(text_indices), offsets, np.concatenate(ngrams, dtype=np.intp)


def _hash_ngrams(raw_bytes: bytes, hash_bits: int) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hash buckets, one window at a time. Runs of ASCII non-letters collapse to one space."""
    text = raw_bytes.decode(errors="replace")
    if not any(map(str.isalpha, text)):
        return
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(in_word, code_points, _SPACE)[
        np.concatenate([[True], in_word[1:] | in_word[:-1]])
    ]
    for start in range(0, len(code_points), _WINDOW_CHARACTERS):
        window = code_points[start : start + _WINDOW_CHARACTERS + _MAX_NGRAM_LENGTH - 1]
        hashes = [window * _HASH_MULTIPLIER]
        for length in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ window[length:]) * _HASH_MULTIPLIER)
        yield np.concatenate(
            [ngrams[:_WINDOW_CHARACTERS] for ngrams in hashes]
        ) >> np.uint32(32 - hash_bits)
