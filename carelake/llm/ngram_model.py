"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text is tokenised into its words, with A to Z lowercased, plus an end token; a null text has only the end token.
Tokens and n-grams are identified by 64-bit hashes. Rare n-grams are not pruned, so the filter grows with the training
corpus. It is broadcast if it fits within a size limit; otherwise the lookup keys are shuffled to its slices.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import quoted
from carelake.functions.vectors import to_lists
from carelake.llm.arrays import (
    each,
    look_up,
    batch_by_weight,
    concat_ranges,
    find_runs,
    splitmix64_finalise,
)
from carelake.llm.bloom import LogFrequencyFilter, build_slice, assign_slices
from carelake.llm.texts import split_lowercase_words, text_bytes, hash_words
from carelake.operators.sizing import shuffle_partitions
from carelake.operators.workers import broadcast_model
from carelake.sources.scratch import materialize

_END_TOKEN = b" "
_SMOOTHING_PSEUDOCOUNT = 0.5
# The maximum interpolation weight of a context, and the context count at which it gets half that weight.
_CONTEXT_SHARE, _CONTEXT_SUPPORT = 0.5, 20
_MIN_SLICES, _NGRAMS_PER_SLICE = 256, 1 << 20
_COUNTED_AT_ONCE = 1 << 20
_SCORED_AT_ONCE = 1 << 18
_BATCH_BYTES = 4 << 20

CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """The exact `count` of each `word` in the training texts, with the number of tokens and of distinct words."""

    counts: DataFrame
    n_tokens: int
    n_words: int

    @property
    def smoothed_total(self) -> float:
        """The total count after adding a pseudocount of 0.5 to each word and to one out-of-vocabulary word."""
        return self.n_tokens + _SMOOTHING_PSEUDOCOUNT * (self.n_words + 1)


@dataclass(frozen=True)
class NgramModel:
    """The Bloom filter as a (`slice`, `n_words`, `words`) table, with metadata to convert counts to probabilities."""

    slices: DataFrame
    n_slices: int
    order: int
    vocabulary: Vocabulary


def count_words(corpus: DataFrame) -> Vocabulary:
    """Count the tokens in the full `text` of every row, including duplicate rows."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _iter_token_batches(
            _iter_texts(batches), 4 * _COUNTED_AT_ONCE
        ):
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), ["word", "count"]
            )

    partial_counts = corpus.select(text_bytes().alias("text")).mapInArrow(
        count_tokens, "word bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    return Vocabulary(
        counts, *counts.agg(F.sum("count"), F.count("*")).fillna(0).first()
    )


def fit_ngram_model(corpus: DataFrame, order: int = 2) -> NgramModel:
    """Build a filter of counts for all n-grams of up to `order` tokens. An empty corpus makes every probability 1."""
    vocabulary = count_words(corpus)
    n_slices = max(vocabulary.n_tokens * order // _NGRAMS_PER_SLICE, _MIN_SLICES)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, lengths in _iter_token_batches(
            _iter_texts(batches), _COUNTED_AT_ONCE
        ):
            keys, is_valid = _compute_ngram_keys(tokens, lengths, order)
            keys, counts = np.unique(keys[is_valid], return_counts=True)
            yield pa.record_batch(
                _pack_by_slice(n_slices, keys=keys, counts=counts.astype(np.uint32))
            )

    def build_filter_slice(rows: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            _unpack_column(rows["keys"], np.uint64), return_inverse=True
        )
        words = build_slice(
            keys, np.bincount(key_indices, _unpack_column(rows["counts"], np.uint32))
        )
        return pa.table(
            {
                "slice": rows["slice"][:1],
                "n_words": [len(words)],
                "words": [words.tobytes()],
            }
        )

    partial_counts = corpus.select(text_bytes().alias("text")).mapInArrow(
        count_ngrams, "slice bigint, keys binary, counts binary"
    )
    slices = partial_counts.groupBy("slice").applyInArrow(
        build_filter_slice, "slice bigint, n_words bigint, words binary"
    )
    return NgramModel(materialize(slices), n_slices, order, vocabulary)


def score_documents(
    documents: DataFrame, model: NgramModel, max_broadcast_bytes: int = 160 << 20
) -> DataFrame:
    """Add `score`, the log10 probability of each row's full `text`, interpolated over all n-gram orders.

    An existing `score` column is replaced and other columns pass through. Scores are the same whether or not the filter
    fits in `max_broadcast_bytes`. Null text is treated as empty, duplicate rows get the same score, and empty input
    gives an empty result.
    """
    if (model.slices.agg(F.sum("n_words")).first()[0] or 0) * 8 > max_broadcast_bytes:
        return _score_with_partitioned_filter(documents, model)
    get_filter = broadcast_model(documents.sparkSession, _collect_filter(model))
    order = model.order
    total = model.vocabulary.smoothed_total

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_log_probabilities(texts, get_filter().counts, order, total))

    return documents.withColumn("score", score(text_bytes()))


def score_unigram_baseline(
    documents: DataFrame, vocabulary: Vocabulary, broadcast_words: int = 1 << 20
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` and `base_score`, its log10 probability from exact unigram counts.

    Up to `broadcast_words` of the most frequent words are broadcast for map-side lookup. The rest are joined, and are
    too rare to cause hot keys. Existing columns with the output names are replaced and other columns pass through.
    """
    top_words = documents.sparkSession.sparkContext.broadcast(
        _collect_top_words(vocabulary, broadcast_words)
    )

    @F.arrow_udf("n_tokens bigint, gain double, rare array<bigint>")
    def look_up_top_words(texts: pa.Array) -> pa.Array:
        chunks = []
        for tokens, lengths in _iter_token_batches(each(texts), _SCORED_AT_ONCE):
            words, word_indices = np.unique(tokens, return_inverse=True)
            counts = look_up(*top_words.value, words, 0)[word_indices]
            starts = np.cumsum(lengths) - lengths
            gains = np.add.reduceat(
                np.log10(1 + counts / _SMOOTHING_PSEUDOCOUNT), starts
            )
            rare_tokens = to_lists(
                tokens[counts == 0], np.add.reduceat(counts == 0, starts)
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [lengths, gains, rare_tokens], ["n_tokens", "gain", "rare"]
                )
            )
        return pa.concat_arrays(chunks)

    passthrough_columns = [
        quoted(name)
        for name in documents.columns
        if name not in ("text", "n_tokens", "n_known", "base_score")
    ]
    row = F.struct(*passthrough_columns, F.lit(0).alias("n_tokens")).alias("row")
    lookup_results = documents.select(
        row, look_up_top_words(text_bytes()).alias("found")
    )
    rows = materialize(
        lookup_results.select(
            "row", "found.*", F.monotonically_increasing_id().alias("number")
        )
    )
    rare_counts = rows.select("number", F.explode("rare").alias("word")).join(
        vocabulary.counts, "word"
    )
    rare_gain = F.sum(F.log10(1 + F.col("count") / _SMOOTHING_PSEUDOCOUNT)).alias(
        "more"
    )
    rare_totals = rare_counts.groupBy("number").agg(F.count("*").alias("n"), rare_gain)
    oov_log_prob = float(np.log10(_SMOOTHING_PSEUDOCOUNT / vocabulary.smoothed_total))
    return rows.join(rare_totals, "number", "left").select(
        *(f"row.{name}" for name in passthrough_columns),
        "n_tokens",
        F.expr("n_tokens - size(rare) + coalesce(n, 0) AS n_known"),
        (F.col("n_tokens") * oov_log_prob + F.expr("gain + coalesce(more, 0)")).alias(
            "base_score"
        ),
    )


def _collect_top_words(
    vocabulary: Vocabulary, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to `limit` of the most frequent words and their counts, sorted by word hash.

    The count histogram is small enough to collect, as N tokens have fewer than sqrt(2 N) distinct counts.
    """
    histogram = (
        vocabulary.counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    count_cutoff = (
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["words"].to_numpy()) > limit]
        .max(initial=0)
    )
    top_words = (
        vocabulary.counts.filter(F.col("count") > int(count_cutoff))
        .toArrow()
        .sort_by("word")
    )
    return top_words["word"].to_numpy(), top_words["count"].to_numpy()


def _collect_filter(model: NgramModel) -> LogFrequencyFilter:
    sizes = np.zeros(model.n_slices + 1, np.int64)
    for slice_id, n_words in model.slices.select("slice", "n_words").collect():
        sizes[slice_id + 1] = n_words
    words = np.empty(sizes.sum(), np.uint64)
    bounds = np.cumsum(sizes)
    for slice_id, packed in model.slices.select("slice", "words").toLocalIterator():
        words[bounds[slice_id] : bounds[slice_id + 1]] = np.frombuffer(
            packed, np.uint64
        )
    return LogFrequencyFilter(words, bounds)


def _score_with_partitioned_filter(
    documents: DataFrame, model: NgramModel
) -> DataFrame:
    """Hash documents into batches, look up each batch's distinct n-grams in their filter slices, then score it."""
    order = model.order
    n_slices = model.n_slices
    total = model.vocabulary.smoothed_total

    def build_requests(rows: pa.Table) -> pa.Table:
        keys = [
            _compute_ngram_keys(*batch, order)[0].ravel()
            for batch in _iter_token_batches(each(rows["text"]), _SCORED_AT_ONCE)
        ]
        requests = _pack_by_slice(n_slices, keys=np.unique(np.concatenate(keys)))
        return pa.table(
            {"parcel": pa.repeat(rows["parcel"][0], len(requests["slice"])), **requests}
        )

    def look_up_counts(requests: pa.Table, filter_slice: pa.Table) -> pa.Table:
        words = _unpack_column(filter_slice["words"], np.uint64)
        get_counts = LogFrequencyFilter(words, np.array([0, len(words)])).counts
        packed = [
            get_counts(np.frombuffer(keys, np.uint64)).tobytes()
            for keys in each(requests["keys"])
        ]
        return requests.append_column("counts", pa.array(packed, pa.binary()))

    def score_batch(rows: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("slice")
        keys = _unpack_column(responses["keys"], np.uint64)
        counts = _unpack_column(responses["counts"], np.float64)
        scores = _log_probabilities(
            rows["text"],
            lambda lookup_keys: look_up(keys, counts, lookup_keys, 0),
            order,
            total,
        )
        return pa.table({"row": rows["row"], "score": scores})

    n_bytes = documents.agg(F.sum(F.length(text_bytes()) + 64)).first()[0] or 0
    n_batches = max(n_bytes // _BATCH_BYTES, shuffle_partitions(documents))
    batch_id = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(n_batches)
    ).alias("parcel")
    row = F.struct(
        *(quoted(name) for name in documents.columns if name != "score")
    ).alias("row")
    batched = materialize(documents.select(batch_id, row)).withColumn(
        "text", text_bytes("row.text")
    )
    request_schema = "parcel bigint, slice bigint, keys binary"
    requests = (
        batched.selectExpr("parcel AS parcel", "text")
        .groupBy("parcel")
        .applyInArrow(build_requests, request_schema)
    )
    by_slice = requests.groupBy("slice").cogroup(model.slices.groupBy("slice"))
    responses = materialize(
        by_slice.applyInArrow(look_up_counts, f"{request_schema}, counts binary")
    )
    by_batch = batched.groupBy("parcel").cogroup(responses.groupBy("parcel"))
    return by_batch.applyInArrow(
        score_batch, batched.selectExpr("row", "0D AS score").schema
    ).select("row.*", "score")


def _iter_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (text for batch in batches for text in each(batch["text"]))


def _iter_token_batches(
    texts: Iterator[bytes], batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of concatenated tokens with the token count of each text. Texts are never split across batches."""
    for batch in batch_by_weight(
        (hash_words([*split_lowercase_words(text), _END_TOKEN]) for text in texts),
        len,
        batch_size,
    ):
        yield np.concatenate(batch), np.array([len(tokens) for tokens in batch])


def _compute_ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each order, the key of the n-gram ending at each token and a mask of the valid n-grams.

    The preceding end token serves as a text's start context. N-grams that extend further back are invalid.
    """
    keys = [tokens.view(np.uint64)]
    while len(keys) < order:
        keys.append(
            splitmix64_finalise(splitmix64_finalise(np.roll(keys[-1], 1)) + keys[0])
        )
    return np.stack(keys), concat_ranges(1, lengths) >= np.arange(order)[:, None]


def _log_probabilities(
    texts: pa.Array, get_counts: CountLookup, order: int, smoothed_total: float
) -> np.ndarray:
    scores = []
    for tokens, lengths in _iter_token_batches(each(texts), _SCORED_AT_ONCE):
        keys, is_valid = _compute_ngram_keys(tokens, lengths, order)
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        counts = get_counts(unique_keys)[key_indices].reshape(keys.shape)
        capped_counts = counts[0]
        probabilities = (counts[0] + _SMOOTHING_PSEUDOCOUNT) / smoothed_total
        for ngram_counts, in_text in zip(counts[1:], is_valid[1:]):
            # Cap each n-gram's count at its prefix and suffix counts to remove many of the filter's false positives.
            context_counts = np.roll(capped_counts, 1) * in_text
            capped_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, capped_counts)
            )
            probabilities += (
                _CONTEXT_SHARE
                * (capped_counts - context_counts * probabilities)
                / (context_counts + _CONTEXT_SUPPORT)
            )
        scores.append(
            np.add.reduceat(
                np.log10(np.minimum(probabilities, 1)), np.cumsum(lengths) - lengths
            )
        )
    return np.concatenate(scores)


def _pack_by_slice(
    n_slices: int, **columns: np.ndarray
) -> dict[str, np.ndarray | list[bytes]]:
    """Pack each array into one binary value per `slice`. The arrays must already be sorted by `keys`."""
    slices = assign_slices(columns["keys"], n_slices)
    starts, _ = find_runs(slices)
    packed = {
        name: [chunk.tobytes() for chunk in np.split(values, starts[1:])]
        for name, values in columns.items()
    }
    return {"slice": slices[starts], **packed}


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(each(column)), dtype)
