"""Text encoders and a column expression for computing embeddings."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import is_blank
from carelake.functions.vectors import to_lists
from carelake.operators.workers import cache_per_worker

_ENCODE_BATCH_SIZE = 128
_COMBINING_MARK = 1


@dataclass(frozen=True)
class Encoder:
    """A pluggable model. `load` runs once per worker and returns a function mapping texts to vectors of size `width`.

    An index stores the encoder's `name` and re-encodes its documents when the name changes.
    """

    name: str
    width: int
    load: Callable[[], Callable[[list[str]], np.ndarray]]


def hashing_encoder(width: int = 256) -> Encoder:
    """Create a model-free encoder using signed feature hashing (Weinberger et al., 2009) of words and their trigrams.

    Matching is lexical: it tolerates differences in case, accents and word endings, but does not handle synonyms.
    """
    return Encoder(
        f"hashing-{width}",
        width,
        lambda: partial(_hash_texts, letters=_build_base_letter_table(), width=width),
    )


DEFAULT_ENCODER = hashing_encoder()


def embed(text: Column, encoder: Encoder = DEFAULT_ENCODER) -> Column:
    """Return the L2-normalised embedding of the text, or null if the text is null or blank."""
    get_model = cache_per_worker(SparkSession.active(), encoder.load)

    @F.arrow_udf("array<float>")
    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = get_model()
        for batch in batches:
            texts = batch.drop_null()
            vectors = np.empty((len(texts), encoder.width))
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
                vectors[start : start + _ENCODE_BATCH_SIZE] = encode(
                    texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
                )
            # Text with no features (e.g. only punctuation) falls back to the unit vector along the first axis.
            vectors[~vectors.any(axis=1), 0] = 1
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            is_null = batch.is_null().to_numpy(zero_copy_only=False)
            yield to_lists(
                vectors.astype(np.float32).ravel(),
                np.where(is_null, 0, encoder.width),
                is_null,
            )

    return embed_batches(F.when(~is_blank(text), text))


def _build_base_letter_table() -> np.ndarray:
    """Map each code point to its unaccented lowercase letter, 0 for a separator, or _COMBINING_MARK.

    Code points beyond the Latin, Greek and Cyrillic blocks map to themselves.
    """

    def to_base_code_point(char: str) -> int:
        if unicodedata.combining(char):
            return _COMBINING_MARK
        return (
            ord(unicodedata.normalize("NFD", char.lower())[0]) if char.isalnum() else 0
        )

    letters = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters[:0x500] = [to_base_code_point(chr(code)) for code in range(0x500)]
    return letters


def _hash_texts(texts: list[str], letters: np.ndarray, width: int) -> np.ndarray:
    codes = letters.take(
        np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), dtype=np.uint32)
    )
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    mark_indices = np.flatnonzero(codes == _COMBINING_MARK)
    if len(mark_indices):
        codes = np.delete(codes, mark_indices)
        offsets = offsets - np.searchsorted(mark_indices, offsets)

    left = codes[:-2]
    middle = codes[1:-1]
    right = codes[2:]
    letter_indices = np.flatnonzero(middle != 0)
    trigram_hashes = _murmur3_finalize(
        (left * np.uint32(1_000_003) + middle * np.uint32(1009) + right)[letter_indices]
    )
    word_starts = np.flatnonzero(left[letter_indices] == 0)
    word_hashes = _murmur3_finalize(
        np.add.reduceat(trigram_hashes, word_starts, dtype=np.uint32)
    )

    def vectorize(hashes: np.ndarray, features_per_text: np.ndarray) -> np.ndarray:
        buckets = np.repeat(
            np.arange(len(texts)) * (2 * width), features_per_text
        ) + hashes % np.uint32(2 * width)
        sqrt_counts = np.sqrt(
            np.bincount(buckets, minlength=len(texts) * 2 * width)
        ).reshape(len(texts), 2, width)
        return sqrt_counts[:, 0] - sqrt_counts[:, 1]

    offsets = np.searchsorted(letter_indices, offsets)
    return vectorize(trigram_hashes, np.diff(offsets)) + vectorize(
        word_hashes, np.diff(word_starts.searchsorted(offsets))
    )


def _murmur3_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finaliser in place, mixing each input bit into all 32 output bits."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        values ^= values >> shift
        values *= np.uint32(factor)
    values ^= values >> 16
    return values
