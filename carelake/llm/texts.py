"""Shared helpers for encoding, tokenizing and hashing a document's `text` column."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest


def text_bytes(text_col: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Return 0 for null."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a signed 64-bit hash of each word, used as its id in counts and models."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )
