"""Encode text as packed token IDs using a vocabulary file from the `tokenizers` library."""

import re
import struct
from collections.abc import Callable, Sequence

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_BYTES = 4

_LATIN = "A-Za-zÀ-ÖØ-öø-ž"
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]+")
# Byte-level pre-tokenization always splits between a letter and an ASCII non-letter, and before a space that follows
# non-whitespace. Fragments between these boundaries encode to the same IDs in isolation as in the full text.
_FRAGMENT = re.compile(rf" ?[{_LATIN}]++(?![^\x00-\x7f])|.*?\S(?= )|.+", re.DOTALL)
_MAX_CACHED_FRAGMENTS = 800_000
_MAX_CACHED_FRAGMENT_LENGTH = 40


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def load_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Load a tokenizer from JSON and return a function that encodes text as packed token IDs.

    The encoder does not truncate, pad or add special tokens.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_fragment_cache(tokenizer):
        return lambda text: pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )
    encode_fragment = _FragmentCache(tokenizer).__getitem__
    return lambda text: b"".join(map(encode_fragment, _FRAGMENT.findall(text)))


def _supports_fragment_cache(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(re.fullmatch(r"<\S+>", token.content) for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class _FragmentCache(dict):
    """Cache of packed token IDs by fragment. Most words repeat, and a lookup is much cheaper than encoding."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._byte_level = [
            pre_tokenize(chr(code_point))[0][0]
            for code_point in range(ord(_LATIN[-1]) + 1)
        ]

    def __missing__(self, fragment: str) -> bytes:
        if _PLAIN_WORD.fullmatch(fragment):
            packed = pack_ids(
                [
                    token.id
                    for token in self._merge(fragment.translate(self._byte_level))
                ]
            )
        else:
            packed = pack_ids(
                self._tokenizer.encode(fragment, add_special_tokens=False).ids
            )
        if len(self) >= _MAX_CACHED_FRAGMENTS:
            self.clear()
        if len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH:
            self[fragment] = packed
        return packed
