"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built and probed in independent slices.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for every level up to that one.
Probing successive levels until the first miss never underestimates the level and rarely overestimates it. Each
insertion sets bits in two 64-bit words, and the next level uses the adjacent words, so all probes for a key touch
two small contiguous memory regions.
"""

from dataclasses import dataclass

import numpy as np

from carelake.llm.arrays import splitmix64_finalise, slices

_BITS_PER_INSERTION = 12
_BITS_SET, _PATTERN_BITS = 4, 12
_PROBE_BATCH_SIZE = 1 << 14

# The minimum count of each level, growing by a factor of about 1.4, and each level's representative count.
_LEVEL_LOWER_BOUNDS = np.unique(np.round(2 ** (np.arange(124) / 2)))
_LEVEL_COUNTS = np.append(
    0,
    np.sqrt(
        _LEVEL_LOWER_BOUNDS
        * np.append(_LEVEL_LOWER_BOUNDS[1:] - 1, _LEVEL_LOWER_BOUNDS[-1])
    ),
)
_NUM_LEVELS = len(_LEVEL_LOWER_BOUNDS)

# Each level rehashes a key with its own odd multiplier to select the bits to set from a table of random patterns.
_LEVEL_FACTORS = splitmix64_finalise(
    np.arange(1, _NUM_LEVELS + 1, dtype=np.uint64)
) | np.uint64(1)
_RANDOM_BITS = np.uint64(1) << splitmix64_finalise(
    np.arange(_BITS_SET << _PATTERN_BITS, dtype=np.uint64)
) % np.uint64(64)
_BIT_PATTERNS = np.bitwise_or.reduce(_RANDOM_BITS.reshape(_BITS_SET, -1))


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter stored as the concatenated 64-bit words of one or more slices, plus the slice offsets."""

    words: np.ndarray
    bounds: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the approximate count of each unsigned 64-bit key."""
        levels = np.zeros(len(keys), np.uint8)
        for batch in slices(len(keys), _PROBE_BATCH_SIZE):
            levels[batch] = self._levels(keys[batch])
        return _LEVEL_COUNTS[levels]

    def _levels(self, keys: np.ndarray) -> np.ndarray:
        slice_ids = assign_slices(keys, len(self.bounds) - 1)
        starts = self.bounds[slice_ids]
        sizes = self.bounds[slice_ids + 1] - self.bounds[slice_ids]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(sizes)
        hashes = splitmix64_finalise(keys[active])
        word_indices = starts[active] + _word_indices(hashes, sizes[active])
        for level in range(_NUM_LEVELS):
            unset_bits = _bit_masks(hashes, level) & ~self.words[level:].take(
                word_indices
            )
            hits = np.flatnonzero(unset_bits[0] | unset_bits[1] == 0)
            if not len(hits):
                break
            active = active[hits]
            hashes = hashes[hits]
            word_indices = word_indices.take(hits, axis=1)
            levels[active] = level + 1
        return levels


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to the values the filter would return, ignoring false positives."""
    return _LEVEL_COUNTS[np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right")]


def build_slice(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the words of one slice from distinct keys, sized for a false positive rate of about 0.5%."""
    levels = np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, "right")
    words = np.zeros(
        levels.sum() * _BITS_PER_INSERTION // 64 + 1 + _NUM_LEVELS, np.uint64
    )
    hashes = splitmix64_finalise(keys)
    word_indices = _word_indices(hashes, len(words))
    for level in range(levels.max()):
        np.bitwise_or.at(
            words[level:], word_indices.ravel(), _bit_masks(hashes, level).ravel()
        )
        remaining = np.flatnonzero(levels > level + 1)
        hashes = hashes[remaining]
        levels = levels[remaining]
        word_indices = word_indices.take(remaining, axis=1)
    return words


def assign_slices(keys: np.ndarray, n_slices: int | np.ndarray) -> np.ndarray:
    """Partition the key space into `n_slices` equal ranges and return each key's slice index."""
    return (keys >> np.uint64(32)).view(np.int64) * n_slices >> 32


def _word_indices(hashes: np.ndarray, n_words: int | np.ndarray) -> np.ndarray:
    """Return the two word indices of each key's lowest level, leaving room after them for all higher levels."""
    return assign_slices(
        np.stack([hashes, hashes << np.uint64(32)]), n_words - _NUM_LEVELS
    )


def _bit_masks(hashes: np.ndarray, level: int) -> np.ndarray:
    """Return the bit masks for each key's two words at the given level."""
    level_hashes = (
        hashes * _LEVEL_FACTORS[level] >> np.uint64(64 - 2 * _PATTERN_BITS)
    ).view(np.int64)
    return _BIT_PATTERNS.take(
        [level_hashes >> _PATTERN_BITS, level_hashes & len(_BIT_PATTERNS) - 1]
    )
