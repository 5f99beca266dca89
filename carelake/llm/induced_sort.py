"""Suffix array and longest common prefix (LCP) array construction for one shard, by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009), with LCP values induced alongside and suffixes passed through a
priority queue, as in Bingmann, Fischer and Osipov (2013). A suffix is S-type (`rises`) if it is smaller than the next
one and L-type (`falling`) otherwise; a leftmost S-type (LMS) suffix (`valleys`) is one that follows an L-type suffix.
Sorted LMS suffixes induce the L-type order, which induces the S-type order. LMS suffixes are sorted by recursing on a
reduced text.

Arrays larger than a few pages are memory-mapped from disk, and all passes work page by page.
"""

import os
import random
from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np

from carelake.llm.arrays import find_runs, slices

_UNKNOWN = -1
_MAX_POP = 1 << 14
_PAGES_IN_MEMORY = 4

Seeds = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Workspace:
    """Allocates a task's arrays. Those over a few pages spill to anonymous temp files, which don't outlive the task."""

    page: int

    def file(self) -> BinaryIO:
        """Open a temporary file in one of Spark's local spill directories."""
        return TemporaryFile(
            dir=random.choice(os.environ.get("SPARK_LOCAL_DIRS", "").split(",")) or None
        )

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        if length <= _PAGES_IN_MEMORY * self.page:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def pages(self, length: int) -> Iterator[slice]:
        return slices(length, self.page)


class SuffixQueue:
    """A disk-backed monotone priority queue of (position, LCP) tuples, whose priorities are the ranks 0 to size - 1.

    The front page of ranks is held in memory. Tuples for later pages are appended to their page's run on disk.
    """

    def __init__(self, workspace: Workspace, size: int, dtype: type):
        self.popped = 0
        self._size = size
        self._page = min(workspace.page, size)
        self._runs = [
            workspace.zeros(size - self._page, dtype)
            for _ in ("rank", "position", "prefix")
        ]
        self._run_ends = np.arange(-self._page, size, self._page)
        self._positions, self._prefixes = np.full(
            self._page, _UNKNOWN, dtype
        ), np.zeros(self._page, dtype)
        self._front, self._reach = 0, _MAX_POP

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Add tuples, which must be sorted by ascending rank."""
        start = 0
        while start < len(ranks):
            page = int(ranks[start]) // self._page
            batch = slice(start, int(ranks.searchsorted((page + 1) * self._page)))
            if page == self._front:
                self._place(ranks[batch], positions[batch], lcps[batch])
            else:
                end = self._run_ends[page]
                self._run_ends[page] += batch.stop - start
                for run, values in zip(self._runs, (ranks, positions, lcps)):
                    run[end : end + batch.stop - start] = values[batch]
            start = batch.stop

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop the next batch of tuples in rank order, stopping before the first rank that has not been pushed yet."""
        start = self.popped % self._page
        is_missing = self._positions[start : start + self._reach] == _UNKNOWN
        count = int(is_missing.argmax()) or len(is_missing)
        batch = (
            self._positions[start : start + count].astype(np.intp),
            self._prefixes[start : start + count].copy(),
        )
        self.popped, self._reach = self.popped + count, min(4 * count + 256, _MAX_POP)
        if start + count == self._page and self.popped < self._size:
            self._front += 1
            self._positions.fill(_UNKNOWN)
            self._place(
                *(
                    run[self.popped - self._page : self._run_ends[self._front]]
                    for run in self._runs
                )
            )
        return batch

    def _place(
        self, ranks: np.ndarray, positions: np.ndarray, lcps: np.ndarray
    ) -> None:
        slots = ranks - self._front * self._page
        self._positions[slots], self._prefixes[slots] = positions, lcps


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor, capped at `max_lcp`.

    The text must have at least two symbols, all below `alphabet_size`, and end with a unique 0 sentinel.
    """
    return _induced_sort(_Level(text, alphabet_size, max_lcp, workspace), depth=0)


def _induced_sort(level: "_Level", depth: int) -> tuple[np.ndarray, np.ndarray]:
    (names, n_names), max_lcp, workspace = (
        level.name_valleys(),
        level.longest,
        level.space,
    )
    if n_names == len(names):
        order = workspace.zeros(len(names), level.index)
        lcps = workspace.zeros(len(names), level.index)
        for page in workspace.pages(len(names)):
            order[names[page]] = np.arange(page.start, page.stop)
    elif depth and len(names) <= workspace.page:
        order, lcps = _sort_by_prefix_doubling(names, max_lcp)
    else:
        order, lcps = _induced_sort(
            _Level(names, n_names, max_lcp, workspace), depth + 1
        )
    return level.induce(level.sorted_valleys(order, lcps), with_prefixes=True)


def _sort_by_prefix_doubling(
    names: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the base case by prefix doubling. This deep in the recursion, the queue would pop few suffixes at a time."""
    ranks, prefix_length = names.astype(np.int64), 1
    while ranks.max() < len(names) - 1:
        keys = ranks * len(names)
        keys[:-prefix_length] += ranks[prefix_length:]
        ranks = np.unique(keys, return_inverse=True)[1]
        prefix_length = 2 * prefix_length
    order = ranks.argsort()
    return order, np.append(
        0,
        _common_prefix_lengths(
            names, order[:-1], order[1:], np.full(len(names) - 1, max_lcp)
        ),
    )


class _Level:
    """One recursion level: its text, suffix types, LMS positions and bucket sizes."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.longest = max_lcp
        self.space = workspace
        self.index = np.int32 if len(text) < 2**31 else np.int64
        self.rises = workspace.zeros(len(text), bool)
        self.rises[-1] = True
        for page in reversed(list(workspace.pages(len(text) - 1))):
            symbols = text[page]
            next_symbols = text[page.start + 1 : page.stop + 1]
            run_ends = np.flatnonzero(np.append(symbols != next_symbols, True))
            is_s_type = np.append(symbols < next_symbols, self.rises[page.stop])[
                run_ends
            ]
            self.rises[page] = np.repeat(is_s_type, np.diff(run_ends, prepend=-1))[:-1]

        lms_positions = workspace.zeros(len(text) // 2, self.index)
        count = 0
        self.n_all, self.n_falling, self.n_valleys = (
            workspace.zeros(alphabet_size, np.int64) for _ in range(3)
        )
        for page in workspace.pages(len(text)):
            page_lms = self._valleys_among(np.arange(page.start, page.stop))
            lms_positions[count : count + len(page_lms)] = page_lms
            count += len(page_lms)
            np.add.at(self.n_all, text[page], 1)
            np.add.at(self.n_falling, text[page][~self.rises[page]], 1)
            np.add.at(self.n_valleys, text[page_lms], 1)
        self.valleys = lms_positions[:count]

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its rank, returning the next level's reduced text and its alphabet size."""
        workspace = self.space
        lms_positions = self.valleys
        lms_lookup = workspace.zeros(
            len(self.text) // 2 + 1, self.index
        )  # LMS positions are never adjacent.
        for page in workspace.pages(len(lms_positions)):
            lms_lookup[lms_positions[page] // 2] = np.arange(page.start, page.stop)
        batches = (lms_positions[page] for page in workspace.pages(len(lms_positions)))
        seeds = (
            (batch[np.argsort(self.text[batch], kind="stable")], np.zeros_like(batch))
            for batch in batches
        )
        order, _ = self.induce(seeds, with_prefixes=False)

        names = workspace.zeros(len(lms_positions), self.index)
        last_name = 0
        prev_lms = order[:1]
        for page in workspace.pages(len(order) - 1):
            page_lms = np.concatenate([prev_lms, self._valleys_among(order[1:][page])])
            lms_indices = lms_lookup[page_lms // 2]
            lengths = (
                lms_positions[np.minimum(lms_indices + 1, len(lms_positions) - 1)]
                - page_lms
                + 1
            )
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = (
                _common_prefix_lengths(self.text, page_lms[:-1], page_lms[1:], limits)
                < lengths[1:]
            )
            names[lms_indices[1:]] = last_name + np.cumsum(is_new)
            last_name = last_name + int(is_new.sum())
            prev_lms = page_lms[-1:]
        return names, last_name + 1

    def sorted_valleys(self, order: np.ndarray, lcps: np.ndarray) -> Seeds:
        """Map the next level's result to LMS positions and LCPs. Equal names match fully, so compare only the rest."""
        for page in self.space.pages(len(order)):
            current = order[page]
            previous = order[np.arange(page.start - 1, page.stop - 1)]
            mismatch = self.valleys[current + lcps[page]]
            prev_mismatch = self.valleys[previous + lcps[page]]
            base_lcps = np.minimum(mismatch - self.valleys[current], self.longest)
            limits = np.where(current == previous, 0, self.longest - base_lcps)
            yield self.valleys[current], base_lcps + _common_prefix_lengths(
                self.text, mismatch, prev_mismatch, limits
            )

    def induce(
        self, lms_seeds: Seeds, with_prefixes: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce L-type suffixes from LMS seeds in a forward scan, then S-type suffixes from those in reverse."""
        order, lcps = self._scan(lms_seeds, False, with_prefixes)
        order, lcps = self._scan(
            self._falling(order[::-1], lcps[::-1]), True, with_prefixes
        )
        return order[::-1], lcps[:0:-1]

    def _falling(self, order: np.ndarray, lcps: np.ndarray) -> Seeds:
        for page in self.space.pages(len(order)):
            is_l_type = ~self.rises[order[page]]
            yield order[page][is_l_type], lcps[page][is_l_type]

    def _scan(
        self, seeds: Seeds, reverse: bool, with_prefixes: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pop suffixes in order, pushing the suffix one position earlier if it is of the type being induced."""
        queue, size, next_rank = self._seeded_queue(seeds, reverse)
        order = self.space.zeros(size, self.index)
        lcps = self.space.zeros(size + 1, self.index)
        minima = _RangeMinima(self.space.zeros(self.alphabet, self.index), self.longest)
        while (rank := queue.popped) < size:
            positions, batch_lcps = queue.pop()
            order[rank : queue.popped] = positions
            preceding = positions - 1
            (sources,) = (
                self.rises[preceding] & (preceding >= 0)
                if reverse
                else ~self.rises[preceding]
            ).nonzero()
            symbols = self.text[preceding[sources]]
            symbol_order = (~symbols if reverse else symbols).argsort(kind="stable")
            sources = sources[symbol_order]
            symbols = symbols[symbol_order].astype(np.intp)
            ranks, starts, lengths = _allocate_ranks(next_rank, symbols)
            induced_lcps = batch_lcps[: len(sources)]
            if with_prefixes:
                (boundaries,) = (batch_lcps == _UNKNOWN).nonzero()
                limits = np.full(len(boundaries), self.longest)
                batch_lcps[boundaries] = _common_prefix_lengths(
                    self.text,
                    positions[boundaries],
                    order[boundaries + (rank - 1)],
                    limits,
                )
                lcps[rank : queue.popped] = batch_lcps
                induced_lcps = minima.extended(
                    rank, batch_lcps, sources, symbols[starts], starts, lengths
                )
            queue.push(ranks, preceding[sources], induced_lcps)
        return order, lcps

    def _seeded_queue(
        self, seeds: Seeds, reverse: bool
    ) -> tuple[SuffixQueue, int, np.ndarray]:
        """Return a queue loaded with the seeds, its size, and the rank of each symbol's first induced suffix.

        Within each symbol's bucket, a scan visits the induced suffixes before the seeds.
        """
        step, size = -1 if reverse else 1, 0
        next_rank, first_seed, next_seed = (
            self.space.zeros(self.alphabet, self.index) for _ in range(3)
        )
        for page in self.space.pages(self.alphabet):
            n_all, n_l_type, n_lms = (
                n[::step][page] for n in (self.n_all, self.n_falling, self.n_valleys)
            )
            n_induced, n_seeds = (
                (n_all - n_l_type, n_l_type) if reverse else (n_l_type, n_lms)
            )
            bucket_ends = size + np.cumsum(n_induced + n_seeds)
            next_rank[::step][page] = bucket_ends - n_seeds - n_induced
            first_seed[::step][page] = next_seed[::step][page] = bucket_ends - n_seeds
            size = int(bucket_ends[-1])
        queue = SuffixQueue(self.space, size, self.index)
        for positions, lcps in seeds:
            symbols = self.text[positions]
            ranks, _, _ = _allocate_ranks(next_seed, symbols)
            is_boundary = (ranks == first_seed[symbols]) & (ranks > 0)
            queue.push(ranks, positions, np.where(is_boundary, _UNKNOWN, lcps))
        if reverse:  # The 0 sentinel is the smallest suffix and is never induced.
            queue.push(
                np.array([size - 1]), np.array([len(self.text) - 1]), np.array([0])
            )
        return queue, size, next_rank

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[self.rises[positions] & ~self.rises[positions - 1]]


class _RangeMinima:
    """Induces LCP values: the LCP of two consecutive suffixes in a bucket is 1 plus the LCP of their source suffixes.

    The LCP of the sources is the minimum LCP popped between them. From earlier batches, only values smaller than all
    later ones matter, and there are at most `max_lcp` + 1 of those.
    """

    def __init__(self, range_starts: np.ndarray, max_lcp: int):
        self._since, self._longest = (
            range_starts,
            max_lcp,
        )  # For each symbol, the rank after its last source, or 0.
        self._ranks = np.zeros(1, np.int64)
        self._lows = np.full(1, max_lcp, range_starts.dtype)

    def extended(
        self,
        rank: int,
        batch_lcps: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the LCPs induced by `sources`, which index the batch popped at `rank` and are grouped by symbol."""
        padded = np.concatenate(
            (batch_lcps, self._lows[-1:])
        )  # The last minimum always represents an empty range.
        range_ends = sources + 1
        source_lcps = np.minimum.reduceat(
            padded, np.concatenate((range_ends[:1], range_ends))
        )[:-1]
        range_starts = self._since[symbols]
        prev_minima = self._lows[self._ranks.searchsorted(range_starts)]
        prev_minima[range_starts == 0] = -1
        source_lcps[starts] = np.minimum(
            prev_minima, np.minimum.accumulate(batch_lcps)[sources[starts]]
        )
        self._since[symbols] = rank + range_ends[starts + lengths - 1]

        minima = np.minimum.accumulate(np.concatenate((self._lows[:-1], padded))[::-1])[
            ::-1
        ]
        ranks = np.concatenate((self._ranks[:-1], np.arange(rank, rank + len(padded))))
        keep_mask = np.ones(len(minima), bool)
        np.less(minima[:-1], minima[1:], out=keep_mask[:-1])
        self._ranks, self._lows = ranks[keep_mask], minima[keep_mask]
        return np.minimum(source_lcps + 1, self._longest)


def _allocate_ranks(
    next_rank: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign the next free ranks to grouped symbols. Also return the start and length of each symbol's run."""
    starts, lengths = find_runs(symbols)
    run_symbols = symbols[starts]
    first_ranks = next_rank[run_symbols]
    next_rank[run_symbols] = first_ranks + lengths
    return (
        (first_ranks - starts).repeat(lengths) + np.arange(len(symbols)),
        starts,
        lengths,
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of distinct suffixes, up to its limit, by comparing symbols directly."""
    lengths, (active,), depth = np.zeros(len(left), np.int32), (limits > 0).nonzero(), 0
    while len(active):
        active = active[text[left[active] + depth] == text[right[active] + depth]]
        depth += 1
        lengths[active] = depth
        active = active[limits[active] > depth]
    return lengths
