"""A cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so the running time depends on the bin capacity and not on the number of items.
"""

from collections import Counter

import numpy as np

_TOLERANCE = 1e-9
_OPTIMALITY_GAP = 1e-3

Pattern = tuple[int, ...]


def plan_bins(demand: np.ndarray) -> Counter[Pattern]:
    """Return the number of bins per pattern of item sizes, packing exactly `demand[size]` items of each size.

    The bin capacity is the largest index of `demand`. There must be no items of size 0.
    """
    plan = Counter()
    remaining = demand.astype(np.int64)

    def allocate_bins(counts: np.ndarray, n_bins: int) -> None:
        if n_bins := min(
            n_bins, int((remaining[counts > 0] // counts[counts > 0]).min())
        ):
            plan[
                tuple(np.repeat(np.arange(len(counts)), counts)[::-1].tolist())
            ] += n_bins
            remaining[:] -= n_bins * counts

    patterns, bin_counts = solve_relaxation(demand)
    integer_parts, fractions = np.divmod(bin_counts + _TOLERANCE, 1)
    for counts, n_bins in zip(patterns, integer_parts):
        allocate_bins(counts, int(n_bins))
    for index in np.argsort(-fractions, kind="stable")[
        : np.count_nonzero(fractions > _OPTIMALITY_GAP)
    ]:
        allocate_bins(patterns[index], 1)
    return plan + Counter(_first_fit_decreasing(remaining))


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to a 0.1% gap, returning patterns (rows of counts by size) and fractional bin counts.

    Uses the revised simplex method. The entering column is the pattern with the highest value at the dual prices, and
    the current number of bins divided by that value is a lower bound (Farley, 1990).
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    items_per_bin = np.minimum(capacity // sizes, demand[sizes])
    patterns = np.zeros((len(sizes), capacity + 1), np.int64)
    patterns[np.arange(len(sizes)), sizes] = items_per_bin
    basis_inverse = np.diag(1 / items_per_bin)
    # Perturb the demands slightly to prevent degenerate pivots, and therefore cycling.
    bin_counts = (
        demand[sizes] + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    ) / items_per_bin
    lower_bound = demand @ np.arange(capacity + 1) / capacity
    while bin_counts.sum() > lower_bound * (1 + _OPTIMALITY_GAP):
        entering, pattern_value = _solve_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        lower_bound = max(lower_bound, bin_counts.sum() / pattern_value)
        direction = basis_inverse @ entering[sizes]
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > _TOLERANCE,
        )
        leaving = int(ratios.argmin())
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
        patterns[leaving], basis_inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    return patterns, np.maximum(basis_inverse @ demand[sizes], 0)


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem by dynamic programming over the remaining capacity."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    for remaining in range(1, capacity + 1):
        candidates = best_value[:remaining] + price_by_size[remaining:0:-1]
        best_index = candidates.argmax()
        best_value[remaining], last_size[remaining] = (
            candidates[best_index],
            remaining - best_index,
        )
    counts = np.zeros(capacity + 1, np.int64)
    remaining = capacity
    while remaining:
        counts[last_size[remaining]] += price_by_size[last_size[remaining]] > 0
        remaining -= last_size[remaining]
    return counts, best_value[capacity]


def _first_fit_decreasing(demand: np.ndarray) -> list[Pattern]:
    """Pack the residual demand after rounding, which amounts to less than one bin per pattern."""
    items = np.repeat(np.arange(len(demand)), demand)[::-1].tolist()
    bins = [[] for _ in items]
    free_capacity = np.full(len(items), len(demand) - 1)
    for size in items:
        index = (free_capacity >= size).argmax()
        bins[index].append(size)
        free_capacity[index] -= size
    return [tuple(sizes) for sizes in bins if sizes]
