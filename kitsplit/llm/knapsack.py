"""Bounded knapsack: choose how many items of each length to select so the total meets a budget."""

import math

import numpy as np

# Initial and maximum amount of the budget reserved for the exact search.
_INITIAL_RESERVE = 1 << 12
_MAX_RESERVE = 1 << 24


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many items of each length to select, up to `counts`, for a total near `budget`.

    `lengths` must be positive. Most of the budget is allocated in proportion to the counts, which
    preserves the length distribution and keeps the search small. Bounded-knapsack dynamic
    programming fills the remainder, retrying with a larger reserve if it misses. The total is
    optimal for budgets up to 2**24, and within half the maximum length for larger budgets.
    """
    length_gcd = math.gcd(*lengths.tolist())
    reserve = _INITIAL_RESERVE
    while True:
        selected = _allocate_proportionally(
            lengths, counts, max(budget - reserve, 0), rng
        )
        selected += _nearest_subset_sum(
            lengths, counts - selected, budget - int(selected @ lengths), rng
        )
        error = abs(budget - int(selected @ lengths))
        if 2 * error <= length_gcd or reserve >= min(budget, _MAX_RESERVE):
            return selected
        reserve *= 8


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of the items of each length, without exceeding the budget.

    Rounding error is carried over to shorter lengths.
    """
    selected = np.zeros_like(counts)
    fraction = budget / int(counts @ lengths)
    deficit = 0.0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        deficit += fraction * count * length
        rounded = max(math.floor(deficit / length + rng.random()), 0)
        selected[index] = num_items = min(rounded, count, budget // length)
        deficit = deficit - num_items * length
        budget = budget - num_items * length
    return selected


def _nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the item counts whose total length is closest to `budget`, the lower total on ties."""
    bundles = [
        (index, size)
        for index in rng.permutation(len(lengths))
        for size in _binary_split_sizes(
            min(counts[index], 2 * budget // lengths[index])
        )
    ]
    reachable = np.zeros(2 * budget + 1, bool)
    backpointers = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_index, (index, size) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = size * lengths[index]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        index, size = bundles[backpointers[remaining]]
        selected[index] += size
        remaining -= size * lengths[index]
    return selected


def _binary_split_sizes(count: int) -> list[int]:
    """Split `count` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to `count`."""
    sizes = []
    while count:
        sizes.append(min(1 << len(sizes), count))
        count -= sizes[-1]
    return sizes
