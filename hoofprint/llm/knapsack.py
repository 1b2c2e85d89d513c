"""Choose how many documents of each length to sample to meet a token budget.

Each length first receives a proportional allocation, which preserves the length distribution. The remaining
budget is a bounded subset-sum problem, solved exactly with dynamic programming.
"""

from collections.abc import Iterator

import numpy as np

# Tokens of the budget reserved for dynamic programming. The DP table has about twice as many entries.
RESERVE_TOKENS = 1 << 16


def _binary_split_counts(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split each count into bundles of 1, 2, 4, ... documents, whose subsets sum to any number up to the count."""
    for length_index, remaining in enumerate(
        np.minimum(counts, limit // lengths).tolist()
    ):
        size = 1
        while remaining:
            yield length_index, min(size, remaining)
            remaining = remaining - min(size, remaining)
            size = 2 * size


def solve_nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Return how many of each positive length to select, up to its count, for the sum closest to `budget`.

    Ties go to the lower sum. Later lengths are used only if the earlier ones cannot meet the budget. The DP table
    stops at twice the budget, since no larger sum can be closer than the empty selection.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    bundles = []
    for length_index, size in _binary_split_counts(lengths, counts, 2 * budget):
        if reachable[budget]:
            break
        weight = lengths[length_index] * size
        new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, len(bundles)
        bundles.append((length_index, size))

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while remaining:
        length_index, size = bundles[backpointers[remaining]]
        selected_counts[length_index] += size
        remaining -= lengths[length_index] * size
    return selected_counts


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the same fraction of every length, carrying rounding remainders to the next shorter length."""
    total_tokens = int(lengths @ counts)
    cumulative_tokens = 0
    allocated_tokens = 0
    allocations = np.zeros_like(counts)
    for length_index in np.argsort(-lengths):
        length = int(lengths[length_index])
        count = int(counts[length_index])
        cumulative_tokens += length * count
        allocations[length_index] = allocation = min(
            count,
            (budget * cumulative_tokens // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += length * allocation
    return allocations


def _release_reserve(
    lengths: np.ndarray, allocations: np.ndarray, reserve: int
) -> np.ndarray:
    """Reduce the allocations by up to `reserve` tokens, across as many distinct short lengths as possible."""
    retained_counts = allocations.copy()
    for max_release in (1, reserve):
        for length_index in np.argsort(lengths):
            released = min(
                retained_counts[length_index],
                max_release,
                reserve // lengths[length_index],
            )
            retained_counts[length_index] -= released
            reserve -= released * lengths[length_index]
    return retained_counts


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, reserve: int = RESERVE_TOKENS
) -> np.ndarray:
    """Return how many documents of each positive length to select. `budget` must not exceed their total tokens.

    For budgets up to `reserve`, the sum is the closest possible. For larger budgets, it is the closest that keeps
    all but `reserve` tokens of the proportional allocation, and the error is at most half the longest length.
    """
    base_counts = _release_reserve(
        lengths, _allocate_proportionally(lengths, counts, budget), reserve
    )
    return base_counts + solve_nearest_subset_sum(
        lengths, counts - base_counts, budget - int(lengths @ base_counts)
    )
