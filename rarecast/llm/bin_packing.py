"""Bin packing on a histogram of item sizes.

Items of equal size are interchangeable, so the cost depends on bin capacity, not item count:
a plan for a trillion items takes the same time and space as one for a million.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """Identical bins, each with free capacity ``room`` and ``contents`` as (size, count) pairs."""

    room: int
    contents: tuple[tuple[int, int], ...]
    n_bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Fix bins that provably belong to an optimal packing, then best-fit the remaining items."""
    fixed, remaining = reduce_by_dominance(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Apply the Martello-Toth reduction and return the fixed bins and remaining item counts.

    Set A dominates set B if B can be partitioned so that each group is no larger than a distinct
    item of A. If a set containing an item dominates all others containing it, fixing it as a bin
    preserves optimality. Removing items preserves dominance, so the bin repeats until they run out.
    """
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    fixed = []
    for size in sorted(counts, reverse=True):
        while (
            histogram[size]
            and (dominant_items := _find_dominant_items(histogram, size)) is not None
        ):
            contents = Counter([size, *dominant_items])
            n_bins = int(
                min(
                    histogram[item_size] // count
                    for item_size, count in contents.items()
                )
            )
            for item_size, count in contents.items():
                histogram[item_size] -= count * n_bins
            free_space = capacity - size - sum(dominant_items)
            fixed.append(Pattern(free_space, tuple(contents.items()), n_bins))
    return fixed, {size: int(histogram[size]) for size in counts if histogram[size]}


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Place each item, largest first, in the fullest bin it fits, batching identical bins."""
    patterns: list[Pattern] = []
    for size, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_fit_index = bisect_left(patterns, (size,))
            if best_fit_index < len(patterns):
                free_space, contents, n_bins = patterns.pop(best_fit_index)
            else:
                free_space = capacity
                contents = ()
                n_bins = n_remaining
            per_bin = min(free_space // size, n_remaining)
            n_filled = min(n_bins, n_remaining // per_bin)
            insort(
                patterns,
                Pattern(
                    free_space - per_bin * size, (*contents, (size, per_bin)), n_filled
                ),
            )
            if contents and n_filled < n_bins:
                insort(patterns, Pattern(free_space, contents, n_bins - n_filled))
            n_remaining -= per_bin * n_filled
    return patterns


def _find_dominant_items(histogram: np.ndarray, size: int) -> list[int] | None:
    """Return up to two items that dominate all other ways to fill the bin, or None if unproven."""
    free_space = len(histogram) - 1 - size
    available = histogram[: free_space + 1] - (np.arange(free_space + 1) == size)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[:2].sum() > free_space
    ):
        return candidates[-1:].tolist()
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two more items fit. Pair each item with the largest preceding one that fits with it.
    partner = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            range(len(candidates)),
        )
        - 1
    )
    larger = candidates[partner >= 0]
    smaller = candidates[partner[partner >= 0]]
    if (larger + smaller).max() <= candidates[-1]:
        return candidates[-1:].tolist()
    if larger[-1] == candidates[-1] and smaller[-1] == smaller.max():
        return [int(larger[-1]), int(smaller[-1])]
    return None
