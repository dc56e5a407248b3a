"""Histogram-based tree growing on binned rows, run within a single task.

Each row contributes three statistics, called *sums*: a target, a weight and a row count. For
boosting, the first two are the negative gradient and the Hessian. For a random forest they are the
weighted label and the weight, so the same gain formula gives the decrease in Gini impurity.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rarecast.learning.binning import Binning

LEAF = -1

_MIN_WEIGHT = 1e-6
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class TreeParams:
    """Tree ensemble hyperparameters. Random forests set ``features``; boosting sets ``rate``."""

    trees: int
    depth: int
    min_split: int
    min_leaf: int
    row_share: float
    column_share: float
    l2: float
    leaves: int | None = None
    features: str | None = None
    rate: float | None = None

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.depth, self.min_split, self.min_leaf, self.leaves or 1)
            < 1
        ):
            raise ValueError(f"sizes and counts must be at least 1: {self}")
        if self.l2 < 0 or not (0 < self.row_share <= 1 and 0 < self.column_share <= 1):
            raise ValueError(
                f"l2 must not be negative, and shares must lie in (0, 1]: {self}"
            )
        if self.is_boosted and self.rate <= 0:
            raise ValueError(f"the rate must be positive, not {self.rate}")
        if self.features not in (None, "sqrt", "log2", "all"):
            raise ValueError(
                f"features must be 'sqrt', 'log2' or 'all', not {self.features!r}"
            )

    @property
    def is_boosted(self) -> bool:
        return self.rate is not None

    def terms_per_split(self, n_terms: int) -> int:
        size_fn = {"sqrt": math.sqrt, "log2": math.log2}.get(self.features, float)
        return max(1, int(size_fn(n_terms)))


def grow_trees(
    bins: np.ndarray,
    samples: Sequence[tuple[np.ndarray, np.ndarray]],
    binning: Binning,
    params: TreeParams,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Grow one tree per (row indices, sums) sample, as split indices or ``LEAF`` in level order.

    With a leaf limit, splits are selected best-first. A split cannot precede its ancestors, so its
    priority is the minimum gain on its path. This allows searching a level of all trees at once.
    """
    node = np.arange(len(samples)).repeat([len(rows) for rows, _ in samples])
    if not len(binning.splits) or not len(node):
        return [np.array([LEAF])] * len(samples)
    rows, sums = map(np.hstack, zip(*samples))
    column, first_bin, last_bin = (
        binning.splits[f] for f in ("column", "first_bin", "last_bin")
    )
    n_sampled_terms = max(1, round(params.column_share * binning.n_terms))
    term_order = rng.random((len(samples), binning.n_terms)).argsort()
    is_allowed = (term_order < n_sampled_terms)[:, binning.splits["term"]]

    bins, path_gain = bins.take(rows, 0), np.inf
    split, priority = np.empty(0, int), np.empty(0)
    tree = parent = np.arange(len(samples))
    right_sums = _compute_right_sums(bins, sums, node, len(samples), binning)
    for depth in range(1, params.depth + 1):
        level_start = len(split)
        best, gain = _find_best_splits(
            right_sums, is_allowed[tree[level_start:]], binning, params, rng
        )
        path_gain = np.minimum(gain, path_gain)
        split, priority = np.concatenate([split, best]), np.concatenate(
            [priority, path_gain]
        )
        is_selected = _select_splits_within_leaf_limit(priority, tree, params.leaves)
        is_split = is_selected[level_start:]
        split_nodes = is_split.nonzero()[0]
        if depth == params.depth or not len(split_nodes):
            break
        active = is_split[node].nonzero()[0]
        bins = bins.take(active, 0)
        sums = sums.take(active, 1)
        node = node[active]
        row_split = best[node]
        row_bin = bins[np.arange(len(node)), column[row_split]]
        pair_idx = (is_split.cumsum() - 1)[node]
        goes_right = (row_bin >= first_bin[row_split]) & (
            row_bin <= last_bin[row_split]
        )
        right_sums = _compute_child_sums(
            right_sums.take(split_nodes, 1), bins, sums, pair_idx, goes_right, binning
        )
        node = 2 * pair_idx + goes_right
        path_gain = path_gain[split_nodes].repeat(2)
        parent = np.concatenate([parent, (level_start + split_nodes).repeat(2)])
        tree = tree[parent]
    tree_nodes = (np.flatnonzero(tree == tree_idx) for tree_idx in range(len(samples)))
    return [
        _compact_tree(split[ids], is_selected[ids], ids.searchsorted(parent[ids]))
        for ids in tree_nodes
    ]


def _select_splits_within_leaf_limit(
    priority: np.ndarray, tree: np.ndarray, max_leaves: int | None
) -> np.ndarray:
    is_selected = priority > 0
    if max_leaves and len(priority) >= max_leaves:
        order = np.lexsort((-priority, tree))
        rank_in_tree = np.arange(len(order)) - tree[order].searchsorted(tree[order])
        is_selected[order[rank_in_tree >= max_leaves - 1]] = False
    return is_selected


def _compact_tree(
    split: np.ndarray, is_selected: np.ndarray, parent: np.ndarray
) -> np.ndarray:
    """Build one tree, dropping nodes below splits that were displaced by higher-priority ones."""
    position = 2 * is_selected.cumsum()[parent] - np.arange(len(parent)) % 2
    position[0] = 0
    tree = np.full(2 * is_selected.sum() + 1, LEAF)
    tree[position[is_selected]] = split[is_selected]
    return tree


def _compute_right_sums(
    bins: np.ndarray, sums: np.ndarray, node: np.ndarray, n_nodes: int, binning: Binning
) -> np.ndarray:
    """Return right-child sums by statistic, node and split, with the node total appended last."""
    n_bins = binning.starts[-1]
    n_columns = bins.shape[1]
    flat_idx = (bins + (node * n_bins)[:, None]).ravel()
    histograms = [
        np.bincount(flat_idx, stat, n_nodes * n_bins)
        for stat in sums.repeat(n_columns, 1)
    ]
    cumulative = np.concatenate(histograms).reshape(3, n_nodes, n_bins).cumsum(2)
    right_sums = cumulative.take(binning.splits["last_bin"], 2)
    right_sums -= cumulative.take(binning.splits["first_bin"] - 1, 2)
    return np.concatenate(
        [right_sums, cumulative[:, :, binning.starts[1] - 1, None]], axis=2
    )


def _compute_child_sums(
    parent_sums: np.ndarray,
    bins: np.ndarray,
    sums: np.ndarray,
    pair_idx: np.ndarray,
    goes_right: np.ndarray,
    binning: Binning,
) -> np.ndarray:
    """Compute the smaller child's sums directly and its sibling's by histogram subtraction."""
    pairs = np.arange(parent_sums.shape[1])
    right_is_smaller = 2 * np.bincount(pair_idx, goes_right) < np.bincount(pair_idx)
    rows = (goes_right == right_is_smaller[pair_idx]).nonzero()[0]
    smaller_sums = _compute_right_sums(
        bins.take(rows, 0), sums.take(rows, 1), pair_idx[rows], len(pairs), binning
    )
    child_sums = np.empty((3, 2 * len(pairs), parent_sums.shape[2]))
    child_sums[:, 2 * pairs + right_is_smaller] = smaller_sums
    child_sums[:, 2 * pairs + ~right_is_smaller] = parent_sums - smaller_sums
    return child_sums


def _find_best_splits(
    right: np.ndarray,
    is_allowed: np.ndarray,
    binning: Binning,
    params: TreeParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best allowed split and its gain, which is non-positive if none exists."""
    total = right[:, :, -1:]
    penalty = max(params.l2, _MIN_WEIGHT)
    left = total - right
    score = right[0] * right[0] / (right[1] + penalty) + left[0] * left[0] / (
        left[1] + penalty
    )
    gain = score[:, :-1] - (score[:, -1:] * (1 + _MIN_GAIN) + _MIN_GAIN)
    gain *= (np.minimum(left[2], right[2])[:, :-1] > params.min_leaf - 0.5) & is_allowed
    n_sampled_terms = params.terms_per_split(binning.n_terms)
    if n_sampled_terms < binning.n_terms:
        # Each node samples among the terms that have a split with positive gain.
        terms = binning.splits["term"]
        can_split = np.zeros((len(gain), binning.n_terms), bool)
        node_idx, split_idx = (gain > 0).nonzero()
        can_split[node_idx, terms[split_idx]] = True
        sort_keys = rng.random(can_split.shape) - can_split
        gain *= (sort_keys <= np.sort(sort_keys)[:, n_sampled_terms - 1, None])[
            :, terms
        ]
    best = gain.argmax(1)
    return best, gain[np.arange(len(best)), best] * (
        total[2, :, 0] > params.min_split - 0.5
    )
