"""Precomputed lookup tables for scoring ensembles of shallow trees with a few lookups per row.

A leaf is a rectangular region over the columns tested on its path. Leaves that test the same
columns are summed into one table indexed by those columns' bins, regardless of their tree. Rows
that reach the same leaves still get exactly equal totals.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rarecast.learning.binning import Binning
from rarecast.learning.groves import TreeBatch
from rarecast.learning.growing import LEAF

_MAX_NODES = 15

# Column sets share a table up to _SHARED_CELLS. Every task gets a copy of all tables, so their
# total size is capped at _MAX_CELLS.
_SHARED_CELLS, _MAX_CELLS = 2**15, 2**22


class LeafTable(NamedTuple):
    """A lookup table of summed leaf ``values``, with one bin axis for each of the ``columns``."""

    columns: tuple[int, ...]
    values: np.ndarray


def build_leaf_tables(
    tree_batches: Sequence[TreeBatch], binning: Binning
) -> list[LeafTable] | None:
    """Convert trees to lookup tables, or return None if the tables are too large or too many."""
    if not len(binning.splits) or any(
        batch.splits.shape[1] > _MAX_NODES for batch in tree_batches
    ):
        return None
    n_bins = np.diff(binning.starts).tolist()
    leaves = [
        leaf for batch in tree_batches for leaf in _iter_leaf_regions(batch, binning)
    ]
    table_keys = _assign_table_columns(
        {tuple(sorted(region)) for region, _ in leaves}, n_bins
    )
    shapes = {
        key: [n_bins[column] for column in key]
        for key in sorted(set(table_keys.values()))
    }
    n_trees = sum(len(batch.splits) for batch in tree_batches)
    if 2 * len(shapes) > n_trees or sum(map(math.prod, shapes.values())) > _MAX_CELLS:
        return None
    tables = {key: np.zeros(shape) for key, shape in shapes.items()}
    for region, value in leaves:
        key = table_keys[tuple(sorted(region))]
        tables[key][
            np.ix_(*(region.get(column, range(n_bins[column])) for column in key))
        ] += value
    return [LeafTable(*table) for table in tables.items()]


def sum_leaf_tables(
    tables: Sequence[LeafTable], bins: np.ndarray, binning: Binning
) -> np.ndarray:
    """Return the sum of leaf values for each binned row."""
    local_bins = np.ascontiguousarray((bins - binning.starts[:-1]).T, np.int32)
    total = np.zeros(len(bins))
    for columns, values in tables:
        flat_idx = local_bins[columns[0]]
        for column, size in zip(columns[1:], values.shape[1:]):
            flat_idx = flat_idx * size + local_bins[column]
        total += values.take(flat_idx)
    return total


def _iter_leaf_regions(
    tree_batch: TreeBatch, binning: Binning
) -> Iterator[tuple[dict[int, np.ndarray], float]]:
    """Yield each leaf's region (a bin mask per tested column) and its value."""
    starts = binning.starts
    conditions = binning.splits[["column", "first_bin", "last_bin"]].tolist()
    for splits, values in zip(tree_batch.splits.tolist(), tree_batch.values.tolist()):
        regions = [{}]
        for region, split_idx, value in zip(regions, splits, values):
            if split_idx == LEAF:
                yield region or {0: np.ones(starts[1], bool)}, value
                continue
            column, first_bin, last_bin = conditions[split_idx]
            column_bins = np.arange(starts[column], starts[column + 1])
            is_right = (column_bins >= first_bin) & (column_bins <= last_bin)
            for mask in (~is_right, is_right):
                regions.append({**region, column: mask & region.get(column, True)})


def _assign_table_columns(
    column_sets: set[tuple[int, ...]], n_bins: Sequence[int]
) -> dict[tuple, tuple[int, ...]]:
    """Map each set of tested columns to the columns of the table that stores its leaves."""

    def count_cells(columns: set[int]) -> int:
        return math.prod(n_bins[column] for column in columns)

    groups, group_by_columns = [], {}
    for columns in sorted(column_sets, key=lambda cols: (-count_cells({*cols}), cols)):
        for group in groups:
            if count_cells(group.union(columns)) <= max(
                count_cells(group), _SHARED_CELLS
            ):
                break
        else:
            groups.append(group := set())
        group.update(columns)
        group_by_columns[columns] = group
    return {
        columns: tuple(sorted(group)) for columns, group in group_by_columns.items()
    }
