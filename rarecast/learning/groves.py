"""Array representation of tree batches and vectorised routing of rows to their leaves."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rarecast.learning.binning import Binning
from rarecast.learning.growing import LEAF, TreeParams

_WORDS_PER_STEP = 2**19

# Trees with more nodes than this use bitsets only for their top splits.
_MAX_BIT_SET_NODES = 511
_MAX_TOP_SPLITS = 31
_TRAVERSALS_PER_STEP = 2**16
_LEVELS_PER_STRIDE = 3

# At or above these sizes, bitset operations outweigh the per-node overhead of depth-first routing.
_MIN_DEPTH_FIRST_ROWS = 2**15
_MIN_DEPTH_FIRST_NODES = 2**7

# Fraction of rows probed at each end of a bitset to check if a node is dense enough for bitsets.
_PROBE_FRACTION = 1 / 512


class TreeBatch(NamedTuple):
    """Splits, leaf values and training row counts, as matrices indexed by tree and node.

    Nodes are stored in level order, so the children of the k-th split are nodes 2k - 1 and 2k.
    """

    splits: np.ndarray
    values: np.ndarray
    n_rows: np.ndarray

    @property
    def n_bytes(self) -> int:
        return sum(matrix.nbytes for matrix in self)


def to_padded_matrix(
    trees: Sequence[Sequence], padding: float, dtype: type
) -> np.ndarray:
    """Stack per-tree node lists into a matrix, padding the shorter ones."""
    matrix = np.full((len(trees), max(map(len, trees))), padding, dtype)
    for row, tree in zip(matrix, trees):
        row[: len(tree)] = tree
    return matrix


def prune_splits(
    splits: np.ndarray, leaf_sums: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate leaf sums bottom-up and prune splits that violate ``min_split`` or ``min_leaf``."""
    sums = leaf_sums.copy()
    levels = list(_iter_levels(splits))
    for tree, node, left in reversed(levels):
        sums[:, tree, node] = sums[:, tree, left] + sums[:, tree, left + 1]
    splits, n_rows, is_removed = (
        splits.copy(),
        sums[2].round(),
        np.zeros(splits.shape, bool),
    )
    for tree, node, left in levels:
        is_pruned = is_removed[tree, node] | (n_rows[tree, node] < params.min_split)
        is_pruned |= (
            np.minimum(n_rows[tree, left], n_rows[tree, left + 1]) < params.min_leaf
        )
        is_removed[tree, left] = is_removed[tree, left + 1] = is_pruned
        splits[tree[is_pruned], node[is_pruned]] = LEAF
    order = is_removed.argsort(kind="stable")
    return np.take_along_axis(splits, order, 1), np.take_along_axis(
        sums * ~is_removed, order[None], 2
    )


class BitsetRouter:
    """Routes binned rows through trees with one bitset per split, 64 rows per machine word.

    A bitset operation costs the same regardless of how few rows reach the node. The lower levels
    of large trees therefore use per-row traversal, whose cost depends only on path length.
    """

    def __init__(self, bins: np.ndarray, binning: Binning) -> None:
        self._n_rows = len(bins)
        self._splits = binning.splits
        self._columns = np.pad(bins, ((0, -len(bins) % 64), (0, 0))).T.copy()
        # The last bitset is the sentinel for leaves and stays empty.
        self._goes_right = np.zeros(
            (len(self._splits) + 1, -(-len(bins) // 64)), np.uint64
        )
        self._is_ready = np.append(np.zeros(len(self._splits), bool), True)
        self._as_integers: dict[int, int] = {}

    def leaves(self, splits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one array per tree."""
        return (leaf_ids.astype(np.intp, copy=False) for leaf_ids in self._ends(splits))

    def total(self, tree_batch: TreeBatch) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row."""
        total = np.zeros(self._n_rows)
        for values, leaf_ids in zip(tree_batch.values, self.leaves(tree_batch.splits)):
            total += values.take(leaf_ids)
        return total

    def _ends(self, splits: np.ndarray) -> Iterator[np.ndarray]:
        for split_idx in set(splits[~self._is_ready[splits]].tolist()):
            _, column, first_bin, last_bin, _ = self._splits[split_idx].tolist()
            is_right = (self._columns[column] >= first_bin) & (
                self._columns[column] <= last_bin
            )
            self._goes_right[split_idx] = np.packbits(is_right).view(np.uint64)
            self._as_integers[split_idx] = int.from_bytes(
                self._goes_right[split_idx].tobytes()
            )
            self._is_ready[split_idx] = True
        n_nodes = splits.shape[1]
        n_words = self._goes_right.shape[1]
        if self._n_rows >= _MIN_DEPTH_FIRST_ROWS and n_nodes >= _MIN_DEPTH_FIRST_NODES:
            route, batch_size = self._depth_first, 1
        elif n_nodes <= _MAX_BIT_SET_NODES:
            route = self._leaves_of_few
            batch_size = max(1, _WORDS_PER_STEP // (n_nodes * n_words))
        else:
            route = self._walk
            batch_size = max(1, _TRAVERSALS_PER_STEP // (64 * n_words))
        for start in range(0, len(splits), batch_size):
            yield from route(splits[start : start + batch_size])[:, : self._n_rows]

    def _depth_first(self, splits: np.ndarray) -> np.ndarray:
        """Route one tree depth-first, holding only one path's bitsets so they stay in CPU cache.

        Terminal nodes are numbered left to right in Gray code, so moving to the next one flips a
        single bit for all rows that end further right. Nodes reached by few rows fall back to
        per-row traversal.
        """
        tree = splits[0].tolist()
        right_children = (2 * (splits[0] != LEAF).cumsum()).tolist()
        bitsets = self._as_integers
        width = self._columns.shape[1]
        n_probes = (
            int(width * _PROBE_FRACTION) if len(tree) > _MAX_BIT_SET_NODES else width
        )
        low_probe_mask = (1 << n_probes) - 1
        high_probe_offset = width - n_probes
        stack = [(0, (1 << width) - 1, 0)]
        terminals = []
        bit_planes = [0] * len(tree).bit_length()
        while stack:
            node, row_mask, pending_mask = stack.pop()
            while tree[node] != LEAF and (
                row_mask.bit_length() > high_probe_offset or row_mask & low_probe_mask
            ):
                right_mask = row_mask & bitsets[tree[node]]
                node = right_children[node] - 1
                if right_mask:
                    stack.append((node + 1, right_mask, pending_mask))
                    pending_mask ^= right_mask
                    if tree[node] != LEAF:
                        row_mask ^= right_mask
            terminals.append(node)
            bit_planes[
                (len(terminals) & -len(terminals)).bit_length() - 1
            ] ^= pending_mask
        node_ids = _decode_node_ids(bit_planes, terminals, width)[None]
        return (
            node_ids
            if (splits[0, terminals] == LEAF).all()
            else self._walk_on(splits, node_ids)
        )

    def _walk(self, splits: np.ndarray) -> np.ndarray:
        is_top = (splits != LEAF).cumsum(axis=1) <= _MAX_TOP_SPLITS
        top_splits = np.where(is_top, splits, LEAF)[:, : 2 * _MAX_TOP_SPLITS + 1]
        return self._walk_on(splits, self._leaves_of_few(top_splits))

    def _walk_on(self, splits: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
        is_split = splits != LEAF
        tree_ids = np.arange(len(splits))[:, None]
        n_splits = is_split.cumsum(axis=1)
        roots = tree_ids * splits.shape[1]
        # A leaf is its own left child, so extra steps are no-ops for rows already at a leaf.
        left_children = (
            np.where(is_split, 2 * n_splits - 1, np.arange(splits.shape[1])) + roots
        )
        bitsets = self._goes_right.view(np.uint8)
        # Row indices run consecutively across trees; each node's bitset offset corrects for this.
        offsets = (splits % len(bitsets) - tree_ids) * bitsets.shape[1]
        is_split, left_children, offsets, bitsets = map(
            np.ravel, (is_split, left_children, offsets, bitsets)
        )
        node_ids = (start_nodes + roots).ravel()
        active = is_split.take(node_ids).nonzero()[0]
        while len(active):
            nodes = node_ids[active]
            byte = active >> 3
            bit = 128 >> (active.astype(np.uint8) & 7)
            for _ in range(_LEVELS_PER_STRIDE):
                positions = offsets[nodes]
                positions += byte
                nodes = left_children[nodes]
                nodes += (bitsets[positions] & bit) != 0
            node_ids[active] = nodes
            active = active[is_split[nodes].nonzero()[0]]
        return node_ids.reshape(len(splits), -1) - roots

    def _leaves_of_few(self, splits: np.ndarray) -> np.ndarray:
        n_words = self._goes_right.shape[1]
        flat_splits = splits.ravel()
        nodes = np.arange(0, splits.size, splits.shape[1])
        left_children = (
            2 * (splits != LEAF).cumsum(axis=1) + (nodes - 1)[:, None]
        ).ravel()
        leaf_masks = np.zeros((splits.size, n_words), np.uint64)
        masks = np.full((len(nodes), n_words), ~np.uint64(0))
        while len(nodes):
            is_leaf = flat_splits[nodes] == LEAF
            leaf_idx = is_leaf.nonzero()[0]
            inner_idx = (~is_leaf).nonzero()[0]
            leaf_masks[nodes[leaf_idx]] = masks.take(leaf_idx, 0)
            nodes = nodes[inner_idx]
            masks = masks.take(np.concatenate([inner_idx, inner_idx]), 0)
            left = masks[: len(nodes)]
            right = masks[len(nodes) :]
            right &= self._goes_right.take(flat_splits[nodes], 0)
            left ^= right
            nodes = np.concatenate([left_children[nodes], left_children[nodes] + 1])
        leaf_masks = leaf_masks.reshape(*splits.shape, n_words)
        # Decode leaf indices bit by bit: 1 if the row is in the upper half of the remaining nodes.
        leaf_ids = np.zeros(
            (len(splits), 64 * n_words), np.min_scalar_type(splits.shape[1])
        )
        for bit in reversed(range((splits.shape[1] - 1).bit_length())):
            leaf_masks, upper = leaf_masks[:, : 2**bit], leaf_masks[:, 2**bit :]
            leaf_ids += leaf_ids
            leaf_ids += np.unpackbits(
                np.bitwise_or.reduce(upper, axis=1).view(np.uint8), axis=1
            )
            leaf_masks[:, : upper.shape[1]] |= upper
        return leaf_ids


def _decode_node_ids(
    bit_planes: Sequence[int], nodes: Sequence[int], n_rows: int
) -> np.ndarray:
    """Decode each row's node from the bit planes of its Gray-coded position in ``nodes``."""
    positions = np.arange(len(nodes))
    n_bits = (len(nodes) - 1).bit_length()
    codes = np.zeros(n_rows, np.min_scalar_type(2**n_bits - 1))
    for plane in reversed(bit_planes[:n_bits]):
        codes += codes
        codes += np.unpackbits(np.frombuffer(plane.to_bytes(n_rows // 8), np.uint8))
    node_by_code = np.zeros(2**n_bits, np.intp)
    node_by_code[positions ^ (positions >> 1)] = nodes
    return node_by_code.take(codes)


def _iter_levels(
    splits: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the tree, node and left child indices of the splits at each level, top-down."""
    is_split = splits != LEAF
    left_children = (2 * is_split.cumsum(axis=1) - 1) * is_split
    tree = np.arange(len(splits))
    node = np.zeros(len(splits), int)
    while len(inner_idx := (left := left_children[tree, node]).nonzero()[0]):
        tree, left = tree[inner_idx], left[inner_idx]
        yield tree, node[inner_idx], left
        tree = np.concatenate([tree, tree])
        node = np.concatenate([left, left + 1])
