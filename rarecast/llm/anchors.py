"""Exact Hamming-distance self-join of 64-bit fingerprints using the anchor-points algorithm.

Anchors are the codewords of a covering code: every bit string is within the covering radius of
one, its home anchor. If two strings are within the threshold, each is within radius plus threshold
of the other's home anchor. Each string is therefore replicated to all anchors in that range (probe
side, or "visitors") and compared with the strings whose home they are (build side, or "residents").
See Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce".

A selective code over all 64 bits would need tens of thousands of probes per string. The bits are
therefore split into a few blocks that share the threshold, each covered by a Hamming code.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from math import ceil, comb
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import constant
from rarecast.llm.batches import find_run_starts
from rarecast.llm.joins import Lookup, salted_tile_ids
from rarecast.operators.combining import union_by_name

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
RESIDENTS_PER_TILE = 2**11
VISITORS_PER_TILE = 2**17

_COMPARISONS_PER_SHUFFLED_ROW = 300
_SIZE_SAMPLE_STRIDE = 32
_ROWS_PER_COMPARISON = 2**17
_MAX_PENDING_LINKS = 2**19


@dataclass(frozen=True)
class BitBlock:
    """A contiguous range of fingerprint bits and its Hamming distance threshold.

    The block uses the longest Hamming code that fits; any remaining bits are unconstrained.
    """

    shift: int
    width: int
    threshold: int

    @property
    def n_checks(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def n_anchors(self) -> int:
        return 2 ** (self.width - self.n_checks)

    @property
    def reach(self) -> int:
        return COVERING_RADIUS + self.threshold

    @property
    def mean_visits(self) -> float:
        return (
            sum(comb(self.width, n) for n in range(self.reach + 1)) / 2**self.n_checks
        )

    def flips(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks to the anchors within ``reach``, nearest first."""
        masks_by_syndrome = [[] for _ in range(2**self.n_checks)]
        for n_flipped in range(self.reach + 1):
            for bits in combinations(range(self.width), n_flipped):
                syndrome = reduce(xor, map(self._syndrome_of_bit, bits), 0)
                masks_by_syndrome[syndrome].append(sum(1 << bit for bit in bits))
        return masks_by_syndrome

    def bits_of(self, fingerprint: Column) -> Column:
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )

    def syndrome_of(self, bits: Column) -> Column:
        """Return the syndrome, a bitmask of failed parity checks. It is 0 for an anchor."""
        syndrome_bits = []
        for check in range(self.n_checks):
            covered = (
                bit
                for bit in range(self.width)
                if self._syndrome_of_bit(bit) >> check & 1
            )
            parity = F.bit_count(bits.bitwiseAND(sum(1 << bit for bit in covered))) % 2
            syndrome_bits.append(parity * 2**check)
        return reduce(add, syndrome_bits)

    def _syndrome_of_bit(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 2**self.n_checks else 0


def split_into_blocks(n_blocks: int, max_distance: int) -> list[BitBlock]:
    """Split the bits so that any pair within ``max_distance`` is within some block's threshold."""
    widths = _split_evenly(FINGERPRINT_BITS, n_blocks)
    budgets = _split_evenly(max_distance + 1, n_blocks)
    return [
        BitBlock(sum(widths[:block_no]), widths[block_no], budget - 1)
        for block_no, budget in enumerate(budgets)
        if budget
    ]


def choose_optimal_blocks(n_fingerprints: int, max_distance: int) -> list[BitBlock]:
    """Choose blocks by shuffle and comparison cost. The choice does not affect the matches found.

    At distance 4, three blocks cost 32 probes and compare each fingerprint with 1 in 5,500 others.
    Above roughly 240 million fingerprints, two blocks are cheaper: 188 probes and 1 in 710,000.
    """

    def estimate_cost(blocks: list[BitBlock]) -> float:
        return sum(
            block.mean_visits
            * (_COMPARISONS_PER_SHUFFLED_ROW + n_fingerprints / block.n_anchors)
            for block in blocks
        )

    block_counts = (max(2, ceil((max_distance + 1) / budget)) for budget in (2, 3))
    return min(
        (split_into_blocks(n_blocks, max_distance) for n_blocks in block_counts),
        key=estimate_cost,
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, blocks: Sequence[BitBlock]
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints_df`` holds distinct ``fingerprint`` values. Hot anchors are salted into tiles,
    and each task reduces its pairs to a spanning forest, so cliques never emit all their pairs.
    """
    hot_anchors = Lookup.of(_find_hot_anchors(fingerprints_df, blocks))
    salt_counts = (
        F.coalesce(name, F.lit(1)) for name in ("resident_parts", "visitor_parts")
    )
    tile = F.explode(
        salted_tile_ids(F.col("fingerprint"), F.col("resides"), *salt_counts)
    )
    return (
        hot_anchors.join(_explode_to_anchors(fingerprints_df, blocks))
        .select("anchor", "resides", "fingerprint", tile.alias("tile"))
        .selectExpr("anchor ^ shiftleft(tile, 38) AS cell", "resides", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_link_within_cells, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _split_evenly(total: int, n_parts: int) -> list[int]:
    return [total // n_parts + (part < total % n_parts) for part in range(n_parts)]


def _explode_to_anchors(
    fingerprints_df: DataFrame, blocks: Sequence[BitBlock]
) -> DataFrame:
    """Per block, emit a build row for the home anchor and a probe row for each anchor in range."""

    def explode_block(block_no: int, block: BitBlock) -> DataFrame:
        masks_home_first = constant(
            [masks[:1] + masks for masks in block.flips()], "array<array<bigint>>"
        )
        bits = block.bits_of(F.col("fingerprint"))
        flips = F.posexplode_outer(F.get(masks_home_first, block.syndrome_of(bits)))
        return fingerprints_df.select(
            "fingerprint", flips.alias("flip_no", "flip")
        ).select(
            (
                bits.bitwiseXOR(F.col("flip")) + (block_no << FINGERPRINT_BITS // 2)
            ).alias("anchor"),
            (F.col("flip_no") == 0).alias("resides"),
            "fingerprint",
        )

    return union_by_name(
        explode_block(block_no, block) for block_no, block in enumerate(blocks)
    )


def _find_hot_anchors(
    fingerprints_df: DataFrame, blocks: Sequence[BitBlock]
) -> DataFrame:
    """Find skewed anchors that need multiple tiles. Sampling error only affects load balancing."""
    sample_df = fingerprints_df.filter(
        F.xxhash64("fingerprint") % _SIZE_SAMPLE_STRIDE == 0
    )
    n_build = F.count_if("resides")
    n_probe = F.count_if(~F.col("resides"))
    return (
        _explode_to_anchors(sample_df, blocks)
        .groupBy("anchor")
        .agg(
            (F.floor(n_build * _SIZE_SAMPLE_STRIDE / RESIDENTS_PER_TILE) + 1).alias(
                "resident_parts"
            ),
            (F.floor(n_probe * _SIZE_SAMPLE_STRIDE / VISITORS_PER_TILE) + 1).alias(
                "visitor_parts"
            ),
        )
        .filter("resident_parts > 1 OR visitor_parts > 1")
    )


def _link_within_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_cell(batches):
        pending = [np.empty((2, 0), np.int64)]
        n_pending = 0
        for pairs in _find_near_pairs(
            *(column.to_numpy() for column in table.columns), max_distance
        ):
            pending.append(pairs)
            n_pending += pairs.shape[1]
            if n_pending > _MAX_PENDING_LINKS:
                pending = [_build_spanning_forest(np.hstack(pending))]
                n_pending = 0
        yield pa.record_batch(
            list(_build_spanning_forest(np.hstack(pending))), names=["a", "b"]
        )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches sorted by cell into larger tables without splitting any cell."""
    buffered, n_new_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= _ROWS_PER_COMPARISON:
            table = pa.Table.from_batches(buffered)
            last_cell_start = find_run_starts(table["cell"].to_numpy())[-1]
            yield table[:last_cell_start]
            buffered = table[last_cell_start:].to_batches()
            n_new_rows = 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_near_pairs(
    cell: np.ndarray, is_build: np.ndarray, fingerprint: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield near pairs; step ``i`` compares every probe row with build row ``i`` of its cell."""
    build_side = fingerprint[is_build]
    probe_side = fingerprint[~is_build]
    cursor, end = (
        np.searchsorted(cell[is_build], cell[~is_build], s) for s in ("left", "right")
    )
    while (is_active := cursor < end).any():
        if not is_active.all():
            probe_side = probe_side[is_active]
            cursor = cursor[is_active]
            end = end[is_active]
        candidates = build_side[cursor]
        distance = np.bitwise_count((candidates ^ probe_side).view(np.uint64))
        is_match = (distance <= max_distance) & (candidates < probe_side)
        yield np.stack([candidates[is_match], probe_side[is_match]])
        cursor += 1


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to one edge from each non-root node to the minimum node of its component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[root]])[:, root != np.arange(len(nodes))]
