"""Random partitioning of training rows into bounded-size shards, and per-shard training logic."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.draws import random_int_below
from rarecast.functions.matrices import to_matrix
from rarecast.learning.binning import Binning
from rarecast.learning.groves import TreeBatch, BitsetRouter, to_padded_matrix
from rarecast.learning.growing import LEAF, TreeParams, grow_trees
from rarecast.sources.scratch import checkpoint

# Each tree's structure is learned on one shard, so this also bounds tree size in a random forest.
MAX_SHARD_ROWS = 2**16

# Boosting finds splits on a gradient-based sample of the shard, with this fraction and minimum size.
SPLIT_SAMPLE_FRACTION = 1 / 12
MIN_SPLIT_SAMPLE = 2**10

# Cap on a leaf's log-odds update before the learning rate, unless exact values are required.
MAX_STEP = 4.0

SHARD_FIELDS = (
    "fit_no bigint, shard_no bigint, bins binary, labels binary, margins binary"
)

_MAX_TREES_PER_BATCH = 6
_MAX_RATE_PER_BATCH = 0.15
_FEW_SHARDS_THRESHOLD = 3
_MIN_SHARD_ROWS = 2**10
_MAX_SHARDS_PER_TASK = 32


@dataclass(frozen=True)
class ShardedDataset:
    """A checkpointed ``table`` with one row per shard and ``n_shards`` shards per fit."""

    table: DataFrame
    n_shards: int
    binnings: Sequence[Binning]


@dataclass(frozen=True)
class TrainingJob:
    """The work for one model in a single training pass.

    A shard applies the ``finished`` trees, computes leaf sums for the trees in ``measure``, and
    grows new trees. While computing leaf sums, it updates its margins with the ``assumed`` leaf
    values if given, or with its local Newton steps otherwise.
    """

    fit_no: int
    rule: TreeParams
    class_weights: Sequence[float]
    seed: tuple[int, ...]
    finished: TreeBatch | None = None
    measure: np.ndarray | None = None
    assumed: np.ndarray | None = None
    n_new: int = 0
    grower: int = 0


def build_shards(
    rows: DataFrame, binnings: Sequence[Binning], n_rows: int
) -> ShardedDataset:
    """Bin and randomly shard encoded rows in one shuffle. Each fit has up to ``n_rows`` rows."""
    n_shards = max(
        math.ceil(n_rows / MAX_SHARD_ROWS),
        min(_FEW_SHARDS_THRESHOLD, n_rows // _MIN_SHARD_ROWS),
    )
    total_shards = n_shards * len(binnings)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    shards_per_task = min(math.ceil(total_shards / (4 * n_cores)), _MAX_SHARDS_PER_TASK)
    n_tasks = math.ceil(total_shards / shards_per_task)

    def to_bins(fit_nos: pa.Array, vectors: pa.Array) -> pa.Array:
        binned = np.empty(len(vectors), object)
        fit_nos = fit_nos.to_numpy()
        for fit_no in np.unique(fit_nos):
            fit_bins = binnings[fit_no].bins_of(
                to_matrix(vectors.filter(fit_nos == fit_no))
            )
            binned[fit_nos == fit_no] = np.fromiter(map(bytes, fit_bins), object)
        return pa.array(binned, pa.binary())

    def pack_shard(group: pa.Table) -> pa.Table:
        sorted_rows = group.sort_by(
            [(name, "ascending") for name in ("key", "label", "bins")]
        )
        shard = group.select(["fit_no", "shard_no"])[:1].to_pylist()[0]
        shard["bins"] = b"".join(sorted_rows["bins"].to_pylist())
        shard["labels"] = sorted_rows["label"].to_numpy().astype(np.uint8).tobytes()
        return pa.Table.from_pylist([{**shard, "margins": b""}])

    bins = F.arrow_udf(to_bins, "binary")("fit_no", "features").alias("bins")
    # Adjacent shards grow trees for different models in the same pass, so spread them across tasks.
    grouped = (
        rows.select("fit_no", "key", "label", bins)
        .withColumn("shard_no", F.expr(random_int_below(n_shards, 0, "shard", "key")))
        .withColumn(
            "task_no", F.expr(f"int((fit_no * {n_shards}L + shard_no) % {n_tasks})")
        )
        .repartitionById(n_tasks, "task_no")
        .groupBy("task_no", "fit_no", "shard_no")
    )
    return ShardedDataset(
        checkpoint(grouped.applyInArrow(pack_shard, SHARD_FIELDS)), n_shards, binnings
    )


def compute_leaf_values(
    sums: np.ndarray, rule: TreeParams, max_step: float = MAX_STEP
) -> np.ndarray:
    """Return positive-class fractions (forest) or clipped Newton steps times ``rate`` (boosting)."""
    steps = sums[0] / np.maximum(sums[1] + rule.l2, 1e-12)
    return rule.rate * steps.clip(-max_step, max_step) if rule.is_boosted else steps


class Shard:
    """The rows of one shard, deserialised inside a task."""

    def __init__(self, record: dict, binning: Binning) -> None:
        self._number = record["shard_no"]
        self._binning = binning
        self.labels = np.frombuffer(record["labels"], np.uint8)
        self._bins = np.frombuffer(record["bins"], binning.dtype).reshape(
            len(self.labels), -1
        )
        self._router = BitsetRouter(self._bins, binning)

    def work(
        self, job: TrainingJob, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Update ``margins`` in place; return leaf sums by tree and any trees this shard grew."""
        rule = job.rule
        rng = np.random.default_rng([*job.seed, self._number])
        if job.finished:
            margins += self._router.total(job.finished)
        # Single precision is twice as fast and sufficient when the shard uses its local steps.
        local_margins = margins.astype(
            np.float32 if job.assumed is None else np.float64
        )
        row_sums = self._row_sums(local_margins, job, rng)
        leaf_sums, new_trees = np.empty(0), []
        if job.measure is not None and not rule.is_boosted:
            leaf_sums = self._forest_sums(job, rng)
        elif job.measure is not None:
            leaf_sums = np.empty((3, *job.measure.shape))
            for tree_idx, leaf_ids in enumerate(self._router.leaves(job.measure)):
                tree_sums = leaf_sums[:, tree_idx]
                tree_sums[:] = [
                    np.bincount(leaf_ids, stat, tree_sums.shape[1])
                    for stat in next(row_sums)
                ]
                values = (
                    compute_leaf_values(tree_sums, rule)
                    if job.assumed is None
                    else job.assumed[tree_idx]
                )
                local_margins += values.astype(local_margins.dtype).take(leaf_ids)
        while job.grower == self._number and len(new_trees) < job.n_new:
            new_trees += self._grow_few(
                job.n_new - len(new_trees), local_margins, row_sums, rule, rng
            )
        return leaf_sums, (
            to_padded_matrix(new_trees, LEAF, np.int32) if new_trees else None
        )

    def _forest_sums(self, job: TrainingJob, rng: np.random.Generator) -> np.ndarray:
        """Compute leaf sums by counting, as rows with equal class and bootstrap count sum alike."""
        leaf_sums = np.empty((3, *job.measure.shape))
        n_nodes = job.measure.shape[1]
        weights = np.array(job.class_weights, np.float32)[:, None]
        class_offsets = self.labels.astype(np.intp) * n_nodes
        for tree_idx, leaf_ids in enumerate(self._router.leaves(job.measure)):
            flat_idx = self._bootstrap(rng)
            repeats = np.arange(flat_idx.max() + 1.0)
            flat_idx *= 2 * n_nodes
            flat_idx += class_offsets
            flat_idx += leaf_ids
            counts = np.bincount(
                flat_idx, minlength=len(repeats) * 2 * n_nodes
            ).reshape(len(repeats), -1)
            class_sums = weights * (repeats @ counts).reshape(2, n_nodes)
            leaf_sums[:, tree_idx] = (
                class_sums[1],
                class_sums.sum(0),
                counts[1:].reshape(-1, n_nodes).sum(0),
            )
        return leaf_sums

    def _bootstrap(self, rng: np.random.Generator) -> np.ndarray:
        """Draw Poisson bootstrap counts, which do not require access to the full dataset."""
        return rng.poisson(size=len(self.labels))

    def _grow_few(
        self,
        max_trees: int,
        local_margins: np.ndarray,
        row_sums: Iterator[Sequence[np.ndarray]],
        rule: TreeParams,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Grow a batch of trees. Boosted trees share gradients, so the learning rate limits it."""
        n_trees = min(max_trees, _MAX_TREES_PER_BATCH)
        if not rule.is_boosted:
            samples = list(map(_select_in_bag_rows, islice(row_sums, n_trees)))
            return grow_trees(self._bins, samples, self._binning, rule, rng)
        n_trees, sums = max(
            1, min(n_trees, int(_MAX_RATE_PER_BATCH / rule.rate))
        ), next(row_sums)
        samples = [_sample_by_gradient(sums, rng) for _ in range(n_trees)]
        trees = grow_trees(self._bins, samples, self._binning, rule, rng)
        for leaf_ids in self._router.leaves(to_padded_matrix(trees, LEAF, np.int32)):
            values = compute_leaf_values(
                [np.bincount(leaf_ids, stat) for stat in next(row_sums)[:2]], rule
            )
            local_margins += values.astype(local_margins.dtype)[leaf_ids]
        return trees

    def _row_sums(
        self, margins: np.ndarray, job: TrainingJob, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per-row targets, weights and counts for each tree, using the current margins."""
        labels = self.labels.astype(margins.dtype)
        weights = np.array(job.class_weights, margins.dtype)[self.labels]
        while not job.rule.is_boosted:
            draws = self._bootstrap(rng)
            yield weights * labels * draws, weights * draws, np.minimum(draws, 1.0)
        # Each tree subsamples rows using a random window of one precomputed array of draws.
        draws = (rng.random(2 * len(labels)) < job.rule.row_share).astype(margins.dtype)
        while True:
            counts = draws[rng.integers(len(labels)) :][: len(labels)]
            odds = np.exp(margins.clip(-40, 40))
            bag_weights = weights * counts
            neg_probs = 1 / (1 + odds)
            probs = odds * neg_probs
            yield bag_weights * (
                labels - probs
            ), bag_weights * probs * neg_probs, counts


def _select_in_bag_rows(sums: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    indices = sums[2].nonzero()[0]
    return indices, np.array([stat[indices] for stat in sums], float)


def _sample_by_gradient(
    sums: Sequence[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample rows in proportion to their absolute gradient, with inverse probability weighting.

    Rows with large gradients are always included.
    """
    sample_size = max(MIN_SPLIT_SAMPLE, int(SPLIT_SAMPLE_FRACTION * len(sums[0])))
    cumulative = np.abs(sums[0]).cumsum(dtype=float)
    if len(cumulative) <= sample_size or not cumulative[-1]:
        return _select_in_bag_rows(sums)
    stride = cumulative[-1] / sample_size
    draws = cumulative.searchsorted(
        (np.arange(sample_size) + rng.uniform(0.001, 0.999)) * stride
    )
    indices = draws[np.diff(draws, prepend=-1) > 0]
    sampled_sums = np.array([stat[indices] for stat in sums], float)
    return indices, sampled_sums / np.minimum(np.abs(sampled_sums[0]) / stride, 1)
