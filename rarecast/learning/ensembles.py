"""Fitting many forests and boosted ensembles in the same few passes over the rows.

Searching all rows for the splits of every level of every tree takes thousands of passes. Here the
shards take turns: one of them chooses the shapes of a model's next few dozen trees, as stochastic
boosting does on a subsample. In the next pass every shard sends all its rows through those trees,
and the sums over all rows set the leaves' values and enforce the limits on their sizes. Every fold
and every learner advances in each pass, so 400 trees take nine passes, however many models grow.
"""

import math
import pickle
import time
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarecast.functions.matrices import iter_rows
from rarecast.learning.binning import Binning
from rarecast.learning.groves import TreeBatch, prune_splits
from rarecast.learning.growing import TreeParams
from rarecast.learning.shards import (
    SHARD_FIELDS,
    TrainingJob,
    Shard,
    ShardedDataset,
    compute_leaf_values,
)
from rarecast.sources.scratch import scratch_checkpoint

# A model's trees are grown in this many turns, unless a turn would then leave these bounds.
NUM_ROUNDS = 8
MIN_TREES_PER_TURN, MAX_TREES_PER_TURN = 20, 100

_TOLERANCE = 1e-8
_EXTRAPOLATED_PASSES = 16
_PASS_FIELDS = f"{SHARD_FIELDS}, model_no bigint, sums array<double>, grown binary"

_JobsByModel = Mapping[int, TrainingJob]


@dataclass
class EnsembleState:
    """A model that is being fitted, with its finished trees and the seconds that tasks spent."""

    fit_no: int
    rule: TreeParams
    class_weights: Sequence[float]
    first_grower: int = 0
    groves: list[TreeBatch] = field(default_factory=list)
    unmeasured: np.ndarray | None = None
    task_seconds: float = 0.0

    def n_trees_in(self, turn: int) -> int:
        each = min(
            max(math.ceil(self.rule.trees / NUM_ROUNDS), MIN_TREES_PER_TURN),
            MAX_TREES_PER_TURN,
        )
        return min(max(self.rule.trees - turn * each, 0), each)


def fit_ensembles(
    shards: ShardedDataset, ensembles: Sequence[EnsembleState], seed: int, exact: bool
) -> None:
    """Grow all trees of the ensembles.

    Within a pass, a shard cannot know what the others find, so it advances from tree to tree by its
    own Newton steps. With ``exact``, further passes correct that until every boosted leaf holds the
    step over all rows that follows from the final values of all earlier trees.
    """
    with ExitStack() as stored:
        for turn in count():
            jobs = _plan_jobs(ensembles, turn, seed, shards.n_shards)
            if not jobs:
                return
            # The shards of the previous pass are removed as soon as the new ones are safe.
            with stored.pop_all():
                results = stored.enter_context(
                    scratch_checkpoint(_run_pass(shards, jobs))
                )
            shards = replace(shards, table=results.where("model_no IS NULL"))
            for model_no, (sums, grown) in _totals(results).items():
                own = ensembles[model_no]
                own.task_seconds += sums[-1]
                if own.unmeasured is not None:
                    grove = _finalize_trees(own.unmeasured, sums, own.rule)
                    if exact and own.rule.is_boosted:
                        grove = _refine_leaf_values(
                            grove, model_no, jobs[model_no], shards
                        )
                    own.groves.append(grove)
                own.unmeasured = grown


def _plan_jobs(
    ensembles: Sequence[EnsembleState], turn: int, seed: int, n_shards: int
) -> _JobsByModel:
    """The work of each model that is not finished yet, by its number."""
    return {
        model_no: TrainingJob(
            own.fit_no,
            own.rule,
            own.class_weights,
            seed=(seed % 2**64, turn),
            finished=own.groves[-1] if own.groves and own.rule.is_boosted else None,
            measure=own.unmeasured,
            n_new=own.n_trees_in(turn),
            grower=(turn + own.first_grower) % n_shards,
        )
        for model_no, own in enumerate(ensembles)
        if own.n_trees_in(turn) or own.unmeasured is not None
    }


def _finalize_trees(
    splits: np.ndarray, totals: np.ndarray, rule: TreeParams, **limit: float
) -> TreeBatch:
    splits, sums = prune_splits(
        splits, _quantize_sums(totals[:-1]).reshape(3, *splits.shape), rule
    )
    return TreeBatch(
        splits,
        compute_leaf_values(sums, rule, **limit),
        sums[2].round().astype(np.int64),
    )


def _refine_leaf_values(
    grove: TreeBatch, model_no: int, job: TrainingJob, shards: ShardedDataset
) -> TreeBatch:
    """Measure again until the values that come out are those that were assumed.

    The first passes assume values extrapolated from all passes before them. Should that not
    suffice, each further one assumes the latest values, which makes at least one more tree exact.
    """
    assumed, outcomes, errors = grove.values, [], []
    for pass_no in range(_EXTRAPOLATED_PASSES + len(grove.splits)):
        again = replace(
            job, finished=None, measure=grove.splits, assumed=assumed, n_new=0
        )
        sums, _ = _totals(_run_pass(shards, {model_no: again}, keep_shards=False))[
            model_no
        ]
        grove = _finalize_trees(grove.splits, sums, job.rule, max_step=np.inf)
        outcomes.append(grove.values)
        errors.append((grove.values - assumed).ravel())
        if np.abs(errors[-1]).max() < _TOLERANCE:
            break
        assumed = grove.values
        if 0 < pass_no < _EXTRAPOLATED_PASSES:
            # Anderson acceleration: the mixture of the passes whose errors cancel best.
            shares = np.linalg.lstsq(np.diff(errors, axis=0).T, errors[-1])[0]
            assumed = assumed - np.tensordot(shares, np.diff(outcomes, axis=0), 1)
    return grove


def _run_pass(
    shards: ShardedDataset, jobs: _JobsByModel, keep_shards: bool = True
) -> DataFrame:
    """The shards with their new margins, and per task and model what was measured and grown."""
    fields = StructType.fromDDL(_PASS_FIELDS)
    schema = to_arrow_schema(fields)
    work = partial(_process_partition, jobs, shards.binnings, schema, keep_shards)
    return shards.table.mapInArrow(work, fields)


def _process_partition(
    jobs: _JobsByModel,
    binnings: Sequence[Binning],
    schema: pa.Schema,
    keep_shards: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals, grown = defaultdict(float), {}
    for stored in iter_rows(batches):
        shard = Shard(stored, binnings[stored["fit_no"]])
        earlier = pickle.loads(stored["margins"]) if stored["margins"] else {}
        margins = {}
        for model_no, job in jobs.items():
            if job.fit_no != stored["fit_no"]:
                continue
            started = time.thread_time()
            margins[model_no] = earlier.get(model_no, np.zeros(len(shard.labels)))
            sums, trees = shard.work(job, margins[model_no])
            if trees is not None:
                grown[model_no] = pickle.dumps(trees)
            totals[model_no] += np.append(
                _quantize_sums(sums), time.thread_time() - started
            )
        if keep_shards:
            yield pa.RecordBatch.from_pylist(
                [{**stored, "margins": pickle.dumps(margins)}], schema
            )
    for model_no, sums in totals.items():
        result = {"model_no": model_no, "sums": sums, "grown": grown.get(model_no)}
        yield pa.RecordBatch.from_pylist([result], schema)


def _quantize_sums(sums: np.ndarray) -> np.ndarray:
    """Rounding the parts and their total undoes the effect of the order in which tasks finish."""
    return np.rint(sums * 2**28) / 2**28


def _totals(results: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray | None]]:
    """Per model, its sums over all rows with the seconds last, and its new trees."""
    total = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    by_model = (
        results.where("model_no IS NOT NULL")
        .groupBy("model_no")
        .agg(total, F.max("grown"))
    )
    return {
        model_no.as_py(): (
            sums.values.to_numpy(),
            grown.as_py() and pickle.loads(grown.as_py()),
        )
        for model_no, sums, grown in zip(*by_model.toArrow().columns)
    }
