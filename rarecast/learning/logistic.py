"""Fit many L2-regularised logistic regressions in a few shared passes over the data.

Each model minimises ``c`` times the weighted sum of log losses plus half the squared coefficients;
the intercept is not penalised. Spark ML fits one model at a time in about a hundred passes, so five
folds with thirty values of ``c`` would scan the data about 15,000 times. Here one aggregation
computes the gradients and Hessians of all models, and Newton's method needs about ten aggregations.
Hessian size is quadratic in the number of features, so Spark ML's L-BFGS can be selected for very
wide encodings. The solver is never switched automatically.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import median

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.concurrency import parallel_map
from rarecast.functions.matrices import to_matrix, iter_rows
from rarecast.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

NEWTON, LBFGS = "newton", "lbfgs"
MAX_ITERATIONS = 2000
MAX_NEWTON_WIDTH = 1024

# A fit converges once a step's predicted relative decrease in the objective is below this.
_TOLERANCE = 1e-9

# With more values of c than this, warm-start from the median's solution to halve the iterations.
_FEW_STRENGTHS_THRESHOLD = 10

# Block slices are sized to stay in CPU cache while all models of a fit process them.
_SLICE_BYTES = 2**18
_BLOCK_BYTES = 2**22
_BYTES_PER_TASK = 2**28
_BLOCK_FIELDS = "fit_no bigint, n_bytes bigint, packed binary"


def validate_solver(solver: str) -> None:
    """Raise ``ValueError`` if the solver is not supported."""
    if solver not in (NEWTON, LBFGS):
        raise ValueError(f"unknown solver {solver!r}; choose {NEWTON!r} or {LBFGS!r}")


@dataclass
class _NewtonState:
    """Optimiser state for one model. ``position`` holds the coefficients, intercept last."""

    fit_no: int
    c: float
    position: np.ndarray
    step: np.ndarray | float = 0.0
    objective: float = math.inf
    finished: bool = False

    def advance(self, sums: np.ndarray) -> None:
        """Accept the pending step and compute the next, or halve it if the objective got worse.

        ``sums`` holds the loss, gradient and flattened Hessian evaluated at ``position + step``.
        """
        candidate = self.position + self.step
        size = len(candidate)
        penalty = np.append(np.full(size - 1, 1 / self.c), 0.0)
        objective = sums[0] + penalty @ candidate**2 / 2
        if not objective <= self.objective * (1 + _TOLERANCE):
            self.step = self.step / 2
            return
        gradient = sums[1 : size + 1] + penalty * candidate
        hessian = sums[size + 1 :].reshape(size, size) + np.diag(penalty)
        self.position, self.objective = candidate, objective
        self.step = -np.linalg.lstsq(hessian, gradient)[0]
        self.finished = -gradient @ self.step / 2 <= _TOLERANCE * objective


class LogisticProblem:
    """Training data for one or more fits, prepared once and reused for any values of ``c``.

    ``rows`` has the columns ``fit_no``, ``label``, ``weight`` and ``features``. ``widths`` gives
    the number of features in each fit.
    """

    def __init__(
        self, rows: DataFrame, widths: Sequence[int], solver: str = NEWTON
    ) -> None:
        validate_solver(solver)
        if solver == NEWTON and max(widths) > MAX_NEWTON_WIDTH:
            raise ValueError(f"{max(widths)} columns need the solver {LBFGS!r}")
        self._widths = widths
        self._by_newton = solver == NEWTON
        rows = rows.select("fit_no", "label", "weight", "features")
        self._stored = _build_blocks(rows) if self._by_newton else checkpoint(rows)

    def solve(self, c_values: Sequence[float]) -> list[list[np.ndarray]]:
        """Return the coefficients, intercept last, for each fit and each value of ``c``."""
        initial_coefs = [np.zeros(width + 1) for width in self._widths]
        if len(c_values) > _FEW_STRENGTHS_THRESHOLD and self._by_newton:
            initial_coefs = [coefs for (coefs,) in self.solve([median(c_values)])]
        states = [
            _NewtonState(i, c, coefs)
            for i, coefs in enumerate(initial_coefs)
            for c in c_values
        ]
        if not self._by_newton:
            fit_model = partial(_fit_by_lbfgs, self._stored)
            solutions = parallel_map(self._stored.sparkSession, fit_model, states)
        else:
            solutions = _run_newton_solver(self._stored, states)
        n_per_fit = len(c_values)
        return [
            solutions[i : i + n_per_fit] for i in range(0, len(solutions), n_per_fit)
        ]


def _build_blocks(rows: DataFrame) -> DataFrame:
    """Checkpoint rows as blocks. Each task emits sums per model, so coalesce small partitions."""
    blocks_df = checkpoint(rows.mapInArrow(_pack_batches, _BLOCK_FIELDS))
    n_partitions = blocks_df.selectExpr(
        f"nvl(sum(n_bytes), 0) DIV {_BYTES_PER_TASK}"
    ).first()[0]
    return blocks_df.coalesce(
        max(n_partitions, rows.sparkSession.sparkContext.defaultParallelism)
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each fit's rows into Parquet-encoded matrices of label, weight and features."""
    for batch in batches:
        fit_nos = batch["fit_no"].to_numpy()
        for fit_no in np.unique(fit_nos).tolist():
            subset = batch.filter(fit_nos == fit_no)
            matrix = np.column_stack(
                [subset["label"], subset["weight"], to_matrix(subset["features"])]
            )
            blocks = np.array_split(matrix, math.ceil(matrix.nbytes / _BLOCK_BYTES))
            yield pa.record_batch(
                {
                    "fit_no": [fit_no] * len(blocks),
                    "n_bytes": [block.nbytes for block in blocks],
                    "packed": list(map(_to_parquet_bytes, blocks)),
                }
            )


def _to_parquet_bytes(matrix: np.ndarray) -> bytes:
    """Serialise a matrix as Parquet.

    Dictionary encoding stores an indicator in at most one bit and a common value in about a byte.
    """
    columns = np.ascontiguousarray(matrix.T)
    sink = pa.BufferOutputStream()
    table = pa.table({str(i): column for i, column in enumerate(columns)})
    pq.write_table(
        table, sink, compression="none", write_statistics=False, store_schema=False
    )
    return sink.getvalue().to_pybytes()


def _unpack_slices(packed: bytes) -> list[np.ndarray]:
    """Deserialise a block into small slices, appending a column of ones for the intercept."""
    table = pq.ParquetFile(pa.BufferReader(packed)).read(use_threads=False)
    matrix = np.array(
        [*(column.to_numpy() for column in table.columns), np.ones(len(table))]
    ).T
    return np.array_split(matrix, math.ceil(matrix.nbytes / _SLICE_BYTES))


def _run_newton_solver(
    blocks_df: DataFrame, states: Sequence[_NewtonState]
) -> list[np.ndarray]:
    for _ in range(MAX_ITERATIONS):
        coefs_by_fit = defaultdict(dict)
        for model_no, state in enumerate(states):
            if not state.finished:
                coefs_by_fit[state.fit_no][model_no] = state.position + state.step
        if not coefs_by_fit:
            break
        for model_no, sums in _aggregate_loss_derivatives(
            blocks_df, coefs_by_fit
        ).collect():
            states[model_no].advance(np.array(sums))
    else:
        logger.warning(
            "Logistic regression did not converge in %d iterations", MAX_ITERATIONS
        )
    return [state.position + state.step for state in states]


def _aggregate_loss_derivatives(
    blocks_df: DataFrame, coefs_by_fit: Mapping[int, Mapping[int, np.ndarray]]
) -> DataFrame:
    """Sum each model's log loss, gradient and Hessian over the rows of its fit."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for block in iter_rows(batches):
            if models := coefs_by_fit.get(block["fit_no"]):
                for matrix in _unpack_slices(block["packed"]):
                    for model_no, coefs in models.items():
                        totals[model_no] += _compute_loss_derivatives(matrix, coefs)
        if totals:
            yield pa.record_batch(
                {"model_no": list(totals), "sums": list(totals.values())}
            )

    partial_sums_df = blocks_df.mapInArrow(
        sum_partition, "model_no bigint, sums array<double>"
    )
    total = Summarizer.sum(array_to_vector(F.col("sums")))
    return partial_sums_df.groupBy("model_no").agg(vector_to_array(total))


def _compute_loss_derivatives(matrix: np.ndarray, coefs: np.ndarray) -> np.ndarray:
    labels = matrix[:, 0]
    weights = matrix[:, 1]
    features = matrix[:, 2:]
    log_odds = features @ coefs
    softplus = np.logaddexp(0, log_odds)
    probs = np.exp(log_odds - softplus)
    scaled = features * np.sqrt(weights * probs * (1 - probs))[:, None]
    loss = weights @ (softplus - labels * log_odds)
    gradient = (weights * (probs - labels)) @ features
    return np.concatenate([[loss], gradient, (scaled.T @ scaled).ravel()])


def _fit_by_lbfgs(rows: DataFrame, wanted: _NewtonState) -> np.ndarray:
    """Fit one model with Spark ML, which averages the loss, so divide the penalty by total weight."""
    train_df = rows.filter(f"fit_no = {wanted.fit_no}")
    total_weight = train_df.selectExpr("sum(weight)").first()[0]
    estimator = LogisticRegression(
        regParam=1 / (wanted.c * total_weight),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
        weightCol="weight",
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("features")))
    )
    return np.append(model.coefficients.toArray(), model.intercept)
