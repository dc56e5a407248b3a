"""Feature binning and candidate split generation for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.draws import random_uniform
from rarecast.functions.matrices import to_matrix
from rarecast.operators.encoding import Encoder
from rarecast.operators.imbalance import lookup_by_fit_and_label
from rarecast.operators.splitting import ClassSizes

MAX_BINS = 32
SAMPLED_ROWS_PER_CLASS = 2**12

# Position of a cut point between adjacent values: near the midpoint, but avoiding round decimals.
_CUT_INTERPOLATION_FRACTION = 0.5**1.01
_SPLIT_FIELDS = [(name, int) for name in ("term", "column", "first_bin", "last_bin")]


@dataclass(frozen=True)
class Binning:
    """Per-feature bins, defined by ``cuts`` (numeric) or one-hot ``widths`` (categorical).

    Bin indices are consecutive across all features. A synthetic row interpolated between two
    categories is assigned to the nearer one.
    """

    cuts: Sequence[Sequence[float]]
    widths: Sequence[int]

    @cached_property
    def starts(self) -> np.ndarray:
        """Index of each feature's first bin, followed by the total number of bins."""
        return np.cumsum(
            [0, *(len(cuts) + 1 for cuts in self.cuts), *(n + 1 for n in self.widths)]
        )

    @cached_property
    def splits(self) -> np.ndarray:
        """Candidate splits, each with its encoded term, threshold and right-child bin range."""
        starts, candidates = self.starts, []
        for column, cuts in enumerate(self.cuts):
            first, last = starts[column] + 1, starts[column + 1] - 1
            candidates += [
                (column, column, first + i, last, cut) for i, cut in enumerate(cuts)
            ]
        term = len(self.cuts)
        for column in range(len(self.cuts), len(starts) - 1):
            for category_bin in range(starts[column] + 1, starts[column + 1]):
                candidates.append((term, column, category_bin, category_bin, 0.5))
                term += 1
        return np.array(candidates, [*_SPLIT_FIELDS, ("threshold", float)])

    @property
    def n_terms(self) -> int:
        return len(self.cuts) + sum(self.widths)

    @property
    def dtype(self) -> np.dtype:
        """Smallest dtype that can hold every bin index."""
        return np.min_scalar_type(self.starts[-1])

    def bins_of(self, vectors: np.ndarray) -> np.ndarray:
        """Convert encoded feature vectors to a matrix of bin indices, one row per vector."""
        bins = np.tile(self.starts[:-1].astype(np.int32), (len(vectors), 1))
        for column, cuts in enumerate(self.cuts):
            bins[:, column] += np.searchsorted(cuts, vectors[:, column])
        offset = len(self.cuts)
        for column, width in enumerate(self.widths, start=len(self.cuts)):
            is_set = vectors[:, offset : offset + width] > 0.5
            bins[:, column] += is_set.any(axis=1) + is_set.argmax(axis=1)
            offset += width
        return bins.astype(self.dtype)

    def bins_of_compact(self, vectors: np.ndarray) -> np.ndarray:
        """Like ``bins_of``, but for vectors in the ``Encoder.compact_vector`` format."""
        columns = vectors.T.copy()
        for values, cuts in zip(columns, self.cuts):
            values[:] = np.searchsorted(cuts, values)
        return (columns.T + self.starts[:-1]).astype(self.dtype)


def fit_binnings(
    encoded_df: DataFrame,
    encoders: Sequence[Encoder],
    class_sizes: Sequence[ClassSizes],
) -> list[Binning]:
    """Compute each fit's quantile bins from a class-balanced sample of its non-synthetic rows."""
    fractions = [
        [SAMPLED_ROWS_PER_CLASS / max(count, 1) for count in sizes]
        for sizes in class_sizes
    ]
    n_numeric = [
        sum(term.category is None for term in encoder.terms) for encoder in encoders
    ]
    numeric = F.slice("features", 1, max(n_numeric)).alias("numeric")
    sampled_df = encoded_df.filter(
        F.expr(random_uniform(0, "binning", "key")) < lookup_by_fit_and_label(fractions)
    )
    sample = sampled_df.select("fit_no", "label", numeric).toArrow()
    binnings = []
    for fit_no, encoder in enumerate(encoders):
        fit_sample = sample.filter(sample["fit_no"].to_numpy() == fit_no)
        labels, columns = (
            fit_sample["label"].to_numpy(),
            to_matrix(fit_sample["numeric"]).T,
        )
        weights = np.bincount(labels, minlength=2)[1 - labels]
        one_hot_groups = groupby(
            term.feature for term in encoder.terms[n_numeric[fit_no] :]
        )
        cuts = [
            _compute_quantile_cuts(values, weights)
            for values in columns[: n_numeric[fit_no]]
        ]
        binnings.append(
            Binning(cuts, [len(list(terms)) for _, terms in one_hot_groups])
        )
    return binnings


def _compute_quantile_cuts(values: np.ndarray, weights: np.ndarray) -> list[float]:
    distinct, inverse = np.unique(values, return_inverse=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > MAX_BINS:
        cum_weights = np.cumsum(np.bincount(inverse, weights))
        quantile_idx = np.searchsorted(
            cum_weights, cum_weights[-1] * np.arange(1, MAX_BINS) / MAX_BINS
        )
        lower_idx = np.intersect1d(lower_idx, quantile_idx)
    return (
        distinct[lower_idx] + _CUT_INTERPOLATION_FRACTION * np.diff(distinct)[lower_idx]
    ).tolist()
