"""Candidate training: encode the training rows, handle class imbalance and fit the learner."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import Self

from pyspark.sql import DataFrame

from rarecast.functions.values import quoted
from rarecast.learning.binning import fit_binnings
from rarecast.learning.candidates import DEPTHWISE_BOOSTING, LOGREG, Learner
from rarecast.learning.ensembles import EnsembleState, fit_ensembles
from rarecast.learning.linear import LinearModel
from rarecast.learning.logistic import NEWTON, LogisticProblem
from rarecast.learning.shards import ShardedDataset, build_shards
from rarecast.learning.trees import TreeModel
from rarecast.operators.combining import spread
from rarecast.operators.encoding import (
    Encoder,
    as_single_fit,
    encode_training_rows,
    fit_encoders,
)
from rarecast.operators.imbalance import (
    POSITIVE_WEIGHT,
    compute_balanced_weights,
    lookup_by_fit_and_label,
    validate_strategy,
    oversample,
    count_training_classes,
)
from rarecast.operators.neighbours import APPROXIMATE_RADIUS_FACTOR
from rarecast.operators.splitting import ClassSizes
from rarecast.roles import ColumnRoles

Model = LinearModel | TreeModel

_NEIGHBOUR_SEARCH_FACTORS = {
    "smote": 1.0,
    "approximate_smote": APPROXIMATE_RADIUS_FACTOR,
}


@dataclass(frozen=True)
class TrainingSets:
    """Encoded training rows for one or more fits. Fold ``i`` is fully held out from fit ``i``.

    ``folded`` holds the raw input rows. The sets are independent of the candidate and its
    hyperparameters, so all candidates share them and their preparation time, ``seconds``.
    """

    roles: ColumnRoles
    folded: DataFrame
    encoders: Sequence[Encoder]
    sizes: Sequence[ClassSizes]
    rows: DataFrame
    seconds: float
    weighted: bool = False
    oversampled: bool = False
    solver: str = NEWTON

    @classmethod
    def of_folds(cls, folded_df: DataFrame, roles: ColumnRoles, n_fits: int) -> Self:
        """Build one training set for each of the first ``n_fits`` folds of labelled rows."""
        start_time = time.monotonic()
        folded_df = folded_df.select(
            roles.key, "fold", *map(quoted, roles.answers_of(folded_df))
        )
        class_sizes = count_training_classes(folded_df, roles.target, n_fits)
        folded_df = spread(folded_df, roles.key, sum(class_sizes[0]))
        encoders = fit_encoders(folded_df, roles, n_fits)
        encoded_df = encode_training_rows(folded_df, roles, encoders)
        return cls(
            roles,
            folded_df,
            encoders,
            class_sizes,
            encoded_df,
            time.monotonic() - start_time,
        )

    @classmethod
    def of_all(cls, train: DataFrame, roles: ColumnRoles) -> Self:
        """Build a single training set from all labelled rows."""
        return cls.of_folds(as_single_fit(roles.labelled(train)), roles, 1)

    def rebalanced(self, strategy: str, seed: int) -> Self:
        """The sets under an imbalance strategy; fails unless each has both classes."""
        validate_strategy(strategy)
        if any(counts.n_classes < 2 for counts in self.sizes):
            raise ValueError(
                f"training needs rows of both classes, but has {list(self.sizes)}"
            )
        if radius_factor := _NEIGHBOUR_SEARCH_FACTORS.get(strategy):
            start_time = time.monotonic()
            oversampled_df = oversample(self.rows, self.sizes, seed, radius_factor)
            seconds = self.seconds + time.monotonic() - start_time
            return replace(self, rows=oversampled_df, seconds=seconds, oversampled=True)
        return replace(self, weighted=strategy == "class_weight")

    def fit_linear(self, c_values: Sequence[float]) -> list[list[LinearModel]]:
        """Train one logistic regression per fit and value of ``c``."""
        return [
            [
                LinearModel(self.roles, encoder, tuple(w[:-1].tolist()), w[-1].item())
                for w in fitted
            ]
            for encoder, fitted in zip(
                self.encoders, self._logistic_problem.solve(c_values)
            )
        ]

    def fit_trees(
        self,
        learners: Sequence[Learner],
        seed: int,
        exact_leaves: bool = False,
        learner_indices: Sequence[int] | None = None,
    ) -> list[list[tuple[TreeModel, float]]]:
        """Train the tree learners and return their models and task time in seconds, per fit.

        ``learner_indices`` restricts training to those learners without affecting their models.
        """
        grid = product(range(len(self.encoders)), enumerate(learners))
        ensembles = [
            EnsembleState(
                fit_no,
                learner.tree_rule(),
                self._class_weights(learner.candidate)[fit_no],
                ensemble_no,
            )
            for ensemble_no, (fit_no, (learner_no, learner)) in enumerate(grid)
            if learner_indices is None or learner_no in learner_indices
        ]
        fit_ensembles(self._shards, ensembles, seed, exact_leaves)
        models_by_fit = [[] for _ in self.encoders]
        for state in ensembles:
            encoding = self.encoders[state.fit_no], self._shards.binnings[state.fit_no]
            model = TreeModel(
                self.roles, *encoding, state.groves, state.rule.is_boosted
            )
            models_by_fit[state.fit_no].append((model, state.task_seconds))
        return models_by_fit

    def fit(self, learner: Learner, seed: int, exact_leaves: bool = False) -> Model:
        """Train the learner and return its model for the first training set."""
        if learner.candidate == LOGREG:
            return self.fit_linear([learner.params["c"]])[0][0]
        model, _ = self.fit_trees([learner], seed, exact_leaves)[0][0]
        return model

    @cached_property
    def _shards(self) -> ShardedDataset:
        original_df = encode_training_rows(self.folded, self.roles, self.encoders)
        n_rows = max(
            2 * max(counts) if self.oversampled else sum(counts)
            for counts in self.sizes
        )
        return build_shards(
            self.rows, fit_binnings(original_df, self.encoders, self.sizes), n_rows
        )

    @cached_property
    def _logistic_problem(self) -> LogisticProblem:
        df = self.rows.withColumn(
            "weight", lookup_by_fit_and_label(self._class_weights(LOGREG))
        )
        return LogisticProblem(
            df, [len(encoder.terms) for encoder in self.encoders], self.solver
        )

    def _class_weights(self, candidate: str) -> list[list[float]]:
        """Return class weights per fit: if enabled, balanced, or fixed for depthwise boosting."""
        if self.weighted and candidate != DEPTHWISE_BOOSTING:
            return compute_balanced_weights(self.sizes)
        return [[1.0, POSITIVE_WEIGHT if self.weighted else 1.0]] * len(self.sizes)


def fit_model(
    train: DataFrame,
    roles: ColumnRoles,
    learner: Learner,
    strategy: str,
    seed: int,
    solver: str = NEWTON,
    exact_leaves: bool = False,
) -> Model:
    """Fit the encoder and learner on the labelled rows. Rebalancing applies only to training.

    ``solver`` is for logistic regression. ``exact_leaves`` is for boosting; see ``fit_ensembles``.
    """
    validate_strategy(strategy)
    training_sets = TrainingSets.of_all(train, roles).rebalanced(strategy, seed)
    return replace(training_sets, solver=solver).fit(learner, seed, exact_leaves)
