"""Candidate classifiers with their default hyperparameters and search spaces."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from rarecast.learning.growing import TreeParams

logger = logging.getLogger(__name__)

ParamValue = int | float | str
Params = Mapping[str, ParamValue]

LOGREG = "logreg"
RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
DEPTHWISE_BOOSTING = "depthwise_boosting"
LEAFWISE_BOOSTING = "leafwise_boosting"


@dataclass(frozen=True)
class ParamRange:
    """A hyperparameter's search range: categorical ``choices`` or numeric ``low`` to ``high``.

    Setting ``step`` makes the range integer-valued; ``log`` puts it on a log scale.
    """

    low: float | None = None
    high: float | None = None
    step: int | None = None
    log: bool = False
    choices: tuple[str, ...] | None = None

    def nearest(self, value: ParamValue) -> ParamValue:
        """Clamp a numeric value to the range. Categorical values are returned unchanged."""
        return value if self.choices else min(max(value, self.low), self.high)

    def position_of(self, value: ParamValue) -> float:
        """Normalize a value to its relative position in the range, from 0 to 1."""
        if self.choices:
            return (self.choices.index(value) + 0.5) / len(self.choices)
        scale = math.log if self.log else float
        return (scale(value) - scale(self.low)) / (scale(self.high) - scale(self.low))


# Hyperparameters used to benchmark each candidate. Ties are broken by the order of the entries.
DEFAULT_PARAMS: Mapping[str, Params] = {
    LOGREG: {"c": 1.0},
    RANDOM_FOREST: {"trees": 400, "features": "sqrt"},
    GRADIENT_BOOSTING: {"trees": 100, "depth": 3, "rate": 0.1},
    DEPTHWISE_BOOSTING: {"trees": 400, "depth": 5, "rate": 0.05},
    LEAFWISE_BOOSTING: {"trees": 400, "leaves": 31, "rate": 0.05},
}

# Fallback values for unspecified tree hyperparameters.
UNCONSTRAINED_PARAMS: Params = {
    "depth": 2**16,
    "min_split": 2,
    "min_leaf": 1,
    "row_share": 1.0,
    "column_share": 1.0,
    "l2": 0.0,
}

# Hyperparameter search space for each candidate. Bounds are inclusive.
_LEARNING_RATE_RANGE = ParamRange(0.001, 0.3, log=True)
_SUBSAMPLE_RANGE = ParamRange(0.6, 1.0)
_L2_RANGE = ParamRange(0.001, 10.0, log=True)
SEARCH_SPACES: Mapping[str, Mapping[str, ParamRange]] = {
    LOGREG: {"c": ParamRange(0.001, 100.0, log=True)},
    RANDOM_FOREST: {
        "trees": ParamRange(200, 800, step=100),
        "depth": ParamRange(3, 20, step=1),
        "min_split": ParamRange(2, 20, step=1),
        "min_leaf": ParamRange(1, 10, step=1),
        "features": ParamRange(choices=("sqrt", "log2", "all")),
    },
    GRADIENT_BOOSTING: {
        "trees": ParamRange(100, 500, step=50),
        "depth": ParamRange(2, 6, step=1),
        "rate": _LEARNING_RATE_RANGE,
        "row_share": _SUBSAMPLE_RANGE,
    },
    DEPTHWISE_BOOSTING: {
        "trees": ParamRange(200, 800, step=100),
        "depth": ParamRange(3, 10, step=1),
        "rate": _LEARNING_RATE_RANGE,
        "row_share": _SUBSAMPLE_RANGE,
        "column_share": _SUBSAMPLE_RANGE,
        "l2": _L2_RANGE,
    },
    LEAFWISE_BOOSTING: {
        "trees": ParamRange(200, 800, step=100),
        "leaves": ParamRange(15, 127, step=1),
        "min_leaf": ParamRange(5, 50, step=1),
        "rate": _LEARNING_RATE_RANGE,
        "row_share": _SUBSAMPLE_RANGE,
        "column_share": _SUBSAMPLE_RANGE,
        "l2": _L2_RANGE,
    },
}


@dataclass(frozen=True)
class Learner:
    """A candidate classifier and its hyperparameters."""

    candidate: str
    params: Params

    @classmethod
    def default(cls, candidate: str, fixed_params: Params | None = None) -> "Learner":
        """Create a learner with default hyperparameters and any applicable ``fixed_params``."""
        if candidate not in DEFAULT_PARAMS:
            raise ValueError(
                f"unknown candidate {candidate!r}; choose from {[*DEFAULT_PARAMS]}"
            )
        return cls(candidate, DEFAULT_PARAMS[candidate]).with_fixed(fixed_params or {})

    def with_fixed(self, fixed_params: Params) -> "Learner":
        overrides = {
            name: fixed_params[name]
            for name in SEARCH_SPACES[self.candidate]
            if name in fixed_params
        }
        return Learner(self.candidate, {**self.params, **overrides})

    def tree_rule(self) -> TreeParams:
        return TreeParams(**{**UNCONSTRAINED_PARAMS, **self.params})


def filter_known_candidates(names: Sequence[str]) -> list[str]:
    """Return the known candidate names, deduplicated. Unknown names are skipped with a warning."""
    for name in names:
        if name not in DEFAULT_PARAMS:
            logger.warning("Skipping %r, which is not a known candidate", name)
    return [name for name in dict.fromkeys(names) if name in DEFAULT_PARAMS]
