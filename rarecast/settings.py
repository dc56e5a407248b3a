"""Settings shared by all jobs, validated in full before any job starts."""

import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from rarecast.dataset import Dataset
from rarecast.learning.candidates import DEFAULT_PARAMS, SEARCH_SPACES, Params
from rarecast.learning.logistic import NEWTON, validate_solver
from rarecast.operators.imbalance import validate_strategy
from rarecast.operators.metrics import validate_scoring
from rarecast.operators.splitting import validate_fold_count, validate_split_fraction
from rarecast.wellbeing import WELLBEING

DIRECTIONS = ("maximize", "minimize")


@dataclass(frozen=True)
class Settings:
    """Configuration for data splitting, validation and hyperparameter tuning.

    Trials are evaluated by cross-validation or, if ``tune_by_folds`` is false, on a
    ``validation_share`` fraction of the training rows. After the first ``warm_up_trials``,
    sampling is guided by earlier results. Trials run in batches of ``trials_at_once`` that share
    passes over the data. ``fixed_params`` pins hyperparameters for every candidate that has them.
    """

    seed: int = 42
    test_share: float = 0.2
    validation_share: float = 0.1
    cv_folds: int = 5
    scoring: str = "average_precision"
    imbalance_strategy: str = "smote"
    candidates: Sequence[str] = tuple(DEFAULT_PARAMS)
    logreg_solver: str = NEWTON
    n_trials: int = 30
    timeout_seconds: float = 300.0
    direction: str = "maximize"
    warm_up_trials: int = 10
    trials_at_once: int = 10
    tune_by_folds: bool = True
    fixed_params: Params = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_split_fraction("the test share", self.test_share)
        validate_split_fraction("the validation share", self.validation_share)
        validate_fold_count(self.cv_folds)
        validate_scoring(self.scoring)
        validate_strategy(self.imbalance_strategy)
        validate_solver(self.logreg_solver)
        if not any(name in DEFAULT_PARAMS for name in self.candidates):
            raise ValueError(
                f"no known candidate is left; choose from {[*DEFAULT_PARAMS]}"
            )
        for field_name in (
            "n_trials",
            "timeout_seconds",
            "warm_up_trials",
            "trials_at_once",
        ):
            if not getattr(self, field_name) >= 1:
                raise ValueError(
                    f"{field_name} must be at least 1, not {getattr(self, field_name)}"
                )
        if self.direction not in DIRECTIONS:
            raise ValueError(
                f"unknown direction {self.direction!r}; choose one of {DIRECTIONS}"
            )
        if unknown_params := set(self.fixed_params).difference(*SEARCH_SPACES.values()):
            raise ValueError(
                f"no candidate has the parameters {sorted(unknown_params)}"
            )


DEFAULTS = Settings()


def parse_config(text: str, **overrides: Any) -> tuple[Dataset, Settings]:
    """Parse a TOML config into a dataset and settings, using defaults for omitted keys.

    Top-level keys map to ``Settings`` fields. The ``dataset`` and ``roles`` tables override fields
    of the wellbeing survey's ``Dataset`` and ``ColumnRoles``.
    """
    config = tomllib.loads(text)
    roles = replace(
        WELLBEING.roles, **{**config.pop("roles", {}), **overrides.pop("roles", {})}
    )
    plots = {
        name: axes
        for name, axes in WELLBEING.scatter_plots.items()
        if {*axes} <= {*roles.numeric}
    }
    dataset_fields = {
        "roles": roles,
        "scatter_plots": plots,
        **config.pop("dataset", {}),
    }
    return replace(WELLBEING, **dataset_fields), Settings(**{**config, **overrides})
