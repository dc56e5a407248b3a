"""Linear models, which score raw rows with plain expressions and need no feature vectors.

A model's terms are folded into its *effects*: one slope per numeric feature and one lookup per
categorical feature. Effects are data, so one small expression scores any number of models.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import constant, finite, quoted
from rarecast.operators.combining import broadcast_if_small
from rarecast.operators.encoding import Encoder
from rarecast.roles import ColumnRoles

# Up to this many categories of a feature are compared with each row in turn; more are joined.
MAX_SEARCHED_CATEGORIES = 64


@dataclass(frozen=True)
class LinearModel:
    """Log-odds that are the intercept plus a weight times each standardised term.

    A term whose feature is missing in a row, or is no feature at all, takes its fill value.
    """

    roles: ColumnRoles
    encoder: Encoder
    weights: tuple[float, ...]
    intercept: float = 0.0

    def score(self, rows: DataFrame) -> DataFrame:
        """Add each raw row's chance of label 1 as ``score``."""
        categories = _collect_categories(self.roles, [self])
        effects = constant(
            _build_effects(self, categories), _effects_schema(self.roles)
        )
        looked_up = _with_lookup_indices(rows, self.roles, categories)
        return _with_score(looked_up.withColumn("_model", effects), self.roles)


def score_with_models(
    rows: DataFrame,
    roles: ColumnRoles,
    models: Sequence[Sequence[LinearModel]],
    group_no: Column,
) -> DataFrame:
    """Score every row with each model of its group in one scan; adds ``model_no`` and ``score``."""
    categories = _collect_categories(roles, chain.from_iterable(models))
    effects = [
        [_build_effects(model, categories) for model in group] for group in models
    ]
    own_group = F.get(
        constant(effects, f"array<array<{_effects_schema(roles)}>>"), group_no
    )
    each_model = F.posexplode(own_group).alias("model_no", "_model")
    return _with_score(
        _with_lookup_indices(rows, roles, categories).select("*", each_model), roles
    )


def _collect_categories(
    roles: ColumnRoles, models: Iterable[LinearModel]
) -> dict[str, list[str]]:
    """Per categorical feature, the categories for which any of the models has a term."""
    known = {
        (term.feature, term.category)
        for model in models
        for term in model.encoder.terms
    }
    return {
        name: sorted(
            value for feature, value in known if feature == name and value is not None
        )
        for name in roles.categorical
    }


def _build_effects(model: LinearModel, categories: Mapping[str, Sequence[str]]) -> dict:
    """A lookup holds the effect of a gap, that of an unknown category, and those of the known."""
    slopes = defaultdict(list)
    for term, weight in zip(model.encoder.terms, model.weights):
        slopes[term.feature].append((term, weight / (term.spread or 1.0)))
    effects, bias = {}, [model.intercept]
    for no, feature in enumerate(model.roles.numeric):
        own = slopes.pop(feature, [])
        effects[f"center_{no}"] = center = own[0][0].center if own else 0.0
        effects[f"slope_{no}"] = math.fsum(slope for _, slope in own)
        effects[f"gap_{no}"] = math.fsum(
            slope * (term.fill_value - center) for term, slope in own
        )
        bias += [slope * (center - term.center) for term, slope in own]
    for no, (feature, known) in enumerate(categories.items()):
        own = slopes.pop(feature, [])
        matched = defaultdict(float)
        for term, slope in own:
            matched[term.category] += slope
        gap = math.fsum(slope * term.fill_value for term, slope in own)
        effects[f"lookup_{no}"] = [gap, 0.0, *(matched[category] for category in known)]
        bias += [-slope * term.center for term, slope in own]
    for term, slope in chain.from_iterable(slopes.values()):
        bias.append(slope * (term.fill_value - term.center))
    return {"bias": math.fsum(bias), **effects}


def _effects_schema(roles: ColumnRoles) -> str:
    fields = ["bias double"]
    for no in range(len(roles.numeric)):
        fields += [f"center_{no} double", f"slope_{no} double", f"gap_{no} double"]
    fields += [f"lookup_{no} array<double>" for no in range(len(roles.categorical))]
    return f"struct<{', '.join(fields)}>"


def _with_lookup_indices(
    rows: DataFrame, roles: ColumnRoles, categories: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add, per categorical feature, the entry of its lookup that applies to the row."""
    roles.features_of(rows)
    for no, (name, known) in enumerate(categories.items()):
        answer = F.col(quoted(name)).cast("string")
        listed = constant(known, "array<string>")
        if len(known) <= MAX_SEARCHED_CATEGORIES:
            entry = F.array_position(listed, answer).cast("int") + 1
        else:
            numbered = F.posexplode(listed).alias("_position", "_category")
            vocabulary = rows.sparkSession.range(1, numPartitions=1).select(numbered)
            n_bytes = sum(24 + len(category.encode()) for category in known)
            is_chosen = answer == F.col("_category")
            rows = rows.join(broadcast_if_small(vocabulary, n_bytes), is_chosen, "left")
            entry = F.coalesce(F.col("_position") + 2, F.lit(1))
        rows = rows.withColumn(
            f"_entry_{no}", F.when(answer.isNull(), 0).otherwise(entry)
        )
        rows = rows.drop("_position", "_category")
    return rows


def _with_score(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Apply the effects in the column ``_model`` to rows that have their entries."""
    numeric = (
        f"nvl(_model.slope_{no} * ({finite(name)} - _model.center_{no}), _model.gap_{no})"
        for no, name in enumerate(roles.numeric)
    )
    entries = [f"_entry_{no}" for no in range(len(roles.categorical))]
    categorical = (
        f"get(_model.lookup_{no}, {entry})" for no, entry in enumerate(entries)
    )
    log_odds = F.expr(" + ".join(["_model.bias", *numeric, *categorical]))
    return rows.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("_model", *entries)
