"""Stratified splits and folds with exact sizes, without shuffling the rows.

Each row's key is hashed to 64 bits, which gives each class a pseudorandom order. The splits are
contiguous ranges of that order. A few counting passes (a radix select) find the boundary hashes;
rows are then assigned to splits by comparing their hash with those constants.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.draws import random_bits
from rarecast.functions.values import named, quoted
from rarecast.roles import ColumnRoles

# Each pass resolves this many bits, until few enough rows remain to resolve the rest in one pass.
_BITS_PER_PASS = 10
_FEW_ROWS = 4096


class ClassSizes(NamedTuple):
    """Row counts, indexed by label."""

    negative: int
    positive: int

    @property
    def n_classes(self) -> int:
        return sum(count > 0 for count in self)

    @property
    def minority(self) -> int:
        """The label of the minority class, or 1 if the classes are balanced."""
        return int(self.positive <= self.negative)

    @property
    def excess(self) -> int:
        """The difference in row count between the majority and minority classes."""
        return abs(self.negative - self.positive)

    def without(self, other: "ClassSizes") -> "ClassSizes":
        return ClassSizes(
            self.negative - other.negative, self.positive - other.positive
        )


class _SplitBoundary(NamedTuple):
    """The start of a split in a class: offset ``skip`` into the ``size`` hashes with ``prefix``."""

    label: int
    part: int
    skip: int
    prefix: int | None = None
    size: int = 0


def validate_split_fraction(name: str, fraction: float) -> None:
    """Raise ``ValueError`` unless the fraction is strictly between 0 and 1."""
    if not 0 < fraction < 1:
        raise ValueError(f"{name} must lie strictly between 0 and 1, not {fraction}")


def validate_fold_count(n_folds: int) -> None:
    """Raise ``ValueError`` if there are fewer than two folds."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")


def compute_stratified_sizes(sizes: ClassSizes, fraction: float) -> ClassSizes:
    """Return a stratified sample's class sizes, rounding the total up and the positives half up."""
    total = sum(sizes)
    if total == 0:
        return sizes
    n_sampled = math.ceil(total * Fraction(str(fraction)))
    n_positive = math.floor(
        Fraction(n_sampled * sizes.positive, total) + Fraction(1, 2)
    )
    return ClassSizes(n_sampled - n_positive, n_positive)


def stratified_split(
    rows: DataFrame,
    roles: ColumnRoles,
    test_share: float,
    seed: int,
    validation_share: float | None = None,
) -> DataFrame:
    """Return the labelled rows with a ``data_split`` of 'train', 'test' or optionally 'validation'.

    ``validation_share`` is a fraction of the non-test rows and never affects the test set.
    """
    fractions = {"test": test_share}
    if validation_share is not None:
        fractions["validation"] = validation_share
    for name, fraction in fractions.items():
        validate_split_fraction(f"the {name} share", fraction)

    def compute_split_sizes(remaining: ClassSizes) -> list[ClassSizes]:
        split_sizes = []
        for fraction in fractions.values():
            split_sizes.append(compute_stratified_sizes(remaining, fraction))
            remaining = remaining.without(split_sizes[-1])
        return [*split_sizes, remaining]

    labelled_df = roles.labelled(rows)
    split_expr = _build_split_expr(
        labelled_df,
        roles,
        random_bits(seed, "split", quoted(roles.key)),
        compute_split_sizes,
    )
    split_names = ", ".join(f"'{name}'" for name in [*fractions, "train"])
    return labelled_df.withColumn(
        "data_split", F.expr(f"elt({split_expr} + 1, {split_names})")
    )


def stratified_folds(
    rows: DataFrame, roles: ColumnRoles, n_folds: int, seed: int
) -> DataFrame:
    """Assign each labelled row a ``fold``. Sizes differ by at most 1, overall and per class."""
    validate_fold_count(n_folds)

    def compute_fold_sizes(sizes: ClassSizes) -> list[ClassSizes]:
        if n_folds > max(sizes):
            raise ValueError(
                f"cannot deal {n_folds} folds: the larger class has {max(sizes)} rows"
            )
        # Match the sizes of a round-robin assignment of all negatives, then all positives.
        negatives = [
            len(range(fold, sizes.negative, n_folds)) for fold in range(n_folds)
        ]
        totals = [len(range(fold, sum(sizes), n_folds)) for fold in range(n_folds)]
        return [
            ClassSizes(n_negative, total - n_negative)
            for n_negative, total in zip(negatives, totals)
        ]

    labelled_df = roles.labelled(rows)
    fold_expr = _build_split_expr(
        labelled_df,
        roles,
        random_bits(seed, "fold", quoted(roles.key)),
        compute_fold_sizes,
    )
    return labelled_df.withColumn("fold", F.expr(fold_expr))


def _build_split_expr(
    labelled_df: DataFrame,
    roles: ColumnRoles,
    draw: str,
    compute_split_sizes: Callable[[ClassSizes], Sequence[ClassSizes]],
) -> str:
    """Build an SQL expression for each row's 0-based split index, giving the requested sizes."""
    target = quoted(roles.target)
    hashes_df = labelled_df.select(*named(label=f"int({target})", draw=draw))
    shift = 64 - _BITS_PER_PASS
    counts = _count_by_prefix(hashes_df, shift)
    class_sizes = ClassSizes(*(sum(n for _, n in counts[label]) for label in (0, 1)))
    split_sizes = compute_split_sizes(class_sizes)
    boundaries = [
        _refine_boundary(_SplitBoundary(label, split_idx, start), counts[label])
        for label in (0, 1)
        for split_idx, start in enumerate(
            accumulate(size[label] for size in split_sizes), start=1
        )
        if start < class_sizes[label]
    ]
    if not boundaries:
        return "0"
    while shift > 0:
        can_finish = max(boundary.size for boundary in boundaries) <= _FEW_ROWS
        bits = shift if can_finish else min(_BITS_PER_PASS, shift)
        prefixes = ", ".join(str(boundary.prefix) for boundary in boundaries)
        counts = _count_by_prefix(
            hashes_df.filter(f"(draw >> {shift}) IN ({prefixes})"), shift - bits
        )
        boundaries = [
            _refine_boundary(
                boundary,
                [
                    (p, n)
                    for p, n in counts[boundary.label]
                    if p >> bits == boundary.prefix
                ],
            )
            for boundary in boundaries
        ]
        shift -= bits
    when_clauses = " ".join(
        f"WHEN {target} = {boundary.label} AND {draw} >= {boundary.prefix}L THEN {boundary.part}"
        for boundary in reversed(boundaries)
    )
    return f"CASE {when_clauses} ELSE 0 END"


def _count_by_prefix(
    hashes_df: DataFrame, shift: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each class's ``(hash prefix, row count)`` pairs, sorted by prefix."""
    counts = sorted(
        hashes_df.groupBy("label", F.expr(f"draw >> {shift}")).count().collect()
    )
    return {
        class_label: [(p, n) for label, p, n in counts if label == class_label]
        for class_label in (0, 1)
    }


def _refine_boundary(
    boundary: _SplitBoundary, counts: Sequence[tuple[int, int]]
) -> _SplitBoundary:
    offset = boundary.skip
    for prefix, size in counts:
        if offset < size:
            return boundary._replace(skip=offset, prefix=prefix, size=size)
        offset -= size
    raise RuntimeError("the rows changed while they were being split")
