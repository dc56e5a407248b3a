"""Class imbalance strategies: SMOTE oversampling (Chawla et al. 2002) and class weights.

``encoded_df`` comes from ``encoding.encode_training_rows`` and holds the rows of one or more fits.
``class_sizes`` holds the class counts of each fit.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.draws import random_int_below, random_uniform
from rarecast.functions.values import constant, double, named, quoted
from rarecast.operators import encoding
from rarecast.operators.combining import (
    broadcast_if_small,
    compute_size_bytes,
    materialize_with_join_hint,
    with_shuffle_hint,
    union_by_name,
)
from rarecast.operators.neighbours import nearest_neighbours
from rarecast.operators.ordering import with_row_number
from rarecast.operators.splitting import ClassSizes
from rarecast.sources.scratch import checkpoint

STRATEGIES = ("smote", "approximate_smote", "class_weight", "none")

SMOTE_NEIGHBOURS = 3
POSITIVE_WEIGHT = 10.0

# The task count and the samples per task both grow with the square root of the total sample count.
_SAMPLING_TASK_SCALE = 64


def validate_strategy(strategy: str) -> None:
    """Raise ``ValueError`` if ``strategy`` is not in ``STRATEGIES``."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown imbalance strategy {strategy!r}; choose one of {STRATEGIES}"
        )


def count_training_classes(
    folds_df: DataFrame, target: str, n_fits: int
) -> list[ClassSizes]:
    """Count each fit's training rows per class, excluding its held-out fold."""
    fold_counts = folds_df.groupBy("fold", F.col(quoted(target))).count().collect()

    def count_class(fit_no: int, class_label: int) -> int:
        return sum(
            n
            for fold, label, n in fold_counts
            if fold != fit_no and label == class_label
        )

    return [
        ClassSizes(count_class(fit_no, 0), count_class(fit_no, 1))
        for fit_no in range(n_fits)
    ]


def compute_balanced_weights(
    class_sizes: Sequence[ClassSizes],
) -> list[list[float | None]]:
    """Compute class weights per fit so that each class has the same total weight."""
    return [
        [sum(fit) / (fit.n_classes * count) if count else None for count in fit]
        for fit in class_sizes
    ]


def lookup_by_fit_and_label(values: Sequence[Sequence[float | None]]) -> Column:
    """Look up ``values[fit_no][label]`` for each row."""
    return F.get(F.get(constant(values, "array<array<double>>"), "fit_no"), "label")


def balanced_weight_column(class_sizes: Sequence[ClassSizes]) -> Column:
    """Return each row's class weight from ``compute_balanced_weights``."""
    return lookup_by_fit_and_label(compute_balanced_weights(class_sizes))


def fixed_weight_column(positive_weight: float = POSITIVE_WEIGHT) -> Column:
    """Return a weight column with ``positive_weight`` for positive rows and 1 otherwise."""
    return F.expr(f"if(label = 1, {double(positive_weight)}, 1D)")


def select_minority_rows(
    encoded_df: DataFrame, class_sizes: Sequence[ClassSizes]
) -> DataFrame:
    """Select and checkpoint ``fit_no``, ``key`` and ``features`` for each fit's minority class."""
    is_minority = " OR ".join(
        f"(fit_no = {fit_no} AND label = {fit.minority})"
        for fit_no, fit in enumerate(class_sizes)
    )
    return checkpoint(
        encoded_df.filter(is_minority).select("fit_no", "key", "features")
    )


def oversample(
    encoded_df: DataFrame,
    class_sizes: Sequence[ClassSizes],
    seed: int,
    reach: float = 1.0,
) -> DataFrame:
    """Add ``synthetic`` minority rows, with keys starting at 1, until each fit is balanced.

    Every minority row is paired with each of its nearest minority neighbours. A synthetic row
    samples a pair and interpolates from ``base_id`` to ``neighbour_id`` by the fraction ``step``.
    A ``reach`` below 1 makes the nearest neighbour search approximate.
    """
    if any(fit.excess and min(fit) <= SMOTE_NEIGHBOURS for fit in class_sizes):
        raise ValueError(
            f"oversampling needs at least {SMOTE_NEIGHBOURS + 1} rows of the rarer class, "
            f"but there are only {min(map(min, class_sizes))}"
        )
    pairs_df = _build_neighbour_pairs(
        select_minority_rows(encoded_df, class_sizes), reach
    )
    fit_stats = (
        pairs_df.groupBy("fit_no")
        .agg(*named(n="count(*)", width="max(size(base))"))
        .collect()
    )
    pair_count_by_fit = {row.fit_no: row.n for row in fit_stats}
    pair_counts = [
        pair_count_by_fit.get(fit_no, 0) for fit_no in range(len(class_sizes))
    ]
    pair_offsets = accumulate(pair_counts, initial=0)
    samples_df = union_by_name(
        _sample_neighbour_pairs(
            encoded_df.sparkSession, fit_no, fit, range(offset, offset + count), seed
        )
        for fit_no, (fit, offset, count) in enumerate(
            zip(class_sizes, pair_offsets, pair_counts)
        )
    )
    features_expr = _interpolation_expr(
        max((row.width for row in fit_stats), default=0)
    )
    lookup_df = broadcast_if_small(pairs_df, compute_size_bytes(pairs_df))
    synthetic_df = samples_df.join(lookup_df, ["fit_no", "link_no"]).select(
        "fit_no",
        "key",
        "label",
        *named(features=features_expr, synthetic="true"),
        "base_id",
        "neighbour_id",
        "step",
    )
    return union_by_name(
        [encoded_df.withColumn("synthetic", F.lit(False)), synthetic_df]
    )


def _interpolation_expr(width: int) -> str:
    """Return SQL that interpolates from ``base`` to ``neighbour`` by the fraction ``step``.

    Narrow vectors are unrolled because Spark evaluates lambdas in slow interpreted mode.
    """
    generic_expr = (
        "zip_with(base, neighbour, (start, finish) -> start + step * (finish - start))"
    )
    if not 0 < width <= encoding.MAX_SPELLED_OUT_COLUMNS:
        return generic_expr
    element_exprs = (
        f"base[{i}] + step * (neighbour[{i}] - base[{i}])" for i in range(width)
    )
    return (
        f"if(size(base) = {width}, array({', '.join(element_exprs)}), {generic_expr})"
    )


def _build_neighbour_pairs(minority_df: DataFrame, reach: float) -> DataFrame:
    """Build neighbour pairs with both rows' features, numbered consecutively in fit order."""
    neighbours_df = minority_df.select(
        "fit_no", *named(neighbour_id="key", neighbour="features")
    )
    pairs_df = (
        nearest_neighbours(minority_df, SMOTE_NEIGHBOURS, reach)
        .join(with_shuffle_hint(neighbours_df), ["fit_no", "neighbour_id"])
        .select(
            "fit_no",
            *named(base_id="key", base="features"),
            "neighbour_id",
            "neighbour",
        )
    )
    return with_row_number(pairs_df, "link_no", ["fit_no", "base_id", "neighbour_id"])


def _sample_neighbour_pairs(
    spark: SparkSession, fit_no: int, fit: ClassSizes, links: range, seed: int
) -> DataFrame:
    """Sample a neighbour pair and an interpolation step for each synthetic row the fit needs."""
    n_partitions = 1 + math.isqrt(fit.excess) // _SAMPLING_TASK_SCALE
    pair_index_expr = random_int_below(len(links), seed, "link", str(fit_no), "id")
    return spark.range(1, fit.excess + 1, numPartitions=n_partitions).select(
        *named(
            fit_no=str(fit_no),
            key="id",
            label=str(fit.minority),
            link_no=f"{links.start}L + {pair_index_expr}",
            step=random_uniform(seed, "step", str(fit_no), "id"),
        )
    )


def summarise_synthetic_lineage(
    folds_df: DataFrame, balanced_df: DataFrame, key: str, n_fits: int
) -> DataFrame:
    """Count synthetic rows and list the neighbours used per base row and ``left_out`` fold."""
    lineage_df = (
        balanced_df.filter("synthetic")
        .groupBy(*named(**{key: "base_id"}, left_out="fit_no"), "neighbour_id")
        .count()
        .groupBy(key, "left_out")
        .agg(*named(n="sum(count)", partners="sort_array(collect_list(neighbour_id))"))
    )
    lineage_cols = named(
        n_synthetic="coalesce(n, 0)", partner_ids="coalesce(partners, array())"
    )
    return (
        folds_df.selectExpr(
            key, "fold", f"explode(sequence(0, {n_fits - 1})) AS left_out"
        )
        .join(materialize_with_join_hint(lineage_df), [key, "left_out"], "left")
        .select(key, "left_out", "fold", *lineage_cols)
    )
