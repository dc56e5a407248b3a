from collections import Counter

import numpy as np
import pytest

from rarecast.operators import splitting
from rarecast.operators.splitting import (
    ClassSizes,
    stratified_folds,
    compute_stratified_sizes,
    stratified_split,
)
from rarecast.queries import preparation
from rarecast.roles import ColumnRoles
from tests.brute_force import column, fit_reference_encoder, labelled, collect_records

ROLES = ColumnRoles("id", "y", ["x"], [])


def table(spark, n_negative, n_positive):
    label_expr = (
        f"CASE WHEN id < 0 THEN nullif(id, -2) ELSE bigint(id < {n_positive}) END AS y"
    )
    return spark.range(-2, n_negative + n_positive).selectExpr(
        "id", "1D AS x", label_expr
    )


def collect_split_assignments(df, split_col):
    return dict(df.select("id", split_col).collect())


def sizes(df, split_col):
    return {
        (split, y): n for split, y, n in df.groupBy(split_col, "y").count().collect()
    }


@pytest.mark.parametrize(
    ("classes", "share", "taken"),
    [
        ((1169, 31), 0.2, (234, 6)),
        ((50, 50), 0.07, (3, 4)),
        ((1, 1), 0.2, (0, 1)),
        ((9, 0), 0.2, (2, 0)),
        ((0, 0), 0.2, (0, 0)),
        ((10**13, 1), 0.1, (10**12 + 1, 0)),
    ],
)
def test_stratified_sizes_use_exact_arithmetic(classes, share, taken):
    assert compute_stratified_sizes(ClassSizes(*classes), share) == taken


def test_split_has_exact_sizes_and_only_labelled_rows(spark):
    split_df = stratified_split(table(spark, 1169, 31), ROLES, 0.2, seed=42)
    expected = {("test", 0): 234, ("test", 1): 6, ("train", 0): 935, ("train", 1): 25}
    assert sizes(split_df, "data_split") == expected


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = table(spark, 500, 40)
    baseline = collect_split_assignments(
        stratified_split(df, ROLES, 0.2, 42), "data_split"
    )
    assert (
        collect_split_assignments(
            stratified_split(df.repartition(5), ROLES, 0.2, 42), "data_split"
        )
        == baseline
    )
    reseeded = collect_split_assignments(
        stratified_split(df, ROLES, 0.2, 43), "data_split"
    )
    assert reseeded != baseline
    assert Counter(reseeded.values()) == Counter(baseline.values())


def test_multi_pass_search_finds_same_fold_boundaries(spark, monkeypatch):
    df = table(spark, 20_000, 700)
    expected = collect_split_assignments(stratified_folds(df, ROLES, 3, 1), "fold")
    monkeypatch.setattr(splitting, "_FEW_ROWS", 0)
    assert (
        collect_split_assignments(stratified_folds(df, ROLES, 3, 1), "fold") == expected
    )


def test_test_split_is_uniformly_distributed_over_keys(spark):
    split_df = stratified_split(table(spark, 50_000, 0), ROLES, 0.2, 42)
    keys = column(collect_records(split_df.filter("data_split = 'test'")), "id")
    for buckets in (keys // 5000, keys % 10):
        assert np.abs(np.bincount(buckets) - 1000).max() < 120


def test_validation_rows_come_only_from_training_split(spark):
    df = table(spark, 1169, 31)
    two_way_assignments = collect_split_assignments(
        stratified_split(df, ROLES, 0.2, 42), "data_split"
    )
    three_way_df = stratified_split(df, ROLES, 0.2, 42, validation_share=0.1)
    merged_df = three_way_df.replace("validation", "train")
    assert collect_split_assignments(merged_df, "data_split") == two_way_assignments
    split_sizes = sizes(three_way_df, "data_split")
    assert (split_sizes["validation", 0], split_sizes["validation", 1]) == (93, 3)


@pytest.mark.parametrize("classes", [(103, 13), (7, 2), (0, 5), (6, 9)])
def test_fold_sizes_differ_by_at_most_one_row(spark, classes):
    fold_sizes = sizes(stratified_folds(table(spark, *classes), ROLES, 5, 42), "fold")
    counts = np.array(
        [[fold_sizes.get((fold, y), 0) for y in (0, 1)] for fold in range(5)]
    )
    assert tuple(counts.sum(axis=0)) == classes
    assert np.ptp(counts, axis=0).max() <= 1
    assert np.ptp(counts.sum(axis=1)) <= 1


@pytest.mark.parametrize("share", [0, 1, -0.1, float("nan")])
def test_rejects_split_fractions_outside_open_unit_interval(spark, share):
    with pytest.raises(ValueError, match="test share"):
        stratified_split(table(spark, 9, 1), ROLES, share, 42)
    with pytest.raises(ValueError, match="validation share"):
        stratified_split(table(spark, 9, 1), ROLES, 0.2, 42, share)


@pytest.mark.parametrize("n_folds", [1, 5])
def test_rejects_too_few_or_too_many_folds(spark, n_folds):
    with pytest.raises(ValueError, match="folds"):
        stratified_folds(table(spark, 4, 3), ROLES, n_folds, 42)


@pytest.mark.parametrize(
    ("query", "name", "shares"),
    [
        (preparation.stratified_split, "data_split", {"train": 0.8, "test": 0.2}),
        (
            preparation.validation_split,
            "data_split",
            dict(train=0.72, validation=0.08, test=0.2),
        ),
        (preparation.stratified_folds, "fold", dict.fromkeys(range(5), 0.2)),
    ],
)
def test_queries_assign_each_labelled_record_exactly_once(
    spark, awkward_dir, query, name, shares
):
    actual = collect_records(query(spark, awkward_dir).orderBy("response_id"))
    records = labelled(awkward_dir)
    for col_name in ("response_id", "depression_label"):
        assert (column(actual, col_name) == column(records, col_name)).all()
    expected = {split: fraction * len(records) for split, fraction in shares.items()}
    assert Counter(row[name] for row in actual) == pytest.approx(expected, abs=2)


def test_out_of_fold_features_are_fitted_without_held_out_fold(spark, awkward_dir):
    actual = collect_records(
        preparation.out_of_fold_features(spark, awkward_dir).orderBy("response_id")
    )
    records = [
        record | row for record, row in zip(labelled(awkward_dir), actual, strict=True)
    ]
    for fold in range(5):
        held_out = [record for record in records if record["fold"] == fold]
        encode = fit_reference_encoder(
            [record for record in records if record["fold"] != fold]
        )
        np.testing.assert_allclose(
            column(held_out, "features"), encode(held_out), atol=1e-8
        )
