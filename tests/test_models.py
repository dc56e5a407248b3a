from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarecast.learning import logistic
from rarecast.learning.candidates import DEFAULT_PARAMS, Learner
from rarecast.learning.linear import LinearModel, score_with_models
from rarecast.learning.training import fit_model
from rarecast.operators import combining
from rarecast.operators.encoding import Encoder, Term
from rarecast.queries import models
from rarecast.roles import ColumnRoles
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES
from tests import brute_force
from tests.brute_force import (
    assert_same_rows,
    column,
    fit_reference_encoder,
    labelled,
    collect_records,
)


def labels_and_scores(scores_df, data_dir):
    scores_by_id = dict(scores_df.select("response_id", "score").collect())
    records = labelled(data_dir, "holdout")
    return column(records, "depression_label"), np.array(
        [scores_by_id[r["response_id"]] for r in records]
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_coefficients_minimise_regularised_log_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = labelled(data_dir)
    vectors = fit_reference_encoder(records)(records)
    labels = column(records, "depression_label")
    expected = brute_force.fit_reference_logistic(
        vectors, labels, np.ones(len(records))
    )
    actual = collect_records(models.logreg_coefficients(spark, data_dir))
    assert column(actual, "name").tolist()[:2] == ["intercept", "age"]
    assert "gender_" in column(actual, "name")
    np.testing.assert_allclose(
        column(actual, "coefficient"), np.roll(expected, 1), atol=1e-6
    )


@pytest.mark.parametrize(("solver", "tolerance"), [("newton", 1e-7), ("lbfgs", 1e-3)])
def test_weighted_logreg_scores_match_reference_solution(
    spark, small_dir, monkeypatch, solver, tolerance
):
    monkeypatch.setattr(models, "fit_model", partial(fit_model, solver=solver))
    records = labelled(small_dir)
    encode = fit_reference_encoder(records)
    labels = column(records, "depression_label")
    coefficients = brute_force.fit_reference_logistic(
        encode(records), labels, brute_force.balanced_weights(labels)
    )
    expected = brute_force.chances(encode(labelled(small_dir, "holdout")), coefficients)
    _, scores = labels_and_scores(
        models.weighted_logreg_scores(spark, small_dir), small_dir
    )
    np.testing.assert_allclose(scores, expected, atol=tolerance)


def test_separable_classes_with_outlier_converge_across_regularisation_strengths(spark):
    values = np.array([-3.0, -2, -1, 1, 2, 5000])
    labels = np.array([0, 0, 0, 1, 1, 1])
    df = spark.createDataFrame(
        [
            (0, label, 1.0, [value])
            for value, label in zip(values.tolist(), labels.tolist())
        ],
        "fit_no int, label int, weight double, features array<double>",
    )
    c_values = [0.001, 1.0, 100.0]
    for c, coefficients in zip(
        c_values, logistic.LogisticProblem(df, [1]).solve(c_values)[0]
    ):
        residuals = brute_force.chances(values[:, None], coefficients) - labels
        np.testing.assert_allclose(
            [residuals @ values + coefficients[0] / c, residuals.sum()], 0, atol=1e-6
        )


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_high_cardinality_features_are_scored_with_joins(
    spark, monkeypatch, capsys, broadcast_bytes, join
):
    monkeypatch.setattr(combining, "MAX_BROADCAST_BYTES", broadcast_bytes)
    roles = ColumnRoles("key", "label", numeric=[], categorical=["town", "school"])
    terms = [
        Term(f, f"c{n}", float(n == 7), 0, 1)
        for f in roles.categorical
        for n in range(500)
    ]
    model = LinearModel(
        roles, Encoder(tuple(terms)), tuple(n / 1000 for n in range(1000)), -1.0
    )
    categories = [
        ("c3", "c499"),
        ("c3", "c499"),
        (None, "c0"),
        ("unseen", None),
        ("", "C1"),
    ]
    df = spark.createDataFrame(
        [(key, *values) for key, values in enumerate(categories)],
        "key int, town string, school string",
    )
    expected = 1 / (1 + np.exp(1 - np.array([1.002, 1.002, 0.507, 0.507, 0])))
    for scored_df in (
        score_with_models(df, roles, [[model]], F.lit(0)),
        model.score(df),
    ):
        np.testing.assert_allclose(
            column(collect_records(scored_df.orderBy("key")), "score"), expected
        )
    assert scored_df.columns == [*df.columns, "score"]
    scored_df.explain()
    assert capsys.readouterr().out.count(join) == 2


def test_smote_logreg_detects_holdout_positives(spark, medium_dir):
    labels, scores = labels_and_scores(
        models.smote_logreg_scores(spark, medium_dir), medium_dir
    )
    assert brute_force.roc_auc(labels, scores) >= 0.9
    assert brute_force.average_precision(labels, scores) >= 0.3
    assert scores[labels == 1].mean() >= 0.7


@pytest.mark.parametrize(
    "candidate", [name for name in DEFAULT_PARAMS if name != "logreg"]
)
def test_small_ensemble_scores_edge_case_rows_and_learns_signal(
    spark, learnable_dir, monkeypatch, candidate
):
    monkeypatch.setitem(DEFAULT_PARAMS[candidate], "trees", 10)
    scores_df = getattr(models, f"{candidate}_scores")(spark, learnable_dir)
    scores = dict(scores_df.collect())
    assert len(scores) == read_table(spark, learnable_dir, "holdout").count()
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[-1] == scores[-2] == scores[899]
    assert brute_force.roc_auc(*labels_and_scores(scores_df, learnable_dir)) >= 0.95


def test_random_forest_is_independent_of_partitioning(responses, holdout):
    def fit_and_score(train_df):
        learner = Learner.default("random_forest", {"trees": 5, "depth": 4})
        model = fit_model(train_df, ROLES, learner, "none", seed=42)
        return collect_records(model.score(holdout).select("response_id", "score"))

    assert_same_rows(fit_and_score(responses.repartition(5)), fit_and_score(responses))


def test_training_rejects_single_class_or_unknown_strategy(responses):
    learner = Learner.default("logreg")
    with pytest.raises(ValueError, match="both classes"):
        fit_model(
            responses.filter("depression_label = 0"), ROLES, learner, "none", seed=42
        )
    with pytest.raises(ValueError, match="unknown imbalance strategy"):
        fit_model(responses, ROLES, learner, "undersample", seed=42)


@pytest.mark.parametrize(
    "query",
    [
        models.random_forest_scores,
        models.gradient_boosting_scores,
        models.depthwise_boosting_scores,
        models.leafwise_boosting_scores,
    ],
)
def test_full_size_ensemble_meets_holdout_metric_thresholds(spark, medium_dir, query):
    labels, scores = labels_and_scores(query(spark, medium_dir), medium_dir)
    assert ((0 <= scores) & (scores <= 1)).all()
    assert brute_force.roc_auc(labels, scores) >= 0.93
    assert 0.55 <= brute_force.average_precision(labels, scores) <= 0.95
