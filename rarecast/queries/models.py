"""Queries that train classifiers on the responses or apply saved models to the holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.values import create_literal_df, index_to_name, named
from rarecast.learning import candidates
from rarecast.learning.linear import score_with_models
from rarecast.learning.training import Model, fit_model
from rarecast.operators import importance
from rarecast.operators.curves import labelled_scores, compute_threshold_counts
from rarecast.operators.metrics import ranking_metrics
from rarecast.operators.ordering import with_single_partition_rank
from rarecast.settings import DEFAULTS
from rarecast.sources import models
from rarecast.sources.scratch import new_scratch_dir
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES


def logreg_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted without class rebalancing."""
    model = _fit_candidate(spark, data_dir, candidates.LOGREG, "none")
    terms = zip(["intercept", *model.encoder.names], [model.intercept, *model.weights])
    records = ({"name": name, "coefficient": value} for name, value in terms)
    return create_literal_df(spark, records, "name string, coefficient double")


def weighted_logreg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set using logistic regression with balanced class weights."""
    return _holdout_scores(spark, data_dir, candidates.LOGREG, "class_weight")


def smote_logreg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression with SMOTE, save and reload it, then score the holdout set."""
    reloaded_model = _save_and_reload(
        spark, _fit_candidate(spark, data_dir, candidates.LOGREG, "smote")
    )
    return reloaded_model.score(read_table(spark, data_dir, "holdout")).select(
        ROLES.key, "score"
    )


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set using a random forest with balanced class weights."""
    return _holdout_scores(spark, data_dir, candidates.RANDOM_FOREST, "class_weight")


def gradient_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set using shallow gradient-boosted trees fitted with SMOTE."""
    return _holdout_scores(spark, data_dir, candidates.GRADIENT_BOOSTING, "smote")


def depthwise_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set using depth-wise boosting.

    The model uses deeper trees, a low learning rate and a fixed positive class weight.
    """
    return _holdout_scores(
        spark, data_dir, candidates.DEPTHWISE_BOOSTING, "class_weight"
    )


def leafwise_boosting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set using boosted trees with a leaf limit and balanced class weights."""
    return _holdout_scores(
        spark, data_dir, candidates.LEAFWISE_BOOSTING, "class_weight"
    )


def boosted_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a leaf-wise boosting model and return its tree nodes.

    Each tree has at most 31 L2-regularised leaves, with at least 20 rows per leaf.
    """
    responses_df = read_table(spark, data_dir, "responses")
    learner = candidates.Learner.default(
        candidates.LEAFWISE_BOOSTING, {"min_leaf": 20, "l2": 1.0}
    )
    model = fit_model(
        responses_df, ROLES, learner, "class_weight", DEFAULTS.seed, exact_leaves=True
    )
    return _save_and_reload(spark, model).nodes(spark)


def forest_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a saved forest with separate depth, split size and leaf size limits."""
    responses_df = read_table(spark, data_dir, "responses")
    tree_params = {"depth": 20, "min_split": 20, "min_leaf": 5}
    learner = candidates.Learner.default(candidates.RANDOM_FOREST, tree_params)
    model = fit_model(responses_df, ROLES, learner, "none", DEFAULTS.seed)
    return _save_and_reload(spark, model).nodes(spark)


def saved_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by average precision on the holdout set."""
    saved_models = models.models_from_terms(
        read_table(spark, data_dir, "model_terms"), ROLES
    )
    holdout_df = read_table(spark, data_dir, "holdout")
    scored_df = score_with_models(
        holdout_df, ROLES, [list(saved_models.values())], F.lit(0)
    )
    counts_df = compute_threshold_counts(
        labelled_scores(scored_df, ROLES.target), ["model_no"]
    )
    metrics_df = ranking_metrics(counts_df, ["model_no"]).select(
        index_to_name(list(saved_models), "model_no").alias("stage"),
        "n_rows",
        *named(pr_auc="average_precision"),
        "roc_auc",
    )
    return with_single_partition_rank(metrics_df, ["-round(pr_auc, 9)", "stage"])


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the saved model's average precision when each feature is permuted."""
    saved_model = models.serving_model_from_terms(
        read_table(spark, data_dir, "model_terms"), ROLES
    )
    holdout_df = read_table(spark, data_dir, "holdout")
    return importance.permutation_importance(
        holdout_df, ROLES, saved_model.model.score, DEFAULTS.scoring, DEFAULTS.seed
    )


def _fit_candidate(
    spark: SparkSession, data_dir: str, candidate: str, strategy: str
) -> Model:
    responses_df = read_table(spark, data_dir, "responses")
    learner = candidates.Learner.default(candidate)
    return fit_model(responses_df, ROLES, learner, strategy, DEFAULTS.seed)


def _save_and_reload(spark: SparkSession, model: Model) -> Model:
    workspace = new_scratch_dir(spark, "workspace")
    models.publish_model(spark, workspace, models.BASELINE, model, {})
    return models.load_model(spark, workspace).model


def _holdout_scores(
    spark: SparkSession, data_dir: str, candidate: str, strategy: str
) -> DataFrame:
    model = _fit_candidate(spark, data_dir, candidate, strategy)
    return model.score(read_table(spark, data_dir, "holdout")).select(
        ROLES.key, "score"
    )
