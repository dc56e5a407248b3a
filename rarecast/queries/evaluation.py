"""Model evaluation queries over logged prediction scores."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.functions.values import named
from rarecast.operators import curves, metrics
from rarecast.operators.estimates import approximate_ranking_metrics
from rarecast.plans.records import write_model_cards
from rarecast.sources.scratch import new_scratch_dir
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES

_GROUP_COLUMNS = ("model_name", "data_split")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve for each model."""
    return curves.pr_curve(_load_threshold_counts(spark, data_dir), _GROUP_COLUMNS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each model, dropping redundant points."""
    return curves.roc_curve(_load_threshold_counts(spark, data_dir), _GROUP_COLUMNS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC-AUC for each model."""
    return metrics.ranking_metrics(
        _load_threshold_counts(spark, data_dir), _GROUP_COLUMNS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate average precision (±0.005) and ROC-AUC (±0.002) without sorting distinct scores."""
    return approximate_ranking_metrics(
        _load_valid_scores(spark, data_dir), _GROUP_COLUMNS
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold that maximises F1 for each model."""
    return _load_best_threshold_metrics(spark, data_dir).select(
        *_GROUP_COLUMNS,
        "threshold",
        "f1",
        "precision",
        "recall",
        *named(n_flagged="tp + fp"),
        "n_thresholds",
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its best-F1 threshold."""
    return metrics.confusion_matrix(
        _load_best_threshold_metrics(spark, data_dir), _GROUP_COLUMNS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and average precision, recall, F1 and support at the best-F1 threshold."""
    return metrics.classification_report(
        _load_best_threshold_metrics(spark, data_dir), _GROUP_COLUMNS
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean score and positive rate in ten equal-frequency bins."""
    return curves.calibration_curve(
        _load_threshold_counts(spark, data_dir), _GROUP_COLUMNS
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's scores by true class."""
    histogram_df = curves.score_histogram(
        _load_threshold_counts(spark, data_dir), _GROUP_COLUMNS
    )
    return histogram_df.withColumnRenamed("label", ROLES.target)


def fold_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four scoring metrics for each model and validation fold."""
    group_cols = ["model_name", "fold"]
    scores_df = _load_valid_scores(spark, data_dir).filter(
        "data_split = 'validation' AND fold IS NOT NULL"
    )
    return metrics.compute_scorer_metrics(
        curves.compute_threshold_counts(scores_df, group_cols), group_cols
    )


def held_out_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test metrics at the threshold selected on its validation scores."""
    counts_df = _load_threshold_counts(spark, data_dir)
    validation_df = counts_df.filter("data_split = 'validation'")
    test_df = counts_df.filter("data_split = 'test'")
    return metrics.metrics_at_held_out_threshold(validation_df, test_df, ["model_name"])


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics per model and categorical value to find underperforming subgroups."""
    test_scores_df = _load_valid_scores(spark, data_dir).filter("data_split = 'test'")
    responses_df = read_table(spark, data_dir, "responses")
    return metrics.subgroup_metrics(test_scores_df, responses_df, ROLES, ["model_name"])


def model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a model card for each model with test scores and return the card data."""
    return write_model_cards(
        _load_valid_scores(spark, data_dir), new_scratch_dir(spark, "workspace")
    )


def _load_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.usable_scores(
        read_table(spark, data_dir, "predictions"), ROLES.target
    )


def _load_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_threshold_counts(
        _load_valid_scores(spark, data_dir), _GROUP_COLUMNS
    )


def _load_best_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.metrics_at_best_threshold(
        _load_threshold_counts(spark, data_dir), _GROUP_COLUMNS
    )
