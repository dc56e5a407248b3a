"""Queries that handle class imbalance through oversampling and class weights."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.functions.values import named
from rarecast.learning.training import TrainingSets
from rarecast.learning.validation import Validation
from rarecast.operators import imbalance
from rarecast.operators.encoding import as_single_fit
from rarecast.operators.neighbours import APPROXIMATE_RADIUS_FACTOR, nearest_neighbours
from rarecast.settings import DEFAULTS
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority row's three nearest minority neighbours in the encoded feature space."""
    return _find_minority_neighbours(read_table(spark, data_dir, "responses"), 1.0)


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``minority_neighbours`` with a search that scans far fewer cells."""
    return _find_minority_neighbours(
        read_table(spark, data_dir, "responses"), APPROXIMATE_RADIUS_FACTOR
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded training rows plus synthetic minority rows that balance the classes."""
    training_sets = TrainingSets.of_all(read_table(spark, data_dir, "responses"), ROLES)
    return imbalance.oversample(
        training_sets.rows, training_sets.sizes, DEFAULTS.seed
    ).select(
        "synthetic",
        *named(row_id="key", **{ROLES.target: "bigint(label)"}),
        "base_id",
        "neighbour_id",
        "step",
        "features",
    )


def smote_within_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lineage of each fold's synthetic rows to show that no held-out rows leak in."""
    responses_df = read_table(spark, data_dir, "responses")
    validation = Validation.by_folds(
        responses_df, ROLES, DEFAULTS.cv_folds, DEFAULTS.seed
    )
    training_sets = validation.rebalanced("smote").sets
    return imbalance.summarise_synthetic_lineage(
        training_sets.folded, training_sets.rows, ROLES.key, DEFAULTS.cv_folds
    )


def imbalance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled row's weight under balanced and fixed positive class weighting."""
    labelled_df = as_single_fit(
        ROLES.labelled(read_table(spark, data_dir, "responses"))
    )
    class_counts = imbalance.count_training_classes(labelled_df, ROLES.target, 1)
    return labelled_df.select(
        "*", *named(fit_no="0", label=f"int({ROLES.target})")
    ).select(
        ROLES.key,
        ROLES.target,
        imbalance.balanced_weight_column(class_counts).alias("weight_balanced"),
        imbalance.fixed_weight_column().alias("weight_fixed"),
    )


def _find_minority_neighbours(
    responses_df: DataFrame, radius_factor: float
) -> DataFrame:
    training_sets = TrainingSets.of_all(responses_df, ROLES)
    minority_df = imbalance.select_minority_rows(
        training_sets.rows, training_sets.sizes
    )
    neighbours_df = nearest_neighbours(
        minority_df, imbalance.SMOTE_NEIGHBOURS, radius_factor
    )
    return neighbours_df.select(
        *named(**{ROLES.key: "key"}), "place", "neighbour_id", "distance"
    )
