"""Queries that profile the responses and compare them with the holdout set and new submissions."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.operators import comparison, correlation, profile, statistics
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES, WELLBEING


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing-value statistics of each column."""
    return profile.profile_columns(
        read_table(spark, data_dir, "responses"), [*WELLBEING.columns]
    )


def duplicate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate responses with identical values in every survey column."""
    responses_df = read_table(spark, data_dir, "responses")
    return profile.find_duplicate_groups(responses_df, ROLES.key, [*WELLBEING.columns])


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses per label."""
    responses_df = read_table(spark, data_dir, "responses")
    return profile.target_balance(responses_df, ROLES.target, WELLBEING.class_names)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each categorical value."""
    return profile.category_counts(
        read_table(spark, data_dir, "responses"), ROLES.categorical
    )


def category_target_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate for each categorical value."""
    return profile.category_target_rates(
        read_table(spark, data_dir, "responses"), ROLES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric features and the label."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "responses"), ROLES
    )


def top_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four numeric features most strongly correlated with the label."""
    top_features_df = correlation.top_target_correlations(
        read_table(spark, data_dir, "responses"), ROLES
    )
    return top_features_df.select("place", "feature", "correlation", "n_pairs")


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and quartiles for each numeric feature."""
    counts_df = statistics.value_counts(
        read_table(spark, data_dir, "responses"), ROLES.numeric
    )
    return statistics.describe(counts_df, ["feature"]).drop("n_gaps")


def site_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and quartiles for each numeric feature, grouped by collection site."""
    responses_df = read_table(spark, data_dir, "responses").filter(
        "site_id IS NOT NULL"
    )
    counts_df = statistics.value_counts(responses_df, ROLES.numeric, ["site_id"])
    return statistics.describe(counts_df, ["site_id", "feature"]).drop("n_gaps")


def approx_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles per numeric feature in a single pass."""
    return statistics.approximate_describe(
        read_table(spark, data_dir, "responses"), ROLES.numeric
    )


def split_representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare means, missing values and positive rate between the training and holdout sets."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("responses", "holdout")
    )
    return comparison.compare_split_distributions(train_df, test_df, ROLES)


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout rows whose feature values also appear in the training set."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("responses", "holdout")
    )
    return comparison.find_train_test_overlap(train_df, test_df, ROLES)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout and submission categories unseen in training, which encode to all zeros."""
    submissions_df = read_table(spark, data_dir, "submissions")
    categorical_df = submissions_df.select(
        "submission_id", ROLES.key, *ROLES.categorical
    )
    source_dfs = {
        "holdout": read_table(spark, data_dir, "holdout"),
        "submissions": categorical_df.distinct(),
    }
    return comparison.find_unseen_categories(
        read_table(spark, data_dir, "responses"), source_dfs, ROLES
    )
