"""Queries that split the responses and encode their features."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.operators import encoding, splitting
from rarecast.settings import DEFAULTS
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign labelled responses to train or test, preserving exact class proportions."""
    responses_df = read_table(spark, data_dir, "responses")
    split_df = splitting.stratified_split(
        responses_df, ROLES, DEFAULTS.test_share, DEFAULTS.seed
    )
    return split_df.select(ROLES.key, ROLES.target, "data_split")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend ``stratified_split`` with a stratified validation set of 10% of the training rows."""
    responses_df = read_table(spark, data_dir, "responses")
    split_df = splitting.stratified_split(
        responses_df,
        ROLES,
        DEFAULTS.test_share,
        DEFAULTS.seed,
        DEFAULTS.validation_share,
    )
    return split_df.select(ROLES.key, ROLES.target, "data_split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled response to one of five equally sized stratified folds."""
    return _load_responses_with_folds(spark, data_dir).select(
        ROLES.key, ROLES.target, "fold"
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the responses with the training median or mode."""
    responses_df = read_table(spark, data_dir, "responses")
    return encoding.impute(responses_df, responses_df, ROLES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the holdout set's numeric features using training set statistics."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("responses", "holdout")
    )
    return encoding.standardise(test_df, train_df, ROLES)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsely one-hot encode holdout categorical features and sites using training categories."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("responses", "holdout")
    )
    return encoding.sparse_one_hot(
        test_df, train_df, ROLES, [*ROLES.categorical, "site_id"]
    )


def encoded_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encoded model input columns in order, with their fitted statistics."""
    return encoding.build_feature_catalog(
        read_table(spark, data_dir, "responses"), ROLES
    )


def out_of_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled response using statistics fitted only on the other folds."""
    return encoding.encode_out_of_fold(
        _load_responses_with_folds(spark, data_dir), ROLES, DEFAULTS.cv_folds
    )


def _load_responses_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    responses_df = read_table(spark, data_dir, "responses")
    return splitting.stratified_folds(
        responses_df, ROLES, DEFAULTS.cv_folds, DEFAULTS.seed
    )
