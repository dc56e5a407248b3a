"""Queries that aggregate survey responses into chart data."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.operators import correlation, distributions
from rarecast.operators.statistics import describe, value_counts
from rarecast.sources.scratch import checkpoint
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES, WELLBEING


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each numeric feature, with automatically chosen bins."""
    responses_df = read_table(spark, data_dir, "responses")
    integer_cols = distributions.whole_number_columns(responses_df)
    return distributions.histograms(
        *_compute_counts_and_stats(responses_df), integer_cols
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric feature, overall and per class."""
    counts_df = value_counts(
        read_table(spark, data_dir, "responses"), ROLES.numeric, [ROLES.target]
    )
    return distributions.box_statistics(counts_df, ROLES.target)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual values that fall outside their feature's box plot whiskers."""
    responses_df = read_table(spark, data_dir, "responses")
    stats_df = describe(value_counts(responses_df, ROLES.numeric), ["feature"])
    return distributions.box_outliers(responses_df, ROLES, stats_df)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a density curve for each numeric feature, to overlay on its histogram."""
    responses_df = read_table(spark, data_dir, "responses")
    return distributions.density_curves(*_compute_counts_and_stats(responses_df))


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair plot's diagonal: per-class densities of the top label-correlated features."""
    labelled_df = ROLES.labelled(read_table(spark, data_dir, "responses"))
    features = list(_get_top_feature_ranges(labelled_df))
    counts_df = value_counts(labelled_df, features, [ROLES.target])
    return distributions.class_density_curves(counts_df, ROLES.target, features)


def pair_plot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair plot's off-diagonal: binned class counts for each pair of top features."""
    responses_df = read_table(spark, data_dir, "responses")
    return correlation.pair_plot_cells(
        responses_df, ROLES, _get_top_feature_ranges(responses_df)
    )


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct points of the two scatter plots, with response counts per class."""
    responses_df = read_table(spark, data_dir, "responses")
    return correlation.scatter_points(responses_df, ROLES, WELLBEING.scatter_plots)


def _compute_counts_and_stats(responses_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    counts_df = value_counts(responses_df, ROLES.numeric)
    return counts_df, checkpoint(describe(counts_df, ["feature"]))


def _get_top_feature_ranges(responses_df: DataFrame) -> dict[str, tuple[float, float]]:
    return correlation.top_feature_ranges(
        correlation.top_target_correlations(responses_df, ROLES)
    )
