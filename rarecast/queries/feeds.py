"""Batch and streaming queries over the submission, outcome, raw CSV and prediction feeds."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.functions.values import named
from rarecast.operators.combining import union_by_name
from rarecast.operators.feeds import align_labels
from rarecast.plans.records import merge_submissions
from rarecast.sources.models import serving_model_from_terms
from rarecast.sources.scratch import new_scratch_dir
from rarecast.sources.tables import read_table, stream_table
from rarecast.streaming import intake, monitoring
from rarecast.streaming.sinks import run_streams
from rarecast.wellbeing import ROLES, WELLBEING


def label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response's latest features to its latest label, keeping unmatched rows of both."""
    feed_dfs = (
        read_table(spark, data_dir, name) for name in ("submissions", "outcomes")
    )
    return align_labels(*feed_dfs, ROLES)


def response_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected submissions into a stored copy of the responses."""
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("submissions", "responses")
    )
    merged_df = merge_submissions(
        *input_dfs, new_scratch_dir(spark, "workspace"), ROLES
    )
    return merged_df.drop("submitted_at")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV line stream and count accepted, positive and quarantined lines per file."""
    lines_df = stream_table(spark, data_dir, "csv_lines")
    tables = intake.build_ingest_tables(
        lines_df, new_scratch_dir(spark, "workspace"), WELLBEING
    )
    run_streams(tables)
    count_exprs = named(
        n_accepted=f"count({ROLES.target})",
        n_positive=f"count_if({ROLES.target} = 1)",
        n_quarantined="count(reason)",
    )
    return (
        union_by_name(table.read() for table in tables)
        .groupBy("file_path")
        .agg(*count_exprs)
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed submission with the saved model."""
    saved_model = serving_model_from_terms(
        read_table(spark, data_dir, "model_terms"), ROLES
    )
    submissions_df = stream_table(spark, data_dir, "submissions")
    scores_table = intake.submission_scores(
        submissions_df, new_scratch_dir(spark, "workspace"), saved_model.model
    )
    run_streams([scores_table])
    return scores_table.read()


def stream_labelled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the submission and outcome streams and return the labelled records."""
    feed_dfs = (
        stream_table(spark, data_dir, name) for name in ("submissions", "outcomes")
    )
    joined_table = intake.paired_forms(
        *feed_dfs, new_scratch_dir(spark, "workspace"), ROLES
    )
    run_streams([joined_table])
    return intake.filter_labelled_records(joined_table)


def stream_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily missing values and moments of the numeric features in streamed submissions."""
    submissions_df = stream_table(spark, data_dir, "submissions")
    profile_table = monitoring.daily_profile(
        submissions_df, new_scratch_dir(spark, "workspace"), ROLES
    )
    run_streams([profile_table])
    return profile_table.read()


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily confusion counts and metrics from the prediction stream."""
    scores_df = stream_table(spark, data_dir, "predictions")
    confusion_table = monitoring.daily_confusion(
        scores_df, new_scratch_dir(spark, "workspace"), ROLES.target
    )
    run_streams([confusion_table])
    return confusion_table.read()
