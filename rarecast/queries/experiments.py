"""Queries over the history of benchmark and hyperparameter tuning runs."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.functions.values import named
from rarecast.operators import benchmarks, trials
from rarecast.plans.records import export_summaries
from rarecast.settings import DEFAULTS
from rarecast.sources import run_log
from rarecast.sources.scratch import new_scratch_dir
from rarecast.sources.tables import read_table


def benchmark_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidates in each benchmark run by mean score."""
    return benchmarks.leaderboard(read_table(spark, data_dir, "cv_results"))


def benchmark_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's JSON summary and read back its ranking and best candidate."""
    cv_results_df = read_table(spark, data_dir, "cv_results")
    return export_summaries(
        cv_results_df, new_scratch_dir(spark, "workspace")
    ).selectExpr(
        "run_id",
        "candidates.name AS ranking",
        "best.name AS best_candidate",
        "scoring",
        "imbalance_strategy",
        "best.per_fold AS best_per_fold",
        "best.mean_score AS best_mean",
        "best.std_score AS best_std",
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing benchmark metrics to a copy of the run log and return the new entries."""
    log_path = new_scratch_dir(spark, "run-log")
    run_log.append(read_table(spark, data_dir, "run_log"), log_path)
    entries_df = benchmarks.metric_entries(read_table(spark, data_dir, "cv_results"))
    appended_df = run_log.append_missing(entries_df, log_path)
    return appended_df.select(
        "run_id", "entry_name", *named(metric_value="double(entry_value)")
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the settings and best mean score of all logged runs."""
    return benchmarks.compare_runs(read_table(spark, data_dir, "run_log"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial and its hyperparameters for each tuning run."""
    return trials.select_best_trials(read_table(spark, data_dir, "trials"))


def tuning_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running best score by elapsed time for each tuning run."""
    return trials.tuning_progress(read_table(spark, data_dir, "trials"))


def tuning_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuning runs with remaining budget and the point where each would resume."""
    trials_df = read_table(spark, data_dir, "trials")
    return trials.build_resume_plan(
        trials_df, DEFAULTS.n_trials, DEFAULTS.timeout_seconds
    )
