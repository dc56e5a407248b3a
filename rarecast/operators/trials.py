"""Best trials, progress and remaining budget of hyperparameter tuning runs.

``trials_df`` is keyed by ``run_id`` and ``trial_no`` and may contain duplicates. A run's
optimization direction is taken from its first trial. Both directions are aggregated and one is
selected afterwards, which avoids joining the direction back to the trials.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import double, finite, named
from rarecast.operators.ordering import SLICE_COLUMN, with_running_aggregates

# A trial number has 32 bits, so a run has at most 2**16 slices of at most 2**16 trials.
_SLICE_BITS = 16

_FINISHED_CONDITION = "trial_state IN ('complete', 'failed')"


def select_best_trials(trials_df: DataFrame) -> DataFrame:
    """Return each run's best complete trial and its parameters; ties go to the earliest trial."""

    def best_trial_expr(loss_expr: str) -> str:
        trial_struct = "struct(trial_no, value, params)"
        return f"min_by({trial_struct}, struct({loss_expr}, trial_no)) FILTER (WHERE value IS NOT NULL)"

    summary_aggs = {
        "candidate": "min_by(candidate, trial_no)",
        "direction": "min_by(direction, trial_no)",
        "n_trials": "count(*)",
        "n_usable": "count(value)",
    }
    best_cols = named(
        best_trial_no="best.trial_no",
        best_value="best.value",
        best_params="best.params",
    )
    return (
        _deduplicate_trials(trials_df)
        .groupBy("run_id")
        .agg(
            *named(
                **summary_aggs,
                lowest=best_trial_expr("value"),
                highest=best_trial_expr("-value"),
            )
        )
        .withColumn("best", F.expr("if(direction = 'minimize', lowest, highest)"))
        .select("run_id", *summary_aggs, *best_cols)
    )


def tuning_progress(trials_df: DataFrame) -> DataFrame:
    """Return per trial the run's best objective so far, whether it improved, and elapsed time."""
    sliced_df = _deduplicate_trials(trials_df).select(
        "run_id",
        "trial_no",
        "value",
        "seconds",
        *named(low="value", high="value", opening="struct(trial_no, direction)"),
        F.expr(f"trial_no >> {_SLICE_BITS} AS {SLICE_COLUMN}"),
    )
    aggregations = {"low": "min", "high": "max", "seconds": "sum", "opening": "min"}
    is_minimizing = "opening_total.direction = 'minimize'"
    best_so_far = (
        f"if({is_minimizing}, least(low_before, value), greatest(high_before, value))"
    )
    return with_running_aggregates(
        sliced_df, ["run_id"], "trial_no", aggregations
    ).select(
        "run_id",
        "trial_no",
        *named(
            best_so_far=best_so_far,
            improved=f"NOT {best_so_far} <=> if({is_minimizing}, low_before, high_before)",
            elapsed_s="seconds_before + seconds",
        ),
    )


def build_resume_plan(
    trials_df: DataFrame, n_trials: int, timeout_seconds: float
) -> DataFrame:
    """Return runs with budget left and their next trial number. Unfinished trials use no budget."""
    return (
        _deduplicate_trials(trials_df)
        .groupBy("run_id")
        .agg(
            *named(
                n_finished=f"count_if({_FINISHED_CONDITION})",
                seconds_used=f"round(sum(if({_FINISHED_CONDITION}, seconds, 0D)), 6)",
                n_cut_off=f"count_if(NOT {_FINISHED_CONDITION})",
                next_trial_no="max(trial_no) + 1L",
            )
        )
        .filter(f"n_finished < {n_trials} AND seconds_used < {double(timeout_seconds)}")
        .select(
            "run_id",
            *named(
                trials_left=f"int({n_trials} - n_finished)",
                seconds_left=f"{double(timeout_seconds)} - seconds_used",
            ),
            "n_cut_off",
            "next_trial_no",
        )
    )


def _deduplicate_trials(trials_df: DataFrame) -> DataFrame:
    """Deduplicate trials and add ``seconds`` and ``value`` (a complete trial's finite objective)."""
    cleaned_cols = named(
        value=f"if(trial_state = 'complete', {finite('objective')}, NULL)",
        seconds=f"coalesce({finite('duration_s')}, 0D)",
    )
    return trials_df.select("*", *cleaned_cols).dropDuplicates(["run_id", "trial_no"])
