"""Daily metrics for submissions and logged predictions. Late rows update their event date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.confusion import (
    BALANCED_ACCURACY,
    DEFAULT_THRESHOLD,
    F1,
    PRECISION,
    RECALL,
    confusion_counts,
)
from rarecast.functions.values import (
    typed_array,
    double,
    finite,
    index_to_name,
    named,
    quoted,
)
from rarecast.operators.curves import usable_scores
from rarecast.operators.statistics import sample_stddev_expr
from rarecast.roles import ColumnRoles
from rarecast.streaming.sinks import UpsertTable


def daily_profile(
    submissions_df: DataFrame, workspace: str, roles: ColumnRoles
) -> UpsertTable:
    """Build a table of daily missing-value counts and summary statistics per numeric feature.

    Submissions are deduplicated by ID before aggregation.
    """
    features_expr = typed_array(map(quoted, roles.numeric), "double")
    value_expr = finite("answer")
    agg_exprs = {
        "n_rows": "count(*)",
        "n_missing": "count_if(answer IS NULL OR isnan(answer))",
        "mean": f"avg({value_expr})",
        "std": sample_stddev_expr(value_expr),
        "min_value": f"min({value_expr})",
        "max_value": f"max({value_expr})",
    }
    profile_df = (
        submissions_df.select(
            "submission_id", *named(day="date(submitted_at)", answers=features_expr)
        )
        .dropDuplicates(["submission_id"])
        .select("day", F.posexplode("answers").alias("feature_no", "answer"))
        .groupBy("day", "feature_no")
        .agg(*named(**agg_exprs))
        .select(
            "day",
            index_to_name(roles.numeric, "feature_no").alias("feature"),
            *agg_exprs,
        )
    )
    return UpsertTable(
        profile_df, f"{workspace}/streams/daily_profile", ["day", "feature"]
    )


def daily_confusion(
    predictions_df: DataFrame,
    workspace: str,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> UpsertTable:
    """Build a table of daily confusion matrix counts and derived metrics per model."""
    derived_cols = named(
        day="date(scored_at)", positives="label", negatives="1 - label"
    )
    metric_cols = named(
        precision=PRECISION, recall=RECALL, f1=F1, balanced_accuracy=BALANCED_ACCURACY
    )
    confusion_df = (
        usable_scores(predictions_df, target)
        .select("model_name", "score", *derived_cols)
        .groupBy("model_name", "day")
        .agg(*named(**confusion_counts(f"score >= {double(threshold)}")))
        .select("*", *metric_cols)
    )
    return UpsertTable(
        confusion_df, f"{workspace}/streams/daily_confusion", ["model_name", "day"]
    )
