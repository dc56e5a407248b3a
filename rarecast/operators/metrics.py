"""Ranking metrics, decision thresholds and reports, from the threshold counts in ``curves``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.confusion import (
    BALANCED_ACCURACY,
    BEST_F1_THRESHOLD_AGG,
    DEFAULT_THRESHOLD,
    F1,
    CONFUSION_COLUMNS,
    PRECISION,
    RECALL,
    confusion_counts,
    classification_report_entries,
)
from rarecast.functions.values import double, named, quoted, ratio_or_zero
from rarecast.operators.combining import materialize_with_join_hint
from rarecast.operators.curves import compute_threshold_counts
from rarecast.operators.profile import unpivot_categories
from rarecast.roles import ColumnRoles

# Metrics available for comparing candidates, trials and features.
SCORERS = ("average_precision", "roc_auc", "f1", "recall")

RANKING_AGGREGATES = {
    "n_rows": "sum(positives + negatives)",
    "n_positive": "sum(positives)",
    # Sum of recall increments times precision, without the interpolation of Spark's areaUnderPR.
    "average_precision": ratio_or_zero(
        "sum(positives * (tp / (tp + fp)))", "sum(positives)"
    ),
    # Probability that a positive scores higher than a negative, with ties counted as half.
    "roc_auc": (
        "try_divide(sum(positives * (tn + negatives / 2)), double(sum(positives)) * sum(negatives))"
    ),
}


def validate_scoring(scoring: str) -> None:
    """Raise ``ValueError`` if ``scoring`` is not in ``SCORERS``."""
    if scoring not in SCORERS:
        raise ValueError(f"unknown scoring {scoring!r}; choose one of {SCORERS}")


def ranking_metrics(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute group sizes, average precision (0 if no positives) and ROC-AUC (null if one class)."""
    return thresholds_df.groupBy(*by).agg(*named(**RANKING_AGGREGATES))


def compute_scorer_metrics(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``SCORERS`` per group. F1 and recall treat score > 0.5 as positive."""
    confusion_aggs = confusion_counts(f"score > {double(DEFAULT_THRESHOLD)}")
    return (
        thresholds_df.groupBy(*by)
        .agg(*named(**RANKING_AGGREGATES, **confusion_aggs))
        .select("*", *named(f1=F1, recall=RECALL))
        .select(*by, "n_rows", *SCORERS)
    )


def metrics_at_best_threshold(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ranking metrics, F1-optimal ``threshold`` and metrics at that value."""
    metric_cols = named(
        f1=F1, precision=PRECISION, recall=RECALL, balanced_accuracy=BALANCED_ACCURACY
    )
    return (
        thresholds_df.groupBy(*by)
        .agg(
            *named(
                **RANKING_AGGREGATES,
                n_thresholds="count(*)",
                best=BEST_F1_THRESHOLD_AGG,
            )
        )
        .select(*by, *RANKING_AGGREGATES, "n_thresholds", "best.*")
        .select("*", *metric_cols)
    )


def confusion_matrix(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot the four confusion counts from ``metrics_at_best_threshold``, including zeros."""
    unpivot_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)"
    unpivoted_df = metrics_df.select(*by, "threshold", F.expr(unpivot_expr))
    return unpivoted_df.select(*by, "actual", "predicted", "threshold", "n_rows")


def classification_report(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Derive per-class precision, recall, F1 and support, plus accuracy and averages, from counts."""
    return metrics_df.select(*by, F.inline(F.expr(classification_report_entries())))


def metrics_at_held_out_threshold(
    validation_df: DataFrame, test_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Select each group's threshold on the validation counts and evaluate it on the test counts.

    ``in_sample_f1`` is the optimistic F1 obtained by tuning the threshold on the test set itself.
    """
    best_thresholds_df = metrics_at_best_threshold(validation_df, by).select(
        *by, "threshold", *named(validation_f1="f1")
    )
    return (
        test_df.join(materialize_with_join_hint(best_thresholds_df), list(by))
        .groupBy(*best_thresholds_df.columns)
        .agg(
            *named(**confusion_counts("score >= threshold"), in_sample_f1=f"max({F1})")
        )
        .select(
            *best_thresholds_df.columns,
            *CONFUSION_COLUMNS,
            *named(f1=F1, balanced_accuracy=BALANCED_ACCURACY),
            "in_sample_f1",
        )
    )


def subgroup_metrics(
    scored_df: DataFrame, forms_df: DataFrame, roles: ColumnRoles, by: Sequence[str]
) -> DataFrame:
    """Compute ranking metrics and mean score per group and categorical value in ``forms_df``."""
    passthrough_cols = [*by, "label", "score"]
    categories_df = forms_df.select(roles.key, *map(quoted, roles.categorical))
    joined_df = scored_df.select(roles.key, *passthrough_cols).join(
        categories_df, roles.key
    )
    subgroup_cols = [*by, "feature", "category"]
    mean_score = "sum(score * (positives + negatives)) / sum(positives + negatives)"
    return (
        compute_threshold_counts(
            unpivot_categories(joined_df, roles.categorical, passthrough_cols),
            subgroup_cols,
        )
        .groupBy(*subgroup_cols)
        .agg(*named(**RANKING_AGGREGATES, mean_score=mean_score))
        .select(
            *subgroup_cols,
            "n_rows",
            "n_positive",
            "mean_score",
            "average_precision",
            "roc_auc",
        )
    )
