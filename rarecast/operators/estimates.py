"""Approximate ranking metrics from bucketed scores, with a guaranteed error bound.

Scores are counted in buckets of equal width in log-odds, so resolution is highest near 0 and 1,
where scores concentrate. Only the order within a bucket is lost. The best- and worst-case orders
bound the true metrics, and the rare group whose bounds are too wide is computed exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarecast.functions.values import double, named, ratio_or_zero
from rarecast.operators.combining import materialize_with_join_hint
from rarecast.operators.curves import (
    CLASS_COUNTS,
    score_bucket_expr,
    compute_threshold_counts,
)
from rarecast.operators.metrics import RANKING_AGGREGATES, ranking_metrics
from rarecast.sources.scratch import checkpoint

MAX_PRECISION_ERROR = 0.005
MAX_AUC_ERROR = 0.002

# The log-odds of a double lie between -745 and 37, so a group has at most 3.3 million buckets.
_BUCKETS_PER_UNIT = 4096


def approximate_ranking_metrics(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``metrics.ranking_metrics``, usually with a single aggregation over the rows."""
    estimates_df = checkpoint(_estimate_metrics_with_error_bounds(scored_df, by))
    is_within_tolerance = f"precision_error < {double(MAX_PRECISION_ERROR)} AND auc_error < {double(MAX_AUC_ERROR)}"
    accepted_df = estimates_df.filter(is_within_tolerance).select(
        *by, *RANKING_AGGREGATES
    )
    fallback_groups_df = estimates_df.filter(f"NOT ({is_within_tolerance})").select(*by)
    if fallback_groups_df.isEmpty():
        return accepted_df
    if by:
        scored_df = scored_df.join(
            materialize_with_join_hint(fallback_groups_df), list(by), "left_semi"
        )
    return accepted_df.unionByName(
        ranking_metrics(compute_threshold_counts(scored_df, by), by)
    )


def _estimate_metrics_with_error_bounds(
    scored_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate each metric as the midpoint of its bounds, with half their range as maximum error."""
    descending_window = Window.partitionBy(*by).orderBy(F.desc("cell"))
    buckets_df = (
        scored_df.groupBy(*by, *named(cell=score_bucket_expr(_BUCKETS_PER_UNIT)))
        .agg(*named(**CLASS_COUNTS, tied="min(score) = max(score)"))
        .select(
            "*",
            F.sum("positives").over(descending_window).alias("tp"),
            F.sum("negatives").over(descending_window).alias("fp"),
        )
    )
    # Precision is lowest at a bucket's first positive when it ranks below all the bucket's negatives.
    first_positive_tp = "(tp - positives + 1)"
    min_precision = (
        f"if(tied, tp / (tp + fp), {first_positive_tp} / ({first_positive_tp} + fp))"
    )
    max_precision = "if(tied, tp / (tp + fp), try_divide(tp, tp + fp - negatives))"
    n_pairs = "double(sum(positives)) * sum(negatives)"
    return buckets_df.groupBy(*by).agg(
        *named(
            n_rows="sum(positives + negatives)",
            n_positive="sum(positives)",
            average_precision=_mean_over_positives_expr(
                f"({max_precision} + {min_precision}) / 2"
            ),
            roc_auc=f"try_divide(sum(negatives * (tp - positives / 2)), {n_pairs})",
            precision_error=_mean_over_positives_expr(
                f"({max_precision} - {min_precision}) / 2"
            ),
            auc_error=ratio_or_zero(
                "sum(if(tied, 0D, positives / 2 * negatives))", n_pairs
            ),
        )
    )


def _mean_over_positives_expr(value_expr: str) -> str:
    return ratio_or_zero(f"sum(positives * ({value_expr}))", "sum(positives)")
