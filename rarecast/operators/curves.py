"""Exact threshold curves and score distributions for any number of models.

``scored_df`` has a ``label`` of 0 or 1 and a ``score`` in [0, 1]. All results are derived from its
*threshold counts*: one row per group and distinct score, holding the confusion counts at that
threshold. Tied scores therefore always cross a threshold together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.confusion import BEST_F1_THRESHOLD_AGG, PRECISION, ROWS
from rarecast.functions.values import is_binary_label, named, quoted
from rarecast.operators.combining import (
    broadcast_if_small,
    can_broadcast,
    compute_size_bytes,
    materialize_with_join_hint,
)
from rarecast.operators.distributions import TOLERANCE
from rarecast.operators.ordering import (
    with_running_aggregates,
    slice_by_value,
    with_count_below,
)
from rarecast.operators.tallies import counts_at_marks, positive_marks
from rarecast.sources.scratch import checkpoint

CALIBRATION_BINS = 10
HISTOGRAM_BINS = 30

CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}

_MIN_ROWS_TO_MERGE = 2**19
_MERGE_BUCKETS_PER_UNIT = 16
_POSITIVES_PER_RANGE = 2**10


def usable_scores(df: DataFrame, target: str) -> DataFrame:
    """Keep logged rows with a binary target and a score in [0, 1], and add a ``label`` column."""
    return labelled_scores(df.filter("score >= 0 AND score <= 1"), target)


def labelled_scores(df: DataFrame, target: str) -> DataFrame:
    """Keep rows with a binary target and add ``label``. Assumes the scores are already valid."""
    return df.filter(is_binary_label(target)).withColumn(
        "label", F.expr(f"int({quoted(target)})")
    )


def score_bucket_expr(buckets_per_unit: int) -> str:
    """Return SQL for a score's equal-width log-odds bucket, which is positive for scores > 0.5."""
    log_odds = (
        "CASE score WHEN 0 THEN -750D WHEN 1 THEN 40D ELSE ln(score / (1 - score)) END"
    )
    return f"ceil({log_odds} * {buckets_per_unit})"


def compute_threshold_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives``, ``negatives``, tp, fp, fn and tn per group and distinct ``score``.

    ``lower`` holds the next lower score and its class counts.
    """
    return _accumulate_confusion_counts(
        scored_df.groupBy(*by, "score").agg(*named(**CLASS_COUNTS)), by
    )


def compute_merged_threshold_counts(
    scored_df: DataFrame, by: Sequence[str], n_rows: int, n_positive: int
) -> DataFrame:
    """Compute compacted threshold counts that give identical ``metrics.compute_scorer_metrics``.

    Negatives with no positive between them can share a threshold. With a rare positive class,
    broadcasting the positive scores lets most rows be aggregated before the shuffle. If those
    scores are too large to broadcast, they are joined by score bucket instead. Either way, the
    stored output scales with the number of positives rather than the total row count.
    """
    if n_rows < _MIN_ROWS_TO_MERGE:
        return compute_threshold_counts(scored_df, by)
    if can_broadcast(8 * n_positive):
        broadcast_scores = scored_df.sparkSession.sparkContext.broadcast(
            positive_marks(scored_df, by)
        )
        try:
            return _accumulate_confusion_counts(
                counts_at_marks(scored_df, by, broadcast_scores), by
            )
        finally:
            broadcast_scores.destroy()
    # Pre-aggregate tied scores and use finer buckets to avoid skew on any one bucket.
    buckets_per_unit = max(_MERGE_BUCKETS_PER_UNIT, n_positive // _POSITIVES_PER_RANGE)
    score_counts_df = scored_df.groupBy(*by, "score").agg(*named(**CLASS_COUNTS))
    bucketed_df = score_counts_df.select(
        "*", *named(cell=score_bucket_expr(buckets_per_unit))
    )
    positive_scores_df = checkpoint(
        bucketed_df.filter("positives > 0")
        .groupBy(*by, "cell")
        .agg(*named(marks="sort_array(collect_set(score))"))
    )
    max_array_size = positive_scores_df.selectExpr(
        "coalesce(max(size(marks)), 0)"
    ).first()[0]
    joined_df = bucketed_df.join(
        broadcast_if_small(positive_scores_df, compute_size_bytes(positive_scores_df)),
        [*by, "cell"],
        "left",
    )
    merged_counts_df = (
        with_count_below(joined_df, "passed", F.col("marks"), "score", max_array_size)
        .groupBy(*by, "cell", "passed", F.expr("get(marks, passed) <=> score"))
        .agg(
            *named(
                score="min(score)",
                positives="sum(positives)",
                negatives="sum(negatives)",
            )
        )
    )
    return _accumulate_confusion_counts(
        merged_counts_df.select(*by, "score", *CLASS_COUNTS), by
    )


def plan_merge_batches(n_groups: int, n_positive: int) -> list[range]:
    """Batch groups so ``compute_merged_threshold_counts`` can broadcast their positive scores."""
    broadcastable_sizes = (
        size for size in range(n_groups, 0, -1) if can_broadcast(9 * n_positive * size)
    )
    batch_size = next(broadcastable_sizes, n_groups)
    return [
        range(start, min(start + batch_size, n_groups))
        for start in range(0, n_groups, batch_size)
    ]


def _accumulate_confusion_counts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    sliced_df = slice_by_value(checkpoint(counts_df), "score")
    cumulative_df = with_running_aggregates(
        sliced_df.withColumn("step", F.struct("score", *CLASS_COUNTS)),
        by,
        "score",
        {"positives": "sum", "negatives": "sum", "step": "max"},
    )
    confusion_cols = named(
        tp="positives_total - positives_before",
        fp="negatives_total - negatives_before",
        fn="positives_before",
        tn="negatives_before",
        lower="step_before",
    )
    return cumulative_df.select(*by, "score", *CLASS_COUNTS, *confusion_cols)


def pr_curve(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every threshold, plus the no-skill baseline precision."""
    return _curve_points(thresholds_df, by).select(
        *by,
        "threshold",
        "tp",
        "fp",
        *named(
            precision=f"if(threshold IS NULL, 1D, {PRECISION})",
            recall="if(threshold IS NULL, 0D, coalesce(try_divide(tp, n_positive), 1D))",
            baseline="n_positive / (n_positive + n_negative)",
        ),
    )


def roc_curve(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute true and false positive rates, dropping points between two identical segments."""
    is_redundant = (
        "positives <=> lower.positives AND negatives <=> lower.negatives "
        "AND tp + fp > positives + negatives"
    )
    rate_cols = named(
        tpr="try_divide(tp, n_positive)", fpr="try_divide(fp, n_negative)"
    )
    points_df = _curve_points(thresholds_df.filter(f"NOT ({is_redundant})"), by)
    return points_df.select(*by, "threshold", "tp", "fp", *rate_cols)


def _curve_points(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one point per threshold, plus the origin, where no row is predicted positive."""
    point_expr = "struct(score AS threshold, tp, fp)"
    origin_expr = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    points_expr = f"if(tp + fp = positives + negatives, array({point_expr}, {origin_expr}), array({point_expr}))"
    total_cols = named(n_positive="tp + fn", n_negative="fp + tn")
    return thresholds_df.select(*by, *total_cols, F.inline(F.expr(points_expr)))


def calibration_curve(
    thresholds_df: DataFrame, by: Sequence[str], n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean score and positive rate per quantile bin of the scores.

    A bin edge is below a score if and only if its rank falls among the lower-scoring rows, so the
    edge values never need to be computed.
    """
    edges_below = (
        f"int({k} * ({ROWS} - 1) DIV {n_bins} < fn + tn)" for k in range(1, n_bins)
    )
    return (
        thresholds_df.select(
            "*", *named(bin=" + ".join(edges_below), size="positives + negatives")
        )
        .groupBy(*by, "bin")
        .agg(
            *named(
                n_rows="sum(size)",
                mean_score="sum(score * size) / sum(size)",
                positive_rate="sum(positives) / sum(size)",
            )
        )
    )


def score_histogram(
    thresholds_df: DataFrame, by: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Bin each class's scores evenly from its own ``lo`` to ``hi``, and add the best threshold."""
    unpivot_expr = "stack(2, 0L, negatives, 1L, positives) AS (label, n)"
    class_ranges = ", ".join(
        f"struct({label}L AS label, min(score) FILTER (WHERE {count_col} > 0) AS lowest, "
        f"max(score) FILTER (WHERE {count_col} > 0) AS highest)"
        for label, count_col in enumerate(("negatives", "positives"))
    )
    margin = "if(lowest = highest, 0.5D, 0D)"
    bounds_df = (
        thresholds_df.groupBy(*by)
        .agg(
            *named(
                threshold=f"{BEST_F1_THRESHOLD_AGG}.threshold",
                spans=f"array({class_ranges})",
            )
        )
        .select(*by, "threshold", F.inline("spans"))
        .filter("lowest IS NOT NULL")
        .selectExpr(
            *by, "label", f"lowest - {margin} lo", f"highest + {margin} hi", "threshold"
        )
    )
    bin_expr = f"least({n_bins - 1}, int(floor({n_bins} * (score - lo) / (hi - lo) + {TOLERANCE})))"
    return (
        thresholds_df.select(*by, "score", F.expr(unpivot_expr))
        .filter("n > 0")
        .join(materialize_with_join_hint(bounds_df), [*by, "label"])
        .groupBy(*bounds_df.columns, *named(bin=bin_expr))
        .agg(*named(n="sum(n)"))
        .groupBy(*bounds_df.columns)
        .agg(*named(filled="map_from_entries(collect_list(struct(bin, n)))"))
        .selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin")
        .select(
            *by,
            "label",
            "bin",
            "lo",
            "hi",
            *named(n_rows="nvl(filled[bin], 0)"),
            "threshold",
        )
    )
