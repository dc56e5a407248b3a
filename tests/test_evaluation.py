import numpy as np
import pytest

from rarecast.functions.confusion import BEST_F1_THRESHOLD_AGG
from rarecast.operators.curves import (
    compute_merged_threshold_counts,
    compute_threshold_counts,
)
from rarecast.operators.estimates import approximate_ranking_metrics
from rarecast.operators.metrics import (
    metrics_at_best_threshold,
    ranking_metrics,
    compute_scorer_metrics,
)
from tests.brute_force import assert_same_rows, column, labelled, collect_records


def summary(spark, scores, labels):
    scored_df = spark.createDataFrame(zip(scores, labels), "score double, label int")
    return metrics_at_best_threshold(
        compute_threshold_counts(scored_df, []), []
    ).first()


def test_tied_scores_share_one_threshold(spark):
    metrics = summary(spark, [0.9, 0.8, 0.7, 0.7, 0.3, 0.1], [1, 0, 1, 0, 1, 0])
    assert (metrics.average_precision, metrics.roc_auc) == pytest.approx((0.7, 11 / 18))
    assert (metrics.threshold, metrics.f1) == (0.3, 0.75)


def test_roc_auc_is_null_for_single_class(spark):
    metrics = summary(spark, [0.2, 0.4], [0, 0])
    assert (metrics.average_precision, metrics.roc_auc, metrics.threshold) == (
        0,
        None,
        0.2,
    )


def test_best_threshold_compares_f1_beyond_double_precision(spark):
    n = 10**11
    threshold_counts = [(0.9, n + 1, 1, 0, 0), (0.1, n, 1, 0, 0)]
    assert 2 * (n + 1) / (2 * n + 3) == 2 * n / (2 * n + 1)
    df = spark.createDataFrame(
        threshold_counts, "score double, tp long, fp long, fn long, tn long"
    )
    assert df.selectExpr(f"{BEST_F1_THRESHOLD_AGG}.threshold").first()[0] == 0.9


def test_merging_negatives_preserves_scorer_metrics(spark):
    score_exprs = (
        "u, round(u, 2), 0.5D + (u - 0.5D) * 1e-15, pow(u, 400), double(u > 0.9)"
    )
    scored_df = (
        spark.range(5000)
        .selectExpr("rand(1) AS u", "rand(2) AS v")
        .selectExpr(
            "int(v < u / 20) AS label",
            f"posexplode(array({score_exprs})) AS (shape, score)",
        )
        .checkpoint()
    )
    by = ["shape"]
    exact_df = compute_threshold_counts(scored_df, by)
    merged_df = compute_merged_threshold_counts(
        scored_df, by, n_rows=10**9, n_positive=1000
    )
    assert (
        merged_df.filter("shape = 0").count() < exact_df.filter("shape = 0").count() / 5
    )
    assert_same_rows(
        collect_records(compute_scorer_metrics(merged_df, by)),
        collect_records(compute_scorer_metrics(exact_df, by)),
    )


def test_approximate_metrics_are_within_tolerance_across_score_distributions(spark):
    score_exprs = "u, pow(u, 200), 1 - pow(1 - u, 12), 0.5 + u * 1e-7, round(u, 1)"
    scored_df = (
        spark.range(60_000)
        .selectExpr("rand(1) AS u", "rand(2) AS v")
        .selectExpr(
            "int(v < pow(u, 9)) AS label",
            f"posexplode(array({score_exprs})) AS (shape, score)",
        )
    )
    approx = collect_records(
        approximate_ranking_metrics(scored_df, ["shape"]).orderBy("shape")
    )
    exact = collect_records(
        ranking_metrics(
            compute_threshold_counts(scored_df, ["shape"]), ["shape"]
        ).orderBy("shape")
    )
    for metric, tolerance in [
        ("n_rows", 0),
        ("average_precision", 0.005),
        ("roc_auc", 0.002),
    ]:
        np.testing.assert_allclose(
            column(approx, metric), column(exact, metric), atol=tolerance
        )


@pytest.mark.parametrize("by", [["shape"], []])
def test_tasks_emit_counter_blocks_instead_of_one_row_per_score_interval(
    spark, monkeypatch, by
):
    score_exprs = "u, round(u, 2), 0.5D + (u - 0.5D) * 1e-15, 1 - u"
    scored_df = (
        spark.range(150_000, numPartitions=5)
        .selectExpr("rand(1) AS u", "rand(2) AS v")
        .selectExpr("u", "v", f"posexplode(array({score_exprs})) AS (shape, score)")
        .selectExpr("shape", "score", "int(v < u / 2 AND shape < 3) AS label")
        .checkpoint()
    )
    original_map_in_arrow = type(scored_df).mapInArrow
    output_sizes = []

    def spy_map_in_arrow(*args):
        blocks_df = original_map_in_arrow(*args)
        output_sizes.append(
            blocks_df.selectExpr("count(*)", "sum(length(counters))").first()
        )
        return blocks_df

    monkeypatch.setattr(type(scored_df), "mapInArrow", spy_map_in_arrow)
    merged_df = compute_merged_threshold_counts(
        scored_df, by, n_rows=600_000, n_positive=115_000
    )
    exact_df = compute_threshold_counts(scored_df, by)
    assert_same_rows(
        collect_records(compute_scorer_metrics(merged_df, by)),
        collect_records(compute_scorer_metrics(exact_df, by)),
    )
    ((n_blocks, n_bytes),) = output_sizes
    assert n_blocks <= 25 and n_bytes < 600_000
