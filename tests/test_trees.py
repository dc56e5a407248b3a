"""Validate fitted trees by traversing them node by node with the raw training rows."""

import heapq
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from rarecast.learning import ensembles, shards, trees
from rarecast.learning.binning import Binning
from rarecast.learning.candidates import Learner
from rarecast.learning.groves import TreeBatch, BitsetRouter, to_padded_matrix
from rarecast.learning.growing import LEAF, grow_trees
from rarecast.learning.leaf_tables import build_leaf_tables, sum_leaf_tables
from rarecast.learning.training import TrainingSets
from rarecast.queries import models
from rarecast.sources.tables import read_table
from rarecast.wellbeing import ROLES
from tests.brute_force import average_precision, balanced_weights, labelled


@pytest.fixture(scope="module")
def filled(medium_dir):
    responses_pdf = pd.DataFrame(labelled(medium_dir)).replace(
        [np.inf, -np.inf], np.nan
    )
    fill_values = {name: responses_pdf[name].median() for name in ROLES.numeric}
    fill_values |= {name: responses_pdf[name].mode()[0] for name in ROLES.categorical}
    return {
        name: values.to_numpy()
        for name, values in responses_pdf.fillna(fill_values).items()
    }


def route_rows_through_trees(nodes_df, imputed_columns):
    """For each tree, yield a list of (node, depth, indices of the training rows reaching it)."""
    for _, tree in nodes_df.toPandas().sort_values("node_no").groupby("tree_no"):
        assignments = {0: (0, np.arange(len(imputed_columns[ROLES.target])))}
        for node in tree[tree.feature.notna()].itertuples():
            depth, rows = assignments[node.node_no]
            values = imputed_columns[node.feature][rows]
            is_left = (
                values <= node.threshold
                if node.category is None
                else values != node.category
            )
            assignments[node.left_no] = depth + 1, rows[is_left]
            assignments[node.right_no] = depth + 1, rows[~is_left]
        yield [(node, *assignments[node.node_no]) for node in tree.itertuples()]


def test_level_wise_search_matches_best_first_growth():
    rng = np.random.default_rng(0)
    binning = Binning([np.linspace(-1, 1, 7).tolist()] * 3, [])
    vectors = rng.normal(size=(600, 3))
    residuals = (
        np.sin(3 * vectors[:, 0]) * vectors[:, 1]
        + vectors[:, 2]
        + rng.normal(size=600) / 3
    )

    def score_leaf(rows):
        return residuals[rows].sum() ** 2 / (len(rows) + 1)

    def find_best_split(rows):
        masks = (
            vectors[rows, n] <= cut
            for n, cuts in enumerate(binning.cuts)
            for cut in cuts
        )
        candidates = [
            (rows[m], rows[~m]) for m in masks if min(m.sum(), (~m).sum()) >= 5
        ] or [(rows,)]
        best = max(candidates, key=lambda split: sum(map(score_leaf, split)))
        return score_leaf(rows) - sum(map(score_leaf, best)), rows.tolist(), best

    leaves = [find_best_split(np.arange(600))]
    while len(leaves) < 20:
        for child in heapq.heappop(leaves)[2]:
            heapq.heappush(leaves, find_best_split(child))

    tree_params = Learner.default(
        "leafwise_boosting", {"leaves": 20, "min_leaf": 5, "l2": 1}
    ).tree_rule()
    bins = binning.bins_of(vectors)
    row_stats = np.array([residuals, np.ones(600), np.ones(600)])
    samples = [(np.arange(300), row_stats[:, :300]), (np.arange(600), row_stats)]
    _, tree = grow_trees(bins, samples, binning, tree_params, rng)
    (leaf_ids,) = BitsetRouter(bins, binning).leaves(tree[None])
    actual = [np.flatnonzero(leaf_ids == leaf).tolist() for leaf in set(leaf_ids)]
    assert sorted(actual) == sorted(rows for _, rows, _ in leaves)
    assert (
        len(grow_trees(bins, samples, binning, replace(tree_params, depth=2), rng)[1])
        == 7
    )


def test_boosted_leaf_values_are_regularised_newton_steps_over_all_rows(
    spark, medium_dir, filled
):
    labels = filled[ROLES.target]
    weights = balanced_weights(labels)
    margins = np.zeros(len(labels))
    leaf_counts = []
    depths = []
    for tree in route_rows_through_trees(
        models.boosted_tree_nodes(spark, medium_dir), filled
    ):
        probs = 1 / (1 + np.exp(-margins))
        neg_gradients = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        for node, depth, rows in tree:
            assert node.n_rows == len(rows) >= 20
            if node.feature is None:
                newton_step = (
                    0.05 * neg_gradients[rows].sum() / (hessians[rows].sum() + 1)
                )
                assert abs(node.leaf_value - newton_step) < 1e-6
                margins[rows] += node.leaf_value
                depths.append(depth)
        leaf_counts.append((len(tree) + 1) // 2)
    assert (len(leaf_counts), max(leaf_counts), np.median(leaf_counts)) == (
        400,
        31,
        31,
    ) and max(depths) > 5
    assert average_precision(labels, margins) >= 0.7


def test_forest_respects_tree_constraints_on_full_size_bootstrap_samples(
    spark, medium_dir, filled
):
    labels = filled[ROLES.target]
    votes = np.zeros(len(labels))
    leaf_sizes = []
    in_bag_fractions = []
    for tree in route_rows_through_trees(
        models.forest_tree_nodes(spark, medium_dir), filled
    ):
        node_sizes = {node.node_no: node.n_rows for node, _, _ in tree}
        in_bag_fractions.append(node_sizes[0] / len(labels))
        for node, depth, rows in tree:
            assert 5 <= node.n_rows <= len(rows) and depth <= 20
            if node.feature is None:
                assert labels[rows].min() <= node.leaf_value <= labels[rows].max()
                votes[rows] += node.leaf_value
                leaf_sizes.append(node.n_rows)
            else:
                assert (
                    node_sizes[node.left_no] + node_sizes[node.right_no]
                    == node.n_rows
                    >= 20
                )
    assert (
        len(in_bag_fractions) == 400
        and 0.6 <= min(in_bag_fractions) < max(in_bag_fractions) <= 0.66
    )
    assert min(leaf_sizes) < 10
    assert average_precision(labels, votes) >= 0.7


def test_small_l2_penalty_shrinks_leaf_values_and_oversized_model_is_rejected(
    responses, monkeypatch
):
    learners = [
        Learner.default("leafwise_boosting", {"trees": 5, "l2": l2})
        for l2 in (0.01, 0.2)
    ]
    (fitted,) = TrainingSets.of_all(responses, ROLES).fit_trees(
        [*learners, learners[0]], seed=1
    )
    low_l2_sum, high_l2_sum, refit_sum = (
        np.abs(model.groves[0].values).sum() for model, _ in fitted
    )
    assert refit_sum == low_l2_sum > high_l2_sum
    monkeypatch.setattr(trees, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too much to copy"):
        fitted[0][0].score(responses)


def fit_random_label_trees(depth):
    """Fit trees on random labels and return the router, splits and each row's leaf per tree."""
    rng = np.random.default_rng(0)
    binning = Binning([np.linspace(-2, 2, 31).tolist()] * 4, [])
    bins = binning.bins_of(rng.normal(size=(3001, 4)))
    ones = np.ones(3001)
    labels = rng.integers(2, size=(7, 3001))
    samples = [
        (np.arange(3001), np.array([tree_labels, ones, ones])) for tree_labels in labels
    ]
    tree_params = Learner.default("random_forest", {"depth": depth}).tree_rule()
    splits = to_padded_matrix(
        grow_trees(bins, samples, binning, tree_params, rng), LEAF, np.int32
    )
    leaf_ids = np.zeros((7, 3001), int)
    for tree, node_ids in zip(splits, leaf_ids):
        for split_no, node in enumerate(np.flatnonzero(tree != LEAF)):
            _, column, first_bin, last_bin, _ = binning.splits[tree[node]]
            node_bins = bins[node_ids == node, column]
            node_ids[node_ids == node] = (
                2 * split_no + 1 + ((first_bin <= node_bins) & (node_bins <= last_bin))
            )
    return BitsetRouter(bins, binning), splits, leaf_ids


def test_large_trees_use_bitsets_only_for_top_nodes(monkeypatch):
    router, splits, expected = fit_random_label_trees(depth=60)
    route_with_bitsets = router._leaves_of_few
    widths = []

    def spy_route_with_bitsets(top_splits):
        widths.append(top_splits.shape[1])
        return route_with_bitsets(top_splits)

    monkeypatch.setattr(router, "_leaves_of_few", spy_route_with_bitsets)
    np.testing.assert_array_equal(list(router.leaves(splits)), expected)
    assert max(widths) < 64 and splits.shape[1] > 1000


@pytest.mark.parametrize(("width", "n_bytes"), [(200, 1), (300, 2)])
def test_bins_use_smallest_sufficient_dtype(width, n_bytes):
    bins = Binning([], [width]).bins_of(np.eye(width))
    assert bins.itemsize == n_bytes
    assert bins.ravel().tolist() == list(range(1, width + 1))


def test_extrapolation_converges_to_exact_leaf_values_in_fewer_passes(
    responses, monkeypatch
):
    training_sets = TrainingSets.of_all(responses, ROLES).rebalanced("class_weight", 1)
    learner = Learner.default(
        "leafwise_boosting", {"trees": 20, "l2": 1.0, "rate": 0.15}
    )
    original_totals, passes = ensembles._totals, []
    monkeypatch.setattr("rarecast.learning.shards._MIN_SHARD_ROWS", 100)
    monkeypatch.setattr(
        ensembles,
        "_totals",
        lambda results: passes.append(1) or original_totals(results),
    )
    (extrapolated,) = training_sets.fit(learner, 1, exact_leaves=True).groves
    n_extrapolated_passes = len(passes)
    monkeypatch.setattr(ensembles, "_EXTRAPOLATED_PASSES", 0)
    (baseline,) = training_sets.fit(learner, 1, exact_leaves=True).groves
    np.testing.assert_allclose(extrapolated.values, baseline.values, atol=1e-7)
    assert n_extrapolated_passes < len(passes) - n_extrapolated_passes


def test_shallow_trees_merge_into_lookup_table_preserving_totals_and_ties():
    rng = np.random.default_rng(0)
    binning = Binning([[-1.0, 0.0, 0.5, 1.0]] * 3, [3])
    vectors = np.hstack(
        [rng.normal(size=(999, 3)), np.eye(4, 3)[rng.integers(4, size=999)]]
    )
    tree_splits = [
        [*rng.integers(2, 15, size=i % 8), *[LEAF] * (i % 8 + 1)] for i in range(200)
    ]
    splits = to_padded_matrix(tree_splits, LEAF, np.int32)
    bins = binning.bins_of(vectors)
    tree_batch = TreeBatch(splits, rng.normal(size=splits.shape), np.ones(splits.shape))
    tables = build_leaf_tables([tree_batch], binning)
    actual = sum_leaf_tables(tables, bins, binning)
    expected = BitsetRouter(bins, binning).total(tree_batch)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
    assert len(tables) == 1 and len(set(actual)) == len(set(expected))


def test_compact_and_full_vectors_map_to_same_bins(spark, awkward_dir):
    responses_df, holdout_df = (
        read_table(spark, awkward_dir, t) for t in ("responses", "holdout")
    )
    training_sets = TrainingSets.of_all(responses_df, ROLES)
    model = training_sets.fit(
        Learner.default("gradient_boosting", {"trees": 20, "depth": 1}), seed=1
    )
    traversal_score = trees.model_scores_array([model])[0]
    columns = (
        model.encoder.vector(),
        model.encoder.compact_vector(),
        "score",
        traversal_score,
    )
    scored_df = model.score(responses_df.union(holdout_df)).select(*columns)
    full, compact, actual, expected = map(np.array, zip(*scored_df.collect()))
    assert (
        compact.shape[1]
        == len({term.feature for term in model.encoder.terms})
        < full.shape[1]
    )
    assert model._tables
    assert (model.binning.bins_of_compact(compact) == model.binning.bins_of(full)).all()
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize("depth", [8, 60])
def test_node_by_node_routing_of_large_batches_reaches_same_leaves(monkeypatch, depth):
    small_router, splits, expected = fit_random_label_trees(depth)
    binning = Binning([np.linspace(-2, 2, 31).tolist()] * 4, [])
    router = BitsetRouter(np.tile(small_router._columns.T[:3001], (12, 1)), binning)
    monkeypatch.delattr(BitsetRouter, "_leaves_of_few")
    splits[0], expected[0] = LEAF, 0
    np.testing.assert_array_equal(list(router.leaves(splits)), np.tile(expected, 12))


def test_shards_growing_trees_in_same_pass_are_in_different_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_SHARD_ROWS", 50)
    n_rows = 50 * 12 * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).selectExpr(
        "0 fit_no", "id key", "0 label", "array(0D) features"
    )
    sharded = shards.build_shards(df, [Binning([[0.5]], [])], n_rows)
    partition_by_shard = dict(
        sharded.table.selectExpr("shard_no", "spark_partition_id()").collect()
    )
    tree_params = Learner.default("depthwise_boosting").tree_rule()
    states = [ensembles.EnsembleState(0, tree_params, [1, 1], i) for i in range(4)]
    jobs = ensembles._plan_jobs(states, 0, 1, sharded.n_shards)
    assert len({partition_by_shard[job.grower] for job in jobs.values()}) == 4


def test_forest_leaf_stats_use_one_bincount_per_tree(monkeypatch):
    router, splits, leaf_ids = fit_random_label_trees(depth=6)
    labels = (np.arange(3001) % 7 == 0).astype(np.uint8)
    weights = np.array([0.625, 3.5])
    shard_row = {
        "shard_no": 3,
        "labels": labels.tobytes(),
        "bins": router._columns.T[:3001].tobytes(),
    }
    shard = shards.Shard(shard_row, Binning([np.linspace(-2, 2, 31).tolist()] * 4, []))
    job = shards.TrainingJob(
        0, Learner.default("random_forest").tree_rule(), weights, (1,), measure=splits
    )
    original_bincount = np.bincount
    calls = []
    rng = np.random.default_rng([1, 3])
    monkeypatch.setattr(
        np, "bincount", lambda *a, **k: calls.append(1) or original_bincount(*a, **k)
    )
    leaf_stats, _ = shard.work(job, np.zeros(3001))
    assert len(calls) == len(splits)
    for tree_no, tree_leaf_ids in enumerate(leaf_ids):
        bootstrap_counts = rng.poisson(size=3001)
        row_stats = (
            weights[labels] * labels * bootstrap_counts,
            weights[labels] * bootstrap_counts,
            bootstrap_counts > 0,
        )
        expected = [
            original_bincount(tree_leaf_ids, stat, splits.shape[1])
            for stat in row_stats
        ]
        np.testing.assert_array_equal(leaf_stats[:, tree_no], expected)
