from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from rarecast.operators import combining, imbalance, neighbours
from rarecast.operators.cells import partition_into_cells
from rarecast.operators.imbalance import oversample
from rarecast.operators.neighbours import APPROXIMATE_RADIUS_FACTOR, nearest_neighbours
from rarecast.operators.splitting import ClassSizes
from rarecast.queries import rebalancing
from tests.brute_force import (
    assert_same_rows,
    column,
    fit_reference_encoder,
    labelled,
    brute_force_knn,
    collect_records,
)


def make_points_df(spark, *vectors_per_fit):
    rows = [
        (fit_no, key, vector.tolist())
        for fit_no, vectors in enumerate(vectors_per_fit)
        for key, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "fit_no int, key bigint, features array<double>")


def expected_neighbour_rows(keys, vectors, key_col, **extra_cols):
    return [
        {
            **extra_cols,
            key_col: key,
            "place": rank,
            "neighbour_id": neighbour_id,
            "distance": distance,
        }
        for key, nearest in brute_force_knn(keys, vectors, 3).items()
        for rank, (neighbour_id, distance) in enumerate(nearest, start=1)
    ]


def encode_positives(records):
    positives = [record for record in records if record["depression_label"] == 1]
    return column(positives, "response_id"), fit_reference_encoder(records)(positives)


def make_encoded_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).selectExpr(
        "0 AS fit_no",
        "id AS key",
        f"int(id < {n_positive}) AS label",
        "array(sqrt(id)) features",
    )


@pytest.mark.parametrize("cell_rows", [16, 4096])
def test_knn_is_exact_across_cells_with_ties_and_duplicates(spark, cell_rows):
    rng = np.random.default_rng(0)
    scattered = np.vstack(
        [rng.normal(size=(150, 4)), [[1e4, 0, 0, 0]], np.zeros((80, 4))]
    )
    lattice = rng.integers(0, 4, size=(120, 3)).astype(float)
    vectors_per_fit = [rng.permutation(scattered), lattice, np.eye(2), np.ones((1, 5))]
    neighbours_df = nearest_neighbours(
        make_points_df(spark, *vectors_per_fit), 3, cell_rows=cell_rows
    )
    expected = [
        row
        for fit_no, vectors in enumerate(vectors_per_fit)
        for row in expected_neighbour_rows(
            np.arange(len(vectors)), vectors, "key", fit_no=fit_no
        )
    ]
    assert_same_rows(collect_records(neighbours_df.drop("features")), expected)


def test_approximate_knn_recall_exceeds_90_percent(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 9))
    neighbours_df = nearest_neighbours(
        make_points_df(spark, vectors), 3, APPROXIMATE_RADIUS_FACTOR, cell_rows=256
    )
    actual = collect_records(neighbours_df)
    exact_knn = brute_force_knn(np.arange(len(vectors)), vectors, 3)
    assert len({(row["key"], row["neighbour_id"]) for row in actual}) == 3 * len(
        vectors
    )
    diffs = vectors[column(actual, "key")] - vectors[column(actual, "neighbour_id")]
    np.testing.assert_allclose(
        column(actual, "distance"), np.linalg.norm(diffs, axis=1)
    )
    assert (
        np.mean(
            [row["distance"] <= exact_knn[row["key"]][2][1] + 1e-9 for row in actual]
        )
        > 0.9
    )


def test_outlier_in_singleton_cell_gets_neighbours_from_same_fit(spark, monkeypatch):
    """Keys are disjoint across fits, so a neighbour from another fit is detectable."""
    monkeypatch.setattr(
        imbalance, "nearest_neighbours", partial(nearest_neighbours, cell_rows=16)
    )
    df = spark.range(4000, numPartitions=2).selectExpr(
        "int(id DIV 2000) AS fit_no",
        "id AS key",
        "int(id % 2000 < 24) AS label",
        "array(if(id % 2000 = 0, 2e7, sin(id)), cos(id)) AS features",
    )
    balanced_pdf = oversample(
        df, [ClassSizes(1976, 24)] * 2, 1, APPROXIMATE_RADIUS_FACTOR
    ).toPandas()
    assert balanced_pdf.groupby(["fit_no", "label"]).size().tolist() == [1976] * 4
    synthetic_pdf = balanced_pdf[balanced_pdf.synthetic]
    assert synthetic_pdf.groupby("base_id").neighbour_id.nunique().tolist() == [3] * 48
    for source_ids in (synthetic_pdf.base_id, synthetic_pdf.neighbour_id):
        assert (source_ids // 2000 == synthetic_pdf.fit_no).all()


@pytest.mark.parametrize(
    "query", [rebalancing.minority_neighbours, rebalancing.approx_minority_neighbours]
)
def test_knn_is_exact_when_minority_class_fits_in_one_cell(spark, awkward_dir, query):
    expected = expected_neighbour_rows(
        *encode_positives(labelled(awkward_dir)), "response_id"
    )
    assert_same_rows(collect_records(query(spark, awkward_dir)), expected)


def test_synthetic_rows_interpolate_between_minority_row_and_neighbour(
    spark, small_dir
):
    records = labelled(small_dir)
    actual = collect_records(
        rebalancing.smote_oversample(spark, small_dir).orderBy("synthetic", "row_id")
    )
    original = actual[: len(records)]
    synthetic = actual[len(records) :]
    np.testing.assert_allclose(
        column(original, "features"), fit_reference_encoder(records)(records), atol=1e-9
    )
    assert column(actual, "depression_label").mean() == 0.5
    assert column(synthetic, "row_id").tolist() == list(range(1, len(synthetic) + 1))

    keys, vectors = encode_positives(records)
    pairs = {
        (key, neighbour_id)
        for key, nearest in brute_force_knn(keys, vectors, 3).items()
        for neighbour_id, _ in nearest
    }
    assert {(row["base_id"], row["neighbour_id"]) for row in synthetic} == pairs
    base_vectors = vectors[keys.searchsorted(column(synthetic, "base_id"))]
    neighbour_vectors = vectors[keys.searchsorted(column(synthetic, "neighbour_id"))]
    steps = column(synthetic, "step")
    interpolated = base_vectors + steps[:, None] * (neighbour_vectors - base_vectors)
    np.testing.assert_allclose(column(synthetic, "features"), interpolated, atol=1e-9)
    np.testing.assert_allclose(np.sort(steps), np.linspace(0, 1, len(steps)), atol=0.04)


def test_smote_within_folds_does_not_leak_held_out_rows(spark, awkward_dir):
    actual = collect_records(
        rebalancing.smote_within_folds(spark, awkward_dir).orderBy("response_id")
    )
    for held_out_fold in range(5):
        lineage = [row for row in actual if row["left_out"] == held_out_fold]
        records = [
            record | row
            for record, row in zip(labelled(awkward_dir), lineage, strict=True)
        ]
        train_records = [
            record for record in records if record["fold"] != held_out_fold
        ]
        train_knn = brute_force_knn(*encode_positives(train_records), 3)
        for record in records:
            assert (
                set(record["partner_ids"])
                <= dict(train_knn.get(record["response_id"], [])).keys()
            )
            assert bool(record["partner_ids"]) == bool(record["n_synthetic"])
        assert column(records, "n_synthetic").sum() == len(train_records) - 2 * len(
            train_knn
        )


@pytest.mark.parametrize("classes", [(5, 5), (1, 1), (0, 0), (4, 9), (9, 4)])
def test_minority_class_is_oversampled_to_majority_size(spark, classes):
    balanced_df = oversample(
        make_encoded_df(spark, *classes), [ClassSizes(*classes)], seed=1
    )
    assert dict(balanced_df.groupBy("label").count().collect()) == {
        label: max(classes) for label in (0, 1) if max(classes)
    }


def test_oversampling_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    df = make_encoded_df(spark, 60, 8)
    class_sizes = [ClassSizes(60, 8)]
    expected = collect_records(oversample(df, class_sizes, seed=1))
    monkeypatch.setattr(combining, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        collect_records(oversample(df.repartition(3), class_sizes, seed=1)), expected
    )


@pytest.mark.parametrize("classes", [(9, 3), (9, 0)])
def test_oversampling_rejects_too_few_minority_rows(spark, classes):
    with pytest.raises(ValueError, match="at least 4 rows"):
        oversample(make_encoded_df(spark, *classes), [ClassSizes(*classes)], seed=1)


def test_small_radius_search_prunes_cells_of_other_categories(spark):
    features_expr = (
        "array(sin(id), cos(3 * id), double(id % 2), double(id % 4 < 2)) AS features"
    )
    points_df = spark.range(400, numPartitions=2).selectExpr(
        "0 AS fit_no", features_expr
    )
    probes_df = partition_into_cells(points_df, 110).within_reach(
        points_df.selectExpr("*", "0.9D AS reach")
    )
    assert probes_df.count() == 400


def test_constant_candidate_dimensions_are_excluded_from_matrix_product(monkeypatch):
    rng = np.random.default_rng(0)
    original_rough_distances = neighbours._rough_distances
    shapes = []
    vectors = np.hstack([rng.random((50, 2)), np.eye(4)[[0] * 50]])
    query_vectors = np.hstack([rng.random((4, 2)), np.eye(4)])
    candidates = pa.table({"id": range(50), "vector": vectors.tolist()})
    queries = pa.table(
        {"features": query_vectors.tolist(), "radius": [1.5, 1.5, 3.5, 1.5]}
    )

    def spy_rough_distances(varying_features, candidate_matrix):
        shapes.append(varying_features.shape)
        return original_rough_distances(varying_features, candidate_matrix)

    monkeypatch.setattr(neighbours, "_rough_distances", spy_rough_distances)
    actual = neighbours._find_top_k_neighbours(queries, candidates, 3).to_pylist()
    exact_ids = (
        np.square(query_vectors[:, None] - vectors)
        .sum(axis=2)
        .argsort()[:, :3]
        .tolist()
    )
    assert [[hit["neighbour_id"] for hit in hits] for hits in actual] == [
        exact_ids[0],
        [],
        exact_ids[2],
        [],
    ]
    assert neighbours._find_top_k_neighbours(
        queries[3:], candidates, 3
    ).to_pylist() == [[]]
    assert shapes == [(2, 2), (0, 2)]


def test_unrolled_interpolation_matches_higher_order_function(
    spark, monkeypatch, capsys
):
    narrow_df = make_encoded_df(spark, 60, 8)
    class_sizes = [ClassSizes(60, 8)] * 2
    wide_df = narrow_df.selectExpr(
        "1 AS fit_no", "key", "label", "array(sin(key), key / 7) AS features"
    )
    unrolled_df = oversample(narrow_df.union(wide_df), class_sizes, seed=1).where(
        "synthetic"
    )
    unrolled_df.explain()
    assert "[1]" in capsys.readouterr().out
    monkeypatch.setattr("rarecast.operators.encoding.MAX_SPELLED_OUT_COLUMNS", 0)
    higher_order_df = oversample(narrow_df.union(wide_df), class_sizes, seed=1).where(
        "synthetic"
    )
    assert sorted(unrolled_df.collect()) == sorted(higher_order_df.collect())
