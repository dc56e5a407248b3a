"""Tests for checkpoint storage used by logistic regression and spatial partitioning."""

from pathlib import Path

from rarecast.learning.logistic import LogisticProblem
from rarecast.operators.cells import partition_into_cells


def measure_bytes_written(spark, action):
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    result = action()
    return result, sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("part-*")) - existing_files
    )


def test_encoded_features_are_stored_compactly(spark):
    numeric_exprs = [f"sqrt(pmod(hash(id, {i}), 50))" for i in range(9)]
    one_hot_exprs = [f"double(pmod(hash(id), 24) = {i})" for i in range(24)]
    features_expr = f"array({', '.join(numeric_exprs + one_hot_exprs)}) AS features"
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "0 AS fit_no", "int(id % 2) AS label", "1D AS weight", features_expr
    )
    _, n_bytes = measure_bytes_written(spark, lambda: LogisticProblem(df, [33]))
    assert 0 < n_bytes < 16 * 20_000


def test_partitioning_stores_only_one_copy_of_points(spark):
    features_expr = "array(sin(id), cos(3 * id)) AS features"
    points_df = spark.range(8000, numPartitions=2).selectExpr(
        "0 AS fit_no", features_expr
    )
    _, single_cell_bytes = measure_bytes_written(
        spark, lambda: partition_into_cells(points_df, 8000)
    )
    cells, partitioned_bytes = measure_bytes_written(
        spark, lambda: partition_into_cells(points_df, 1500)
    )
    assert len(cells.levels) >= 3 and cells.points.count() == 8000
    assert partitioned_bytes < 1.5 * single_cell_bytes
