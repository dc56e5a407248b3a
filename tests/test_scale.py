"""Tests for query plan properties that only matter on large or skewed tables."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rarecast.functions.matrices import iter_rows, coalesce_arrays
from rarecast.operators.neighbours import nearest_neighbours
from rarecast.operators.ordering import (
    SLICE_COLUMN,
    with_running_aggregates,
    slice_by_value,
    with_rank,
    with_row_number,
)
from rarecast.queries import discover_queries
from rarecast.session import session_options
from rarecast.sources.scratch import new_scratch_dir

# Keep small test tables in multiple partitions, and lower the AQE skew threshold to kilobytes.
SMALL_PARTITION_OPTIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with half of its rows in one group and values skewed towards zero."""
    columns = "if(id % 2 = 0, 0, id % 50) AS grp", "pow(id, 9) AS value", "id"
    with session_options(spark, SMALL_PARTITION_OPTIONS):
        yield spark.range(20_000).selectExpr(*columns)


@pytest.mark.usefixtures("as_if_huge")
def test_running_aggregates_split_hot_key_and_match_window_function(skewed):
    sliced_df = slice_by_value(skewed, "value")
    assert (
        sliced_df.groupBy("grp", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 1000
    )
    result_df = with_running_aggregates(sliced_df, ["grp"], "value", {"id": "sum"})
    window = Window.partitionBy("grp")
    running_sum = F.sum("id").over(window.orderBy("value"))
    expected = F.struct(running_sum - F.col("id"), F.sum("id").over(window))
    comparison_df = result_df.select(
        (expected == F.struct("id_before", "id_total")).alias("is_right")
    )
    assert dict(comparison_df.groupBy("is_right").count().collect()) == {True: 20_000}


def test_ranks_and_row_numbers_are_contiguous_across_partitions(skewed):
    ranked_df = with_rank(
        with_row_number(skewed, "row_no", ["value"]), ["grp"], [F.desc("id")]
    )
    expected_rank = F.row_number().over(Window.partitionBy("grp").orderBy(F.desc("id")))
    matching_df = ranked_df.withColumn("expected", expected_rank).filter(
        "place = expected AND row_no = id"
    )
    assert matching_df.count() == 20_000


def test_duplicate_vectors_trigger_skew_join(spark, capsys):
    features_expr = "array(if(id < 100, id, 0) * 1D) AS features"
    points_df = spark.range(60_000, numPartitions=8).selectExpr(
        "0 AS fit_no", "id AS key", features_expr
    )
    with session_options(spark, SMALL_PARTITION_OPTIONS):
        result_df = nearest_neighbours(points_df, 3).selectExpr(
            "count_if(distance = 0)", "max(key)"
        )
        assert result_df.collect()[0][0] == 3 * (60_000 - 99)
    assert "skew=true" in get_query_plan(result_df, capsys)


@pytest.mark.parametrize(
    "name",
    ["impute_missing", "out_of_fold_features", "stratified_folds", "validation_split"],
)
def test_query_plan_has_no_shuffle(spark, small_dir, capsys, name):
    assert "Exchange" not in get_query_plan(
        discover_queries()[name](spark, small_dir), capsys
    )


def test_filters_and_projections_are_pushed_down(spark, small_dir, capsys):
    plan = get_query_plan(
        discover_queries()["stratified_split"](spark, small_dir), capsys
    )
    assert "PushedFilters: [In(depression_label, [0,1])]" in plan
    assert "ReadSchema: struct<response_id:bigint,depression_label:bigint>" in plan


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_iter_rows_materialises_large_rows_one_at_a_time():
    batch = pa.record_batch({"packed": [bytes(2**20)] * 20})
    tracemalloc.start()
    try:
        assert (
            sum(len(row["packed"]) for row in iter_rows([batch, batch])) == 40 * 2**20
        )
        assert tracemalloc.get_traced_memory()[1] < 4 * 2**20
    finally:
        tracemalloc.stop()


def test_small_arrays_are_coalesced_in_order_to_target_size():
    arrays = [pa.array(range(10 * i, 10 * i + 10)) for i in range(7)]
    chunks = list(coalesce_arrays([arrays[0][:0], *arrays], 200))
    assert [len(chunk) for chunk in chunks] == [30, 30, 10]
    assert [value for chunk in chunks for value in chunk.to_pylist()] == list(range(70))
    assert not list(coalesce_arrays([arrays[0][:0]], 200))
