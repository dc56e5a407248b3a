import random

import pytest
from pyspark.sql import functions as F

from rarecast.llm.components import find_component_roots
from rarecast.llm.joins import Lookup, salted_tile_ids
from tests.llm.helpers import brute_force_connected_components, collect_sorted_tuples


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_large_lookup_join_matches_regular_join(spark, nothing_fits_broadcast, how):
    df = spark.range(90).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "-id AS value")
    lookup = Lookup.of(lookup_df)
    assert not lookup.is_small
    assert collect_sorted_tuples(lookup.join(df, how)) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


def test_each_left_right_pair_shares_exactly_one_tile(spark):
    def collect_tile_ids(is_left):
        tile_ids = salted_tile_ids(F.col("id"), F.lit(is_left), F.lit(3), F.lit(4))
        return [set(row[0]) for row in spark.range(30).select(tile_ids).collect()]

    left = collect_tile_ids(True)
    right = collect_tile_ids(False)
    assert {
        len(left_tiles & right_tiles) for left_tiles in left for right_tiles in right
    } == {1}
    assert set().union(*left) == set(range(12))


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(40), 40)
    edges = {*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(40, 70))}
    edges |= {(99, n) for n in range(80, 100)}
    edges |= {(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)}
    expected_roots = brute_force_connected_components(
        range(200), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    roots = find_component_roots(
        spark.createDataFrame(sorted(edges), "a bigint, b bigint")
    )
    assert dict(roots.table.collect()) == {
        n: root for n, root in enumerate(expected_roots) if n != root
    }
