"""Distributed connected components, using DataFrames, for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.joins import Lookup
from rarecast.sources.scratch import checkpoint


def find_component_roots(pairs_df: DataFrame) -> Lookup:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``pairs_df`` is a two-column edge list. In each iteration, a node's parent is its minimum
    neighbour. The edge to the parent is redirected to the grandparent, and every other edge to the
    parents of its endpoints. Path lengths halve, the edge count never grows, and adjacency lists
    are never collected.
    """
    edges_df = checkpoint(
        _canonicalize_edges(
            pairs_df.toDF("a", "b"), F.col("a"), F.col("b"), F.lit(True)
        )
    )
    while edges_df.agg(F.bool_or("moved")).first()[0]:
        parents = Lookup.of(
            edges_df.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        joined_df = parents.renamed("neighbour", "onward").join(parents.join(edges_df))
        is_parent_edge = F.col("neighbour") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        changed = ~is_parent_edge | F.col("onward").isNotNull()
        edges_df = checkpoint(
            _canonicalize_edges(
                joined_df, new_src, F.coalesce("onward", "neighbour"), changed
            )
        )
    return Lookup.of(edges_df.select("node", F.col("neighbour").alias("root")))


def with_component_root(df: DataFrame, node_col: str, roots: Lookup) -> DataFrame:
    """Add the ``root`` of each row's node. An isolated node is its own root."""
    joined_df = roots.renamed(node_col, "root").join(df)
    return joined_df.withColumn("root", F.coalesce("root", node_col))


def with_min_id(members_df: DataFrame, output_col: str) -> DataFrame:
    """Add the minimum ``id`` per ``root`` as ``output_col``."""
    groups_df = members_df.groupBy("root").agg(
        F.min("id").alias(output_col), F.count("*").alias("n_members")
    )
    min_ids = Lookup.of(groups_df.filter("n_members > 1").drop("n_members"))
    return min_ids.join(members_df).withColumn(output_col, F.coalesce(output_col, "id"))


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and deduplicate."""
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    return (
        df.select(*endpoints, changed.alias("moved"))
        .filter("node != neighbour")
        .groupBy("node", "neighbour")
        .agg(F.bool_or("moved").alias("moved"))
    )
