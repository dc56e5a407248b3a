"""Drift and leakage checks that compare test data and new data with the training data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import finite, index_to_name, named, nan_as_null, quoted
from rarecast.operators.combining import materialize_with_join_hint, union_by_name
from rarecast.operators.profile import unpivot_categories
from rarecast.roles import ColumnRoles

MAX_RELATIVE_DIFFERENCE = 0.5


def compare_split_distributions(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Compare means and missing rates of labelled rows; the target's mean is the positive rate."""
    columns = [*roles.numeric, roles.target]

    def summarize(df: DataFrame, split: str) -> DataFrame:
        stat_structs = ", ".join(
            f"struct({position} AS column_pos, avg({value}) AS {split}_mean, "
            f"avg(int({value} IS NULL)) AS {split}_missing)"
            for position, value in enumerate(map(finite, columns))
        )
        stats_df = roles.labelled(df).selectExpr(f"array({stat_structs}) AS entries")
        return stats_df.selectExpr("inline(entries)")

    metrics = ("train_mean", "test_mean", "train_missing", "test_missing")
    relative_diff = "abs(train_mean - test_mean) / greatest(abs(train_mean), 1e-9D)"
    return (
        union_by_name([summarize(train, "train"), summarize(test, "test")])
        .groupBy("column_pos")
        .agg(*named(**{metric: f"max({metric})" for metric in metrics}))
        .select(
            index_to_name(columns, "column_pos").alias("column_name"),
            *metrics,
            *named(
                relative_gap=relative_diff,
                passed=f"coalesce({relative_diff} < {MAX_RELATIVE_DIFFERENCE}D, false)",
            ),
        )
    )


def find_train_test_overlap(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return the test rows whose features equal those of labelled training rows, with match counts.

    One aggregation reduces both sides to distinct feature combinations, so a heavily duplicated
    one, such as all nulls, takes a single row. Only those found on both sides are joined back.
    """
    features = roles.features_of(train)
    join_keys = [f"answer_{position}" for position in range(len(features))]

    def select_features(df: DataFrame, **extra_cols: str) -> DataFrame:
        return df.select(
            *named(**dict(zip(join_keys, nan_as_null(df, features))), **extra_cols)
        )

    test_features_df = select_features(test, test_id=quoted(roles.key))
    train_features_df = select_features(
        roles.labelled(train), train_id=quoted(roles.key), label=quoted(roles.target)
    )
    match_aggs = {
        "n_matches": "count(train_id)",
        "n_positive_matches": "count_if(label = 1)",
        "first_match_id": "min(train_id)",
    }
    overlap_df = (
        union_by_name([train_features_df, test_features_df])
        .groupBy(*join_keys)
        .agg(*named(n_asked="count(test_id)", **match_aggs))
        .filter("n_asked > 0 AND n_matches > 0")
    )
    join_condition = F.expr(
        " AND ".join(f"asked.{name} <=> shared.{name}" for name in join_keys)
    )
    return (
        test_features_df.alias("asked")
        .join(materialize_with_join_hint(overlap_df).alias("shared"), join_condition)
        .select(F.col("test_id").alias(roles.key), *match_aggs)
    )


def find_unseen_categories(
    train: DataFrame, sources: Mapping[str, DataFrame], roles: ColumnRoles
) -> DataFrame:
    """Return each source's categories absent from the labelled training rows, with frequencies."""
    combined_df = union_by_name(
        source_df.select(
            F.lit(name).alias("_source"), roles.key, *map(quoted, roles.categorical)
        )
        for name, source_df in sources.items()
    )
    row_counts_df = combined_df.groupBy("_source").agg(*named(source_rows="count(*)"))
    train_categories_df = unpivot_categories(
        roles.labelled(train), roles.categorical
    ).distinct()
    return (
        unpivot_categories(combined_df, roles.categorical, ["_source", roles.key])
        .groupBy("_source", "feature", "category")
        .agg(*named(n_rows="count(*)", first_id=f"min({quoted(roles.key)})"))
        .join(train_categories_df, ["feature", "category"], "left_anti")
        .join(F.broadcast(row_counts_df), "_source")
        .selectExpr(
            "_source AS source",
            "feature",
            "category",
            "n_rows",
            "n_rows / source_rows AS share",
            f"first_id AS {quoted('first_' + roles.key)}",
        )
    )
