"""Exact moments and quartiles of numeric columns, computed from their value counts.

Pre-aggregating into counts shrinks the data before the shuffle and avoids skew from hot keys. The
counts are reused for every statistic and chart, so the table itself is scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import (
    typed_array,
    create_literal_df,
    finite,
    index_to_name,
    named,
    quoted,
)
from rarecast.operators.ordering import with_running_aggregates, slice_by_value
from rarecast.sources.scratch import checkpoint

STATISTICS = ("n_values", "mean", "std", "min_value", "p25", "p50", "p75", "max_value")

# The size of the KLL quantile sketches. It keeps the rank error within about 0.01% of the row count.
SKETCH_SIZE = 2**15

# Sketches are merged in two stages, so that no single task receives one from every partition.
_SKETCHES_PER_MERGE = 256


def unpivot_numeric_expr(columns: Sequence[str]) -> str:
    """Build SQL that unpivots columns into ``feature_no`` and ``value`` (null if not finite)."""
    return f"posexplode({typed_array(map(finite, columns), 'double')}) AS (feature_no, value)"


def sample_stddev_expr(value_expr: str) -> str:
    """Build a sample standard deviation aggregate: exactly 0 if constant, null for one value."""
    is_constant = f"count({value_expr}) > 1 AND min({value_expr}) = max({value_expr})"
    return f"if({is_constant}, 0D, stddev_samp({value_expr}))"


def value_counts(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) per group, ``feature`` and ``value``; non-finite values count as null."""
    counts_df = (
        df.selectExpr(*map(quoted, group_by), unpivot_numeric_expr(columns))
        .groupBy(*group_by, "feature_no", "value")
        .agg(*named(n="count(*)"))
    )
    feature = index_to_name(columns, "feature_no").alias("feature")
    return checkpoint(counts_df.select(*group_by, feature, "value", "n"))


def describe(counts_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS`` and the missing count, ``n_gaps``, for each group of value counts.

    Quartiles are interpolated linearly. Spark's exact ``percentile`` would hold all values of a
    group in one task; here they are located by running counts over slices.
    """
    weighted_df = counts_df.select(
        "*", *named(size="if(value IS NULL, 0, n)", amount="value * n")
    )
    cumulative_df = with_running_aggregates(
        slice_by_value(weighted_df, "value"),
        group_by,
        "value",
        {"size": "sum", "amount": "sum"},
    )
    deviation = "(value - try_divide(amount_total, size_total))"
    sum_of_squares = (
        f"if(min(value) = max(value), 0D, sum(size * {deviation} * {deviation}))"
    )
    return cumulative_df.groupBy(*group_by).agg(
        *named(
            n_values="sum(size)",
            mean="if(min(value) = max(value), min(value), try_divide(sum(amount), sum(size)))",
            std=f"sqrt(try_divide({sum_of_squares}, sum(size) - 1))",
            min_value="min(value)",
            p25=_quantile_expr(0.25),
            p50=_quantile_expr(0.5),
            p75=_quantile_expr(0.75),
            max_value="max(value)",
            n_gaps="sum(n - size)",
        )
    )


def _quantile_expr(probability: float) -> str:
    position = f"((size_total - 1) * {probability}D)"
    low, high = (
        f"max(if({index} >= size_before AND {index} < size_before + size, value, NULL))"
        for index in (f"floor({position})", f"ceil({position})")
    )
    return f"{low} + ({high} - {low}) * max({position} - floor({position}))"


def approximate_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS`` per feature in one pass: exact moments and approximate quartiles."""
    placeholder_rows = ({"feature_no": index} for index in range(len(columns)))
    placeholders_df = create_literal_df(
        df.sparkSession, placeholder_rows, "feature_no int"
    )
    partial_aggs = {
        "n": "count(value)",
        "center": "avg(value)",
        "variance": "var_pop(value)",
        "low": "min(value)",
        "high": "max(value)",
        "sketch": f"kll_sketch_agg_double(value, {SKETCH_SIZE})",
    }
    feature_window = "OVER (PARTITION BY feature_no)"
    sum_of_squares = (
        "if(min(low) = max(high), 0D, sum(n * (variance + pow(center - pooled, 2))))"
    )
    quartiles = {
        f"p{percentile}": f"if(n_values > 0, kll_sketch_get_quantile_double(sketch, 0.{percentile}D), NULL)"
        for percentile in (25, 50, 75)
    }
    return (
        df.selectExpr(unpivot_numeric_expr(columns))
        .unionByName(placeholders_df, allowMissingColumns=True)
        .withColumn("lane", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"))
        .groupBy("feature_no", "lane")
        .agg(*named(**partial_aggs))
        .withColumn(
            "pooled",
            F.expr(
                f"try_divide(sum(n * center) {feature_window}, sum(n) {feature_window})"
            ),
        )
        .groupBy("feature_no")
        .agg(
            *named(
                n_values="sum(n)",
                mean="first(pooled)",
                std=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
                min_value="min(low)",
                max_value="max(high)",
                sketch=f"kll_merge_agg_double(sketch, {SKETCH_SIZE})",
            )
        )
        .select(
            "*",
            index_to_name(columns, "feature_no").alias("feature"),
            *named(**quartiles),
        )
        .select("feature", *STATISTICS)
    )
