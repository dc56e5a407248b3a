"""Data profiling: missing values, duplicate rows, class balance and category statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import (
    typed_array,
    is_binary_label,
    index_to_name,
    named,
    nan_as_null,
    quoted,
)
from rarecast.operators.ordering import with_rank
from rarecast.roles import ColumnRoles
from rarecast.sources.scratch import checkpoint


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type and null or NaN count, ranked from least to most missing."""
    dtypes = dict(df.dtypes)
    missing_counts_sql = ", ".join(
        f"struct(count(*) - count({value_expr}) AS n_missing, {position} AS column_pos)"
        for position, value_expr in enumerate(nan_as_null(df, columns))
    )
    return (
        df.selectExpr(
            "count(*) AS n_rows", f"sort_array(array({missing_counts_sql})) AS gaps"
        )
        .selectExpr("n_rows", "posexplode(gaps) AS (position, gap)")
        .select("n_rows", "position", "gap.*")
        .select(
            index_to_name(columns, "column_pos").alias("column_name"),
            "column_pos",
            index_to_name([dtypes[name] for name in columns], "column_pos").alias(
                "data_type"
            ),
            "n_rows",
            "n_missing",
            *named(
                missing_pct="try_divide(100D * n_missing, n_rows)", place="position + 1"
            ),
        )
    )


def find_duplicate_groups(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per group of duplicates on ``columns``, treating missing values as equal."""
    min_key = f"min({quoted(key)})"
    max_key = f"max({quoted(key)})"
    return (
        df.groupBy(*map(F.expr, nan_as_null(df, columns)))
        .agg(*named(first_id=min_key, last_id=max_key, n_duplicates="count(*) - 1"))
        .filter("n_duplicates > 0")
        .select("first_id", "last_id", "n_duplicates")
    )


def target_balance(df: DataFrame, target: str, class_names: Sequence[str]) -> DataFrame:
    """Return the row count and share per non-null label. Only labels 0 and 1 get a class name."""
    label = F.col(target)
    counts_df = (
        df.filter(label.isNotNull()).groupBy(target).agg(*named(n_rows="count(*)"))
    )
    total = counts_df.selectExpr("sum(n_rows)").scalar()
    return counts_df.select(
        target,
        F.when(label == 0, class_names[0])
        .when(label == 1, class_names[1])
        .alias("class_name"),
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null categorical values into ``id_columns``, ``feature`` and ``category``."""
    categories_expr = typed_array(
        (f"string({quoted(name)})" for name in columns), "string"
    )
    return (
        df.selectExpr(
            *map(quoted, id_columns),
            f"posexplode({categories_expr}) AS (feature_no, category)",
        )
        .filter("category IS NOT NULL")
        .select(
            *id_columns,
            index_to_name(columns, "feature_no").alias("feature"),
            "category",
        )
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per category, ranked within each feature by descending frequency."""
    unpivoted_df = unpivot_categories(df, columns)
    counts_df = unpivoted_df.groupBy("feature", "category").agg(
        *named(n_rows="count(*)")
    )
    return _rank_by_frequency(counts_df)


def category_target_rates(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return the positive rate of each category's labelled rows, ranked from highest to lowest."""
    return _rank_by_positive_rate(_aggregate_categories(roles.labelled(df), roles))


def compute_category_stats(
    df: DataFrame, roles: ColumnRoles
) -> tuple[DataFrame, DataFrame]:
    """Compute ``category_counts`` and ``category_target_rates`` in a single scan."""
    totals_df = checkpoint(_aggregate_categories(df, roles))
    counts_df = totals_df.select("feature", "category", "n_rows")
    return _rank_by_frequency(counts_df), _rank_by_positive_rate(totals_df)


def _aggregate_categories(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    agg_exprs = named(
        n_rows="count(*)",
        n_labelled=f"count_if({is_binary_label(roles.target)})",
        n_positive=f"count_if({quoted(roles.target)} = 1)",
    )
    unpivoted_df = unpivot_categories(df, roles.categorical, [roles.target])
    return unpivoted_df.groupBy("feature", "category").agg(*agg_exprs)


def _rank_by_frequency(counts_df: DataFrame) -> DataFrame:
    return with_rank(counts_df, ["feature"], [F.desc("n_rows"), "category"])


def _rank_by_positive_rate(totals_df: DataFrame) -> DataFrame:
    rates_df = totals_df.filter("n_labelled > 0").selectExpr(
        *("feature", "category", "n_labelled AS n_rows", "n_positive"),
        "n_positive / n_labelled AS positive_rate",
    )
    return with_rank(rates_df, ["feature"], [F.desc("positive_rate"), "category"])
