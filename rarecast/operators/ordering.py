"""Ranks and running aggregates that avoid shuffling a whole group into one task.

A plain window sends each group to a single task. Here the ordered rows are first range-partitioned
into slices. Windows run within slices, and only one summary row per slice is shared within a group.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import constant, quoted
from rarecast.sources.scratch import checkpoint

SLICE_COLUMN = "slice_no"
MAX_UNSLICED_ROWS = 2**17

_POSITION_COLUMN = "_position"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SLICES_PER_PARTITION = 4
_ROWS_PER_LARGE_SLICE = 2**23
_MAX_VALUE_SLICES = 2**15

# monotonically_increasing_id() stores the row index in this many low bits, below the partition ID.
_PARTITION_ID_SHIFT = 33


def slice_by_value(rows: DataFrame, column: str) -> DataFrame:
    """Bucket rows by a double column into ascending, numbered slices of roughly equal size.

    The boundaries are approximate quantiles. They affect only the balance of the slices, never a
    result. Equal values share a slice, so aggregate duplicates into counts before slicing. A
    table with at most ``MAX_UNSLICED_ROWS`` rows is returned unchanged.
    """
    n_rows = rows.count()
    if n_rows <= MAX_UNSLICED_ROWS:
        return rows
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_slices = max(
        _SLICES_PER_PARTITION * n_partitions, n_rows // _ROWS_PER_LARGE_SLICE
    )
    n_slices = min(target_slices, _MAX_VALUE_SLICES)
    probabilities = [i / n_slices for i in range(1, n_slices)]
    boundaries = sorted(rows.approxQuantile(column, probabilities, 0.5 / n_slices))
    return with_count_below(
        rows,
        SLICE_COLUMN,
        constant(boundaries, "array<double>"),
        column,
        len(boundaries),
    )


def with_count_below(
    rows: DataFrame, name: str, sorted_array: Column, column: str, max_length: int
) -> DataFrame:
    """Add the number of elements in a sorted array that are strictly less than a column's value.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    """
    input_cols = [quoted(col_name) for col_name in rows.columns]
    search_df = rows.select("*", sorted_array.alias("_sorted"), F.lit(0).alias(name))
    for bit in reversed(range(max_length.bit_length())):
        is_below = f"get(_sorted, {name} + {2**bit - 1}) < {quoted(column)}"
        search_df = search_df.withColumn(
            name, F.expr(f"{name} + if({is_below}, {2**bit}, 0)")
        )
    return search_df.selectExpr(*input_cols, name)


def with_running_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order: str,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Aggregate columns over the preceding rows in each group, and over the whole group.

    ``order`` is an SQL sort list along which ``SLICE_COLUMN`` must be non-decreasing; a table
    known to be small may omit that column. ``aggregations`` maps columns to ``sum``, ``min`` or
    ``max``. Each adds ``<column>_before`` and ``<column>_total``. In a group's first row,
    ``<column>_before`` is 0 for ``sum`` and null for ``min`` and ``max``.

    Each slice is prefixed with a seed row holding the aggregate of all earlier slices, so a
    single window within each slice produces the final result.
    """
    group_cols = [quoted(name) for name in group_by]
    input_cols = [quoted(name) for name in rows.columns]
    group_window = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    total_exprs = [
        f"{func}({name}) OVER ({group_window}) AS {name}_total"
        for name, func in aggregations.items()
    ]
    if SLICE_COLUMN not in rows.columns:
        return rows.selectExpr(
            *input_cols,
            *_before(aggregations, f"{group_window} ORDER BY {order}"),
            *total_exprs,
        )

    seed_exprs = _before(
        aggregations, f"{group_window} ORDER BY {SLICE_COLUMN}", suffix=""
    )
    seeds_df = (
        rows.groupBy(*group_cols, SLICE_COLUMN)
        .agg(
            *(
                F.expr(f"{func}({column}) AS {column}")
                for column, func in aggregations.items()
            )
        )
        .selectExpr(
            *group_cols, SLICE_COLUMN, "true AS _opening", *seed_exprs, *total_exprs
        )
    )
    slice_window = f"PARTITION BY {', '.join([*group_cols, SLICE_COLUMN])} ORDER BY _opening DESC, {order}"
    filled_totals = (
        f"first({c}_total) OVER ({slice_window} {_PRECEDING_ROWS_FRAME}) AS {c}_total"
        for c in aggregations
    )
    return (
        rows.selectExpr("*", "false AS _opening")
        .unionByName(seeds_df, allowMissingColumns=True)
        .selectExpr(
            *input_cols,
            "_opening",
            *_before(aggregations, slice_window),
            *filled_totals,
        )
        .filter("NOT _opening")
        .drop("_opening")
    )


def _before(
    aggregations: Mapping[str, str], window: str, suffix: str = "_before"
) -> list[str]:
    return [
        f"nvl({func}({column}) OVER ({window} {_PRECEDING_ROWS_FRAME}), {'0' if func == 'sum' else 'NULL'}) "
        f"AS {column}{suffix}"
        for column, func in aggregations.items()
    ]


def with_exclusive_cumsum(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], column: str
) -> DataFrame:
    """Add ``<column>_before``, the column's sum over the group's earlier rows in a total order."""
    positioned_df = _with_sorted_position(rows, [*group_by, *order])
    sliced_df = positioned_df.selectExpr(
        "*", f"{_POSITION_COLUMN} >> {_PARTITION_ID_SHIFT} AS {SLICE_COLUMN}"
    )
    cumsum_df = with_running_aggregates(
        sliced_df, group_by, _POSITION_COLUMN, {column: "sum"}
    )
    return cumsum_df.selectExpr(*map(quoted, rows.columns), f"{column}_before")


def with_rank(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based rank within each group. ``order`` must be a total order."""
    cumsum_df = with_exclusive_cumsum(
        rows.withColumn("_one", F.lit(1)), group_by, order, "_one"
    )
    return cumsum_df.selectExpr(
        *map(quoted, rows.columns), "int(_one_before + 1) AS place"
    )


def with_single_partition_rank(rows: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Add an ascending rank, ``place``, to a table of bounded size, such as one row per feature."""
    return (
        rows.selectExpr(f"struct({', '.join(sort_keys)}, struct(*) AS fields) AS entry")
        .selectExpr("sort_array(collect_list(entry)).fields AS ranked")
        .selectExpr(f"posexplode(ranked) AS ({_POSITION_COLUMN}, fields)")
        .selectExpr("fields.*", f"{_POSITION_COLUMN} + 1 AS place")
    )


def with_row_number(
    rows: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global 0-based row number in a total order, collecting only one count per partition."""
    positioned_df = _with_sorted_position(rows, order)
    partition_id = F.expr(f"int({_POSITION_COLUMN} >> {_PARTITION_ID_SHIFT})")
    sizes = dict(positioned_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    local_index = F.expr(f"{_POSITION_COLUMN} % {2**_PARTITION_ID_SHIFT}")
    row_number = F.get(constant(offsets, "array<bigint>"), partition_id) + local_index
    return positioned_df.withColumn(name, row_number).drop(_POSITION_COLUMN)


def _with_sorted_position(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add an ID that increases in sort order. The checkpoint pins the sampled range boundaries."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumn(_POSITION_COLUMN, F.monotonically_increasing_id())
    )
