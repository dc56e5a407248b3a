"""Helpers for unions, repartitioning, deduplication by key and size-based join hints."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import quoted
from rarecast.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

_MIN_ROWS_PER_TASK = 2**14


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def spread(rows: DataFrame, key: str, n_results: int) -> DataFrame:
    """Ensure enough parallelism for an expensive step that will produce ``n_results`` rows.

    The input is repartitioned and checkpointed if its partition count would leave most cores idle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(n_cores, n_results // _MIN_ROWS_PER_TASK)
    if target_partitions < 2 or 2 * rows.rdd.getNumPartitions() > target_partitions:
        return rows
    return checkpoint(rows.repartition(target_partitions, key))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``.

    This uses an aggregate rather than a window, so every task reduces a hot key to one row before
    the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def can_broadcast(n_bytes: int) -> bool:
    """Return whether data of this size is small enough to broadcast."""
    return n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup_df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to a join side of known size, or a shuffle hint if it is too large."""
    return (
        F.broadcast(lookup_df)
        if can_broadcast(n_bytes)
        else with_shuffle_hint(lookup_df)
    )


def with_shuffle_hint(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join, in which adaptive execution splits hot keys over several tasks.

    Without a hint, Spark estimates sizes from the input files, which greatly underestimates tables
    of vectors or of generated rows.
    """
    return side.hint("merge")


def materialize_with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a join side and add a broadcast or shuffle hint based on its size."""
    checkpointed_df = checkpoint(lookup_df)
    return broadcast_if_small(checkpointed_df, compute_size_bytes(checkpointed_df))


def compute_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings and numeric arrays."""
    row_size_expr = " + ".join(
        _field_size_expr(name, dtype) for name, dtype in rows.dtypes
    )
    return rows.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]


def _field_size_expr(name: str, kind: str) -> str:
    if kind == "string":
        return f"16L + coalesce(octet_length({quoted(name)}), 0)"
    if kind.startswith("array"):
        return f"24L + 8L * coalesce(array_size({quoted(name)}), 0)"
    return "8L"
