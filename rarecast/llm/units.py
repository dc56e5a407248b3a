"""Count text units, such as words or byte n-grams, and sum per-unit values over each text.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most
frequent units, which cover nearly all occurrences, is broadcast to the tasks. Only occurrences of
the remaining units are shuffled. Both paths give every unit its exact value.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.batches import iter_text_chunks, map_texts
from rarecast.llm.joins import Lookup
from rarecast.operators.combining import compute_size_bytes, with_shuffle_hint
from rarecast.sources.scratch import checkpoint, scratch_table

MAX_COPIED_UNITS = 2**19

_MAX_UNIT_BYTES = 48
_MAX_PENDING_COUNTS = 2**19


@dataclass(frozen=True)
class UnitTokenizer:
    """A tokenizer for one unit type. ``split`` yields chunks of units with each text's start offset.

    ``split`` receives about ``bytes_per_step`` of text per call. Every text must have at least one
    unit in every chunk.
    """

    sql_type: str
    split: Callable[[pa.Array], Iterable[tuple[pa.Array, np.ndarray]]]
    bytes_per_step: int

    @property
    def is_short(self) -> Column:
        if self.sql_type != "string":
            return F.lit(True)
        return F.octet_length("unit") <= _MAX_UNIT_BYTES

    @property
    def key(self) -> Column:
        """The join key: a short ``unit`` as is, otherwise a hash too long to collide with one."""
        if self.sql_type != "string":
            return F.col("unit")
        return (
            F.when(self.is_short, F.col("unit"))
            .otherwise(F.sha2("unit", 256))
            .alias("unit")
        )


def count_units(texts: DataFrame, units: UnitTokenizer) -> DataFrame:
    """Return the ``count`` of each ``unit`` in a non-null text column, pre-aggregating per task."""
    count_partition = partial(_count_units_in_partition, units=units)
    partial_counts_df = texts.mapInArrow(
        count_partition, f"unit {units.sql_type}, count bigint"
    )
    return partial_counts_df.groupBy(units.key).agg(F.sum("count").alias("count"))


def sum_over_units(
    texts: DataFrame,
    units: UnitTokenizer,
    values_df: DataFrame,
    default: float,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``n_units``, ``n_default`` and the ``total`` value for each (``id``, ``text``) row.

    ``values_df`` has columns ``unit``, ``count`` and ``value`` and is read several times. ``derive``
    may supply a ``value`` for the distinct units missing from it; the rest fall back to ``default``.
    """
    is_broadcast = units.is_short & (
        _count_magnitude() > _find_broadcast_cutoff(values_df)
    )
    broadcast_table = (
        values_df.filter(is_broadcast)
        .select("unit", "value")
        .toArrow()
        .combine_chunks()
    )
    sum_batch = partial(_sum_broadcast_units, units=units, copied=broadcast_table)
    return_type = (
        f"struct<n_units: bigint, total: double, others: array<{units.sql_type}>>"
    )
    sums = map_texts(F.col("text"), sum_batch, return_type, units.bytes_per_step)
    indexed_df = texts.select("id", sums.alias("sums")).select(
        F.monotonically_increasing_id().alias("row_no"), "id", "sums.*"
    )
    with scratch_table(indexed_df, "unit-sums") as partial_sums_df:
        unmatched_df = partial_sums_df.selectExpr(
            "row_no", "explode(others) AS unit"
        ).select("row_no", units.key)
        rare_df = values_df.filter(~is_broadcast).select("unit", "value")
        if derive:
            unseen_df = (
                unmatched_df.select("unit")
                .distinct()
                .join(with_shuffle_hint(rare_df), "unit", "anti")
            )
            rare_df = rare_df.union(checkpoint(derive(checkpoint(unseen_df))))
        # Fixed-point sums are exact, so identical texts get identical totals in any summation order.
        rounded_value = F.rint(F.coalesce("value", F.lit(default)) * 2**36) / 2**36
        rare_sums_df = (
            Lookup(rare_df, compute_size_bytes(rare_df))
            .join(unmatched_df)
            .groupBy("row_no")
            .agg(
                F.sum(rounded_value).alias("rest"),
                F.count_if(F.isnull("value")).alias("n_default"),
            )
        )
        totals_df = partial_sums_df.join(
            with_shuffle_hint(rare_sums_df), "row_no", "left"
        ).selectExpr(
            "id",
            "n_units",
            "nvl(n_default, 0) AS n_default",
            "total + nvl(rest, 0) AS total",
        )
        return checkpoint(totals_df)


def _count_magnitude() -> Column:
    return F.floor(8 * F.log2("count"))


def _find_broadcast_cutoff(values_df: DataFrame) -> int:
    """Return a ``_count_magnitude`` cutoff that at most ``MAX_COPIED_UNITS`` units exceed."""
    n_broadcast = 0
    for magnitude, n_units in sorted(
        values_df.groupBy(_count_magnitude()).count().collect(), reverse=True
    ):
        n_broadcast += n_units
        if n_broadcast > MAX_COPIED_UNITS:
            return magnitude
    return -1


def _count_units_in_partition(
    batches: Iterable[pa.RecordBatch], units: UnitTokenizer
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for texts in iter_text_chunks(batch[0], units.bytes_per_step):
            for chunk, _ in units.split(texts):
                chunk_counts = pa.table(
                    pc.value_counts(chunk).flatten(), names=["unit", "count"]
                )
                by_unit = pa.concat_tables([*pending, chunk_counts]).group_by(
                    "unit", use_threads=False
                )
                merged_counts = by_unit.aggregate([("count", "sum")])
                pending = [merged_counts.rename_columns({"count_sum": "count"})]
                if len(pending[0]) > _MAX_PENDING_COUNTS:
                    yield from pending.pop().to_batches()
    for counts in pending:
        yield from counts.to_batches()


def _sum_broadcast_units(
    texts: pa.Array, units: UnitTokenizer, copied: pa.Table
) -> pa.Array:
    """Return each text's unit count, total value of broadcast units and list of unmatched units."""
    value_or_zero = np.append(copied["value"].to_numpy(), 0.0)
    n_units = 0
    n_unmatched = 0
    totals = 0.0
    unmatched = []
    for chunk, starts in units.split(texts):
        lookup_idx = pc.index_in(chunk, copied["unit"]).fill_null(-1).to_numpy()
        unmatched_idx = np.flatnonzero(lookup_idx < 0)
        n_units += np.diff(starts, append=len(chunk))
        n_unmatched += np.diff(
            np.searchsorted(unmatched_idx, starts), append=len(unmatched_idx)
        )
        totals += np.add.reduceat(value_or_zero.take(lookup_idx), starts)
        unmatched.append(chunk.take(unmatched_idx))
    offsets = np.cumsum([0, *n_unmatched], dtype=np.int32)
    unmatched_lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays(unmatched))
    return pa.StructArray.from_arrays(
        [n_units, totals, unmatched_lists], ["n_units", "total", "others"]
    )
