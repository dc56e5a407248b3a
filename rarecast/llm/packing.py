"""Sequence packing: bin-pack document pieces into a near-minimal number of training sequences."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.llm.bin_packing import Pattern, plan_bins
from rarecast.llm.columns import named
from rarecast.llm.joins import Lookup
from rarecast.operators.ordering import with_row_number
from rarecast.sources.scratch import checkpoint

_SLOT_FIELDS = (
    "length",
    "first_row",
    "n_rows",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    The whole corpus is solved as one bin-packing instance, using dominance reduction followed by
    best fit. Only the ``length`` histogram is collected to the driver; pieces are then assigned to
    slots by row number.

    Pieces of equal length are placed in the given ``order``. Duplicate rows and rows with nulls in
    the ``order`` columns each get their own position. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``. Empty input gives an empty result.
    """
    payload = F.struct(*map(named, pieces.drop("sequence_id", "offset").columns)).alias(
        "own"
    )
    checkpointed = checkpoint(pieces.select("length", payload))
    length_counts = dict(checkpointed.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in length_counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(length_counts, capacity), length_counts)
    )
    ranked = with_row_number(
        checkpointed, "row_no", ["length", *(F.col("own")[name] for name in order)]
    )
    return (
        Lookup.of(slots)
        .join(ranked, "inner")
        .withColumn("place", F.expr("row_no - first_row"))
        .filter("place BETWEEN 0 AND n_rows - 1")
        .selectExpr(
            "own.*",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and attention-boundary ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> joined || ids) AS ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_table(
    patterns: Sequence[Pattern], length_counts: Mapping[int, int]
) -> pa.Table:
    """Build a table mapping row ranges of the length-sorted pieces to sequences and offsets."""
    lengths = sorted(length_counts)
    starts = accumulate((length_counts[length] for length in lengths), initial=0)
    next_row = Counter(dict(zip(lengths, starts)))
    slots, first_sequence = [], 0
    for _, contents, n_sequences in patterns:
        offset = 0
        for length, per_sequence in contents:
            n_rows = per_sequence * n_sequences
            slot = (
                length,
                next_row[length],
                n_rows,
                per_sequence,
                first_sequence,
                offset,
            )
            slots.append(dict(zip(_SLOT_FIELDS, slot)))
            next_row[length] += n_rows
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
    )
