"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.llm.columns import named, text_or_empty, unique_column_name
from rarecast.operators.combining import compute_size_bytes, with_shuffle_hint
from rarecast.sources.scratch import checkpoint

MAX_BROADCAST_BYTES = 8 * 2**20
MAX_HOT_KEYS = 2**15
MAX_COLD_ROWS = 2**10


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table of known size whose first column is the join key."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        checkpointed = checkpoint(table)
        return cls(checkpointed, compute_size_bytes(checkpointed))

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The table with a broadcast or shuffle join hint, depending on its size."""
        return (
            F.broadcast(self.table) if self.is_small else with_shuffle_hint(self.table)
        )

    def renamed(self, *names: str) -> "Lookup":
        return replace(self, table=self.table.toDF(*names))

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` (the left side) to this table. Keys must be short, such as ids or hashes.

        A small table is broadcast. For a large table, only the entries for hot keys are broadcast,
        so their rows avoid the shuffle. A key is hot if it has more than ``MAX_COLD_ROWS`` rows and
        more than 1 / ``MAX_HOT_KEYS`` of all rows. The large-table path scans ``rows`` several
        times, so checkpoint it first if it is expensive to compute.
        """
        key = self.table.columns[0]
        if self.is_small:
            return rows.join(self.join_side, key, how)
        key_counts = rows.groupBy(
            F.col(key).alias(unique_column_name(rows, "hot_key"))
        ).count()
        threshold = max(MAX_COLD_ROWS, rows.count() // MAX_HOT_KEYS)
        hot_keys = Lookup.of(
            key_counts.filter(F.col("count") > threshold).drop("count")
        )
        if hot_keys.is_empty:
            return rows.join(self.join_side, key, how)
        hot_keys_df = hot_keys.join_side
        is_hot = F.col(key).eqNullSafe(F.col(hot_keys_df.columns[0]))
        hot_entries = Lookup.of(self.table.join(hot_keys_df, is_hot, "left_semi"))
        hot_joined = rows.join(hot_keys_df, is_hot, "left_semi").join(
            hot_entries.join_side, key, how
        )
        cold_joined = rows.join(hot_keys_df, is_hot, "left_anti").join(
            self.join_side, key, how
        )
        return hot_joined.unionByName(cold_joined)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a short, non-null key that distinguishes documents even with null or duplicate ids."""
    return F.concat_ws(
        "/", named(id_col).cast("string"), F.hex(F.xxhash64(text_or_empty(text_col)))
    )


def without(rows: DataFrame, key_expr: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on ``key_expr`` to single-column ``excluded_keys``, keeping all columns."""
    key_col = unique_column_name(rows, "identity")
    return (
        Lookup.of(excluded_keys.toDF(key_col))
        .join(rows.withColumn(key_col, key_expr), "left_anti")
        .drop(key_col)
    )


def salted_tile_ids(
    member: Column, is_left: Column, n_left: Column, n_right: Column
) -> Column:
    """Return the ids of the tiles that a member of a skewed group is replicated to.

    The group's two sides are hashed into ``n_left`` and ``n_right`` buckets, and each pair of
    buckets is a tile. Every left member is paired with every right member in exactly one tile.
    """
    salt = F.xxhash64(member, F.lit("tile"))
    row_start = F.pmod(salt, n_left) * n_right
    row_tiles = F.sequence(row_start, row_start + n_right - 1)
    column_tiles = F.sequence(F.pmod(salt, n_right), n_left * n_right - 1, n_right)
    return F.when(is_left, row_tiles).otherwise(column_tiles)
