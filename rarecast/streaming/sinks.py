"""Streaming sinks for append-only tables and tables upserted by key.

A stream started without an ``interval`` processes all available data and then stops. Its
checkpoint is stored next to its table, so the next run resumes from there.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rarecast.operators.combining import latest_per_key, union_by_name
from rarecast.session import STATE_STORE_OPTIONS, session_options
from rarecast.sources.files import HadoopFileSystem
from rarecast.sources.published import iter_committed_versions, publish_table

# After this many change batches, an upsert table is compacted into a full snapshot.
MAX_PENDING_CHANGES = 16

_SNAPSHOT_TABLE = "snapshot"
_CHANGES_TABLE = "changes"


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table whose commit log exposes each batch to readers exactly once."""

    rows: DataFrame
    path: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self.rows.writeStream.format("parquet").option(
            "path", f"{self.path}/rows"
        )
        return _start_query(self.rows.sparkSession, writer, self.path, interval)

    def read(self) -> DataFrame:
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{self.path}/rows"
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that holds the current result of a streaming aggregation.

    Each batch publishes only its changed rows, and readers take the latest row per key. Rows hold
    full aggregates rather than increments, so replaying a batch after a restart is idempotent.
    """

    rows: DataFrame
    path: str
    keys: Sequence[str]
    max_pending: int = MAX_PENDING_CHANGES

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self.rows.writeStream.outputMode("update")
        upsert_writer = writer.foreachBatch(lambda batch_df, _: self.upsert(batch_df))
        return _start_query(self.rows.sparkSession, upsert_writer, self.path, interval)

    def read(self) -> DataFrame:
        spark = self.rows.sparkSession
        version_dfs = _read_changes_and_snapshot(spark, self.path, self.rows.schema)
        return (
            self._merged(version_dfs)
            if version_dfs
            else spark.createDataFrame([], self.rows.schema)
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Publish one batch of changed rows. Keys must be unique within the batch."""
        version_dfs = _read_changes_and_snapshot(
            changes_df.sparkSession, self.path, changes_df.schema
        )
        if version_dfs and len(version_dfs) <= self.max_pending:
            publish_table(changes_df, self.path, _CHANGES_TABLE)
        else:
            publish_table(
                self._merged([changes_df, *version_dfs]), self.path, _SNAPSHOT_TABLE
            )

    def _merged(self, dfs_newest_first: Sequence[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        union_df = union_by_name(
            df.withColumn("_recency", F.lit(-i))
            for i, df in enumerate(dfs_newest_first)
        )
        return latest_per_key(union_df, self.keys, ["_recency"]).select(
            *self.rows.columns
        )


def run_streams(
    tables: Sequence[AppendOnlyTable | UpsertTable], interval: str | None = None
) -> None:
    """Run the tables' streaming queries concurrently until all terminate or one fails."""
    queries = []
    try:
        queries.extend(table.start(interval) for table in tables)
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _read_changes_and_snapshot(
    spark: SparkSession, path: str, schema: StructType
) -> list[DataFrame]:
    """Return the change batches since the last snapshot, newest first, followed by that snapshot."""
    fs, version_dfs = HadoopFileSystem(spark), []
    for version_dir in iter_committed_versions(spark, path):
        is_snapshot = fs.exists(f"{version_dir}/{_SNAPSHOT_TABLE}")
        table_name = _SNAPSHOT_TABLE if is_snapshot else _CHANGES_TABLE
        version_dfs.append(
            spark.read.schema(schema).parquet(f"{version_dir}/{table_name}")
        )
        if is_snapshot:
            break
    return version_dfs


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_options(spark, STATE_STORE_OPTIONS):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{path}/progress")
            .start()
        )
