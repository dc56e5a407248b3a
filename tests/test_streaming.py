"""Streaming tests that supply input in several batches, with restarts and replays in between."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from rarecast.sources.tables import stream_table
from rarecast.streaming.sinks import AppendOnlyTable, UpsertTable, run_streams
from tests.awkward import write_table

N_INPUT_BATCHES = 3


def delete_last_commits(workspace):
    """Simulate each stream failing after writing its last micro-batch but before committing it."""
    for commits_dir in Path(workspace).glob("streams/*/progress/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in commits_dir.glob(f"*{last_commit.name}*"):
            path.unlink()


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, awkward_dir, workspace
):
    original_conf = spark.conf.getAll
    deduplicated_df = stream_table(spark, awkward_dir, "outcomes").dropDuplicates(
        ["outcome_id"]
    )
    run_streams([AppendOnlyTable(deduplicated_df, workspace)])
    assert "RocksDB" in Path(workspace, "progress/offsets/0").read_text()
    assert spark.conf.getAll == original_conf


def test_upsert_table_is_compacted_without_losing_keys(spark, workspace):
    schema = "key int, value int"
    table = UpsertTable(
        spark.createDataFrame([], schema), workspace, ["key"], max_pending=2
    )
    expected = {}
    for batch_id in range(7):
        updates = {0: batch_id, batch_id + 1: None, batch_id + 2: batch_id}
        table.upsert(spark.createDataFrame(list(updates.items()), schema).coalesce(1))
        expected |= updates
        assert dict(table.read().collect()) == expected
        assert len(table.read().inputFiles()) == batch_id % 3 + 1


def test_failure_of_one_stream_stops_the_others(spark, awkward_dir, workspace):
    outcomes_df = stream_table(spark, awkward_dir, "outcomes")
    failing_df = outcomes_df.selectExpr("string(raise_error('broken')) AS never")
    sinks = [
        AppendOnlyTable(outcomes_df, f"{workspace}/a"),
        AppendOnlyTable(failing_df, f"{workspace}/b"),
    ]
    with pytest.raises(StreamingQueryException):
        run_streams(sinks, "1 second")
    assert not spark.streams.active
