from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rarecast.session import session_options
from rarecast.sources.raw_files import RawFiles


def write_raw_files(data_dir, output_dir):
    """Write the ``csv_lines`` table as text files under ``output_dir`` and return that path."""
    contents_by_path = defaultdict(str)
    for line in (
        pq.read_table(f"{data_dir}/csv_lines.parquet").sort_by("line_no").to_pylist()
    ):
        contents_by_path[line["file_path"]] += line["line_text"] + "\n"
    for path, text in contents_by_path.items():
        output_path = output_dir / path.encode("ascii", "replace").decode().replace(
            "?", "x"
        )
        output_path.parent.mkdir(parents=True, exist_ok=True)
        output_path.write_text(text, "utf-8")
    return str(output_dir)


def get_file_mtimes(workspace):
    return {path: path.stat().st_mtime_ns for path in Path(workspace).rglob("*")}


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    texts = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 500)]
    line_endings = {
        "a/deep/survey.csv": "\n",
        "b=1/survey.csv": "\r\n",
        "a/x.csv": "\n",
    }
    for path, line_ending in line_endings.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(line_ending.join(texts).encode())
    with (
        session_options(spark, {"spark.sql.files.maxPartitionBytes": "700"}),
        RawFiles.find(spark, str(tmp_path), "survey.csv").open_lines() as lines_df,
    ):
        numbered_lines = [
            (row.line_no, row.line_text) for row in sorted(lines_df.collect())
        ]
    assert numbered_lines == list(enumerate(texts, start=1)) * 2


def test_small_files_avoid_per_file_listing_calls_and_tasks(
    spark, tmp_path, monkeypatch
):
    for i in range(400):
        (tmp_path / str(i) / "survey.csv").mkdir(parents=True)
        (tmp_path / str(i) / "survey.csv" / "survey.csv").write_text("line\n")
    client = spark.sparkContext._gateway._gateway_client
    listing_flags = []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        listing_flags.append("listStatus" in command)
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    raw_files = RawFiles.find(spark, str(tmp_path), "survey.csv")
    assert len(raw_files.patterns) == 400 and sum(listing_flags) < 10
    with (
        session_options(spark, {"spark.sql.files.maxPartitionBytes": "8m"}),
        raw_files.open_lines() as lines_df,
    ):
        assert lines_df.count() == 400
        assert len(lines_df.inputFiles()) <= 4 + spark.sparkContext.defaultParallelism
