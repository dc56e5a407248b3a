"""Atomic publishing of versioned job outputs.

Each run writes a new version directory under the output path and writes a commit marker last.
Readers use the latest committed version. A failed run therefore leaves the previous version
current, and data that readers may be using is never deleted. The protocol also avoids renames,
which object stores do not support.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rarecast.concurrency import parallel_map
from rarecast.sources.files import HadoopFileSystem

_COMMIT_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v([0-9]{8})-[0-9a-f]+")


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield an empty directory and commit it as the latest version of ``output`` on success."""
    fs = HadoopFileSystem(spark)
    next_version = (
        max((int(version[1]) for version in _list_versions(fs, output)), default=0) + 1
    )
    with fs.new_folder(f"{output}/v{next_version:08d}") as version_dir:
        yield version_dir
        fs.write_text(f"{version_dir}/{_COMMIT_MARKER}", "")


def iter_committed_versions(spark: SparkSession, output: str) -> Iterator[str]:
    """Iterate over the committed version directories of ``output``, newest first."""
    fs = HadoopFileSystem(spark)
    version_dirs = (
        f"{output}/{version[0]}" for version in reversed(_list_versions(fs, output))
    )
    return (path for path in version_dirs if fs.exists(f"{path}/{_COMMIT_MARKER}"))


def get_latest_version(spark: SparkSession, output: str) -> str | None:
    """Return the latest committed version directory of ``output``, or None if there is none."""
    return next(iter_committed_versions(spark, output), None)


def require_latest_version(spark: SparkSession, output: str) -> str:
    """Like ``get_latest_version``, but raise FileNotFoundError if nothing has been published."""
    version_dir = get_latest_version(spark, output)
    if version_dir is None:
        raise FileNotFoundError(
            f"{output} holds no complete output; run the job that writes it"
        )
    return version_dir


def write_tables(
    spark: SparkSession, directory: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write the tables in parallel as Parquet to ``directory/<name>`` and read them back."""

    def write_and_reload(name: str) -> DataFrame:
        tables[name].write.parquet(f"{directory}/{name}")
        return spark.read.schema(tables[name].schema).parquet(f"{directory}/{name}")

    return dict(zip(tables, parallel_map(spark, write_and_reload, tables)))


def publish_table(df: DataFrame, output: str, table_name: str) -> DataFrame:
    """Publish a single table as a new version of ``output`` and return the stored copy."""
    with publishing(df.sparkSession, output) as version_dir:
        return write_tables(df.sparkSession, version_dir, {table_name: df})[table_name]


def _list_versions(fs: HadoopFileSystem, output: str) -> list[re.Match]:
    return [
        match
        for name in fs.names_in(output)
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]
