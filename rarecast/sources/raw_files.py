"""Recursive discovery and reading of raw text files by file name."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.functions.values import named
from rarecast.operators.combining import materialize_with_join_hint
from rarecast.session import session_options
from rarecast.sources.files import HadoopFileSystem, escape_glob
from rarecast.sources.scratch import scratch_table

# Strip the scheme and host from the file URI, then URL-decode the remaining path.
_ESCAPED_PATH_EXPR = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', '')"
_DECODED_PATH_EXPR = f"url_decode(replace({_ESCAPED_PATH_EXPR}, '+', '%2B'))"

# By default, a read task gets at most a few dozen files, however small, and a listing task one.
_SMALL_FILE_OPTIONS = {"spark.sql.files.openCostInBytes": "64k"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class RawFiles:
    """Files with a given name under ``root``, each stored as an escaped glob pattern."""

    spark: SparkSession
    root: str
    patterns: list[str]

    @classmethod
    def find(cls, spark: SparkSession, directory: str, file_name: str) -> "RawFiles":
        """Search recursively, including directories Spark skips, such as ``_late`` or ``.sync``."""
        fs = HadoopFileSystem(spark)
        patterns = [escape_glob(path) for path in fs.find(directory, file_name)]
        if not patterns:
            raise FileNotFoundError(f"the raw folder holds no file named {file_name!r}")
        return cls(spark, fs.absolute_path(directory).rstrip("/"), patterns)

    def listing(self) -> DataFrame:
        """Return each file's path, length and modification time without reading its contents."""
        return self._read("binaryFile").select("path", "length", "modificationTime")

    @contextmanager
    def open_lines(self) -> Iterator[DataFrame]:
        """Yield a DataFrame of relative ``file_path``, 1-based ``line_no`` and ``line_text``.

        The DataFrame is only valid inside the ``with`` block. Large files are read in blocks by
        multiple tasks. Each line number is the line's position within its block plus the line count
        of the file's preceding blocks, which avoids sorting the lines.
        """
        line_cols = named(
            file_path=f"substring({_DECODED_PATH_EXPR}, {len(self.root) + 2})",
            block="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            line_text="value",
        )
        last_line_no = F.sum("size").over(
            Window.partitionBy("file_path").orderBy("block")
        )
        text_df = self._read("text")
        with ExitStack() as stack:
            with session_options(self.spark, _SMALL_FILE_OPTIONS):
                lines_df = stack.enter_context(
                    scratch_table(text_df.select(*line_cols), "raw-lines")
                )
            offsets_df = (
                lines_df.groupBy("file_path", "block")
                .agg(*named(size="count(*)", last="max(serial)"))
                .select(
                    "file_path", "block", (last_line_no - F.col("last")).alias("shift")
                )
            )
            joined_df = lines_df.join(
                materialize_with_join_hint(offsets_df), ["file_path", "block"]
            )
            yield joined_df.select(
                "file_path", *named(line_no="serial + shift"), "line_text"
            )

    def _read(self, file_format: str) -> DataFrame:
        n_tasks = 2 * self.spark.sparkContext.defaultParallelism
        with session_options(self.spark, {_LISTING_PARALLELISM_KEY: str(n_tasks)}):
            return self.spark.read.format(file_format).load(self.patterns)
