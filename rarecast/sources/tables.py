"""Batch and streaming readers for the survey's Parquet tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.sources.files import escape_glob
from rarecast.wellbeing import TABLE_SCHEMAS

MAX_BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The path may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream, splitting a large backlog into micro-batches."""
    # The file source rejects a plain path to a single file, but accepts a glob that matches it.
    pattern = f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)
