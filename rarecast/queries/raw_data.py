"""Queries over the raw CSV files in the download directory."""

from pyspark.sql import DataFrame, SparkSession

from rarecast.operators import raw_lines
from rarecast.sources.published import publish_table
from rarecast.sources.scratch import new_scratch_dir
from rarecast.sources.tables import read_table
from rarecast.wellbeing import WELLBEING


def dataset_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files recursively, with their line counts and header validation results."""
    return raw_lines.data_files(read_table(spark, data_dir, "csv_lines"), WELLBEING)


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all data files into one typed DataFrame with sequential row numbers."""
    return raw_lines.typed_rows(read_table(spark, data_dir, "csv_lines"), WELLBEING)


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are invalid for training and return them with rejection reasons."""
    parsed_df = raw_lines.parse_lines(
        read_table(spark, data_dir, "csv_lines"), WELLBEING
    )
    output_dir = new_scratch_dir(spark, "quarantine")
    return publish_table(raw_lines.rejected_lines(parsed_df), output_dir, "quarantine")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to detect schema mismatches between files."""
    return raw_lines.inferred_types(read_table(spark, data_dir, "csv_lines"), WELLBEING)
