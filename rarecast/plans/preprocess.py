"""Standalone preprocessing for models that are trained externally."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.values import quoted
from rarecast.operators.combining import union_by_name
from rarecast.operators.encoding import Encoder, encode, fit_encoder
from rarecast.roles import ColumnRoles
from rarecast.sources.files import HadoopFileSystem
from rarecast.sources.published import publishing, require_latest_version, write_tables

_ENCODED_OUTPUT = "encoded"
_EXPORT_OUTPUT = "export"


def preprocess(
    train_df: DataFrame, df: DataFrame, workspace: str, roles: ColumnRoles
) -> DataFrame:
    """Fit the encoder on ``train_df`` and publish it with the feature matrix of ``df``.

    The matrix is built with the encoder reloaded from storage, so the two are always consistent.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark)
    roles.features_of(df)
    encoder = fit_encoder(train_df, roles)
    with publishing(spark, f"{workspace}/{_ENCODED_OUTPUT}") as version_dir:
        fs.write_json(f"{version_dir}/encoder.json", encoder.to_document())
        features_df = encode(df, roles, _read_encoder(spark, version_dir))
        return write_tables(spark, version_dir, {"features": features_df})["features"]


def load_encoder(spark: SparkSession, workspace: str) -> Encoder:
    """Load the latest encoder published by ``preprocess``."""
    return _read_encoder(
        spark, require_latest_version(spark, f"{workspace}/{_ENCODED_OUTPUT}")
    )


def export_features_and_labels(
    splits: Mapping[str, DataFrame], workspace: str, roles: ColumnRoles
) -> None:
    """Publish each split's labelled rows as separate feature and label tables to avoid leakage."""
    tables = {}
    for split_name, df in splits.items():
        labelled_df = roles.labelled(df)
        feature_cols = map(quoted, roles.features_of(df))
        tables[f"{split_name}_features"] = labelled_df.select(roles.key, *feature_cols)
        tables[f"{split_name}_labels"] = labelled_df.select(roles.key, roles.target)
    spark = next(iter(splits.values())).sparkSession
    with publishing(spark, f"{workspace}/{_EXPORT_OUTPUT}") as version_dir:
        write_tables(spark, version_dir, tables)


def load_features_and_labels(
    spark: SparkSession, workspace: str, roles: ColumnRoles
) -> DataFrame:
    """Load the exported features and labels with their ``data_split``, joined on the key column."""
    version_dir = require_latest_version(spark, f"{workspace}/{_EXPORT_OUTPUT}")

    def load_split(split_name: str) -> DataFrame:
        features_df = spark.read.parquet(f"{version_dir}/{split_name}_features")
        labels_df = spark.read.parquet(f"{version_dir}/{split_name}_labels")
        return features_df.join(labels_df, roles.key).select(
            F.lit(split_name).alias("data_split"), "*"
        )

    table_names = HadoopFileSystem(spark).names_in(version_dir)
    split_names = (
        name.removesuffix("_labels") for name in table_names if name.endswith("_labels")
    )
    return union_by_name(map(load_split, split_names))


def _read_encoder(spark: SparkSession, version_dir: str) -> Encoder:
    return Encoder.from_document(
        HadoopFileSystem(spark).read_json(f"{version_dir}/encoder.json")
    )
