"""Maintenance jobs: upsert submissions, and export benchmark summaries and model cards."""

from pyspark.sql import DataFrame

from rarecast.functions.values import named
from rarecast.operators.benchmarks import SUMMARY_SCHEMA, summaries
from rarecast.operators.cards import logged_model_cards
from rarecast.operators.feeds import upsert_submissions
from rarecast.roles import ColumnRoles
from rarecast.sources.published import (
    get_latest_version,
    publish_table,
    publishing,
    write_tables,
)


def merge_submissions(
    submissions_df: DataFrame, initial_df: DataFrame, workspace: str, roles: ColumnRoles
) -> DataFrame:
    """Upsert submissions into the workspace's ``responses``, initialized from ``initial_df``."""
    spark = submissions_df.sparkSession
    output_path = f"{workspace}/responses"
    version_dir = get_latest_version(spark, output_path)
    existing_df = (
        initial_df
        if version_dir is None
        else spark.read.parquet(f"{version_dir}/responses")
    )
    return publish_table(
        upsert_submissions(existing_df, submissions_df, roles), output_path, "responses"
    )


def export_summaries(cv_results_df: DataFrame, workspace: str) -> DataFrame:
    """Publish one nested JSON record per benchmark run, and return the reloaded records."""
    spark = cv_results_df.sparkSession
    with publishing(spark, f"{workspace}/benchmark_summaries") as version_dir:
        summaries(cv_results_df).write.json(f"{version_dir}/summaries")
    return spark.read.schema(SUMMARY_SCHEMA).json(
        f"{version_dir}/summaries", mode="FAILFAST"
    )


def write_model_cards(scored_df: DataFrame, workspace: str) -> DataFrame:
    """Publish a text file per logged model under ``model_cards``, and return the card metadata."""
    spark = scored_df.sparkSession
    # Names may be long, contain any character or differ only in case; the hash avoids collisions.
    sanitized_name = "left(regexp_replace(model_name, '[^A-Za-z0-9_]', '-'), 64)"
    card_cols = named(
        model=f"concat({sanitized_name}, '-', left(md5(model_name), 12))", card="card"
    )
    with publishing(spark, f"{workspace}/model_cards") as version_dir:
        cards_df = write_tables(
            spark, version_dir, {"facts": logged_model_cards(scored_df)}
        )["facts"]
        cards_df.select(*card_cols).write.partitionBy("model").text(
            f"{version_dir}/cards"
        )
    return cards_df.drop("card")
