"""Streaming ingestion of raw lines, submissions and outcomes.

These streams have no watermark, so late rows are never dropped. The trade-off is that state grows
with the number of distinct keys. It is partitioned across the executors and stored on their disks.
"""

from pyspark.sql import DataFrame

from rarecast.dataset import Dataset
from rarecast.functions.confusion import DEFAULT_THRESHOLD, predicted_class
from rarecast.functions.values import named
from rarecast.learning.training import Model
from rarecast.operators.feeds import align_labels
from rarecast.operators.raw_lines import accepted_rows, parse_lines, rejected_lines
from rarecast.roles import ColumnRoles
from rarecast.streaming.sinks import AppendOnlyTable, UpsertTable


def build_ingest_tables(
    lines_df: DataFrame, workspace: str, dataset: Dataset
) -> tuple[AppendOnlyTable, AppendOnlyTable]:
    """Build the tables of parsed rows and quarantined lines. Each data line goes to exactly one."""
    parsed_df = parse_lines(lines_df, dataset)
    return (
        AppendOnlyTable(accepted_rows(parsed_df), f"{workspace}/streams/accepted"),
        AppendOnlyTable(rejected_lines(parsed_df), f"{workspace}/streams/quarantine"),
    )


def submission_scores(
    submissions_df: DataFrame,
    workspace: str,
    model: Model,
    threshold: float = DEFAULT_THRESHOLD,
) -> AppendOnlyTable:
    """Build a table of one score per submission. Deduplicates after scoring, when rows are narrow."""
    scores_df = model.score(submissions_df).select(
        "submission_id",
        model.roles.key,
        "score",
        *named(predicted=predicted_class(threshold)),
    )
    return AppendOnlyTable(
        scores_df.dropDuplicates(["submission_id"]), f"{workspace}/streams/scores"
    )


def paired_forms(
    submissions_df: DataFrame,
    outcomes_df: DataFrame,
    workspace: str,
    roles: ColumnRoles,
) -> UpsertTable:
    """Build a table of each response's latest features and label, once both have arrived.

    A record whose label is retracted is kept with the status 'unlabelled', so that it overwrites
    the previously stored labelled row. ``filter_labelled_records`` excludes it.
    """
    aligned_df = align_labels(submissions_df, outcomes_df, roles)
    matched_df = aligned_df.filter(
        "submission_id IS NOT NULL AND outcome_id IS NOT NULL"
    )
    return UpsertTable(matched_df, f"{workspace}/streams/paired_forms", [roles.key])


def filter_labelled_records(paired_table: UpsertTable) -> DataFrame:
    """Return the stored records that are labelled and ready for training."""
    return paired_table.read().filter("status = 'labelled'").drop("status")
