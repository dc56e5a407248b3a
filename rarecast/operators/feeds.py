"""Deduplication and upserts for the form submission and outcome feeds.

Both feeds contain duplicate and late-arriving records. A form's latest record is determined only
by event time and id, so neither duplicates nor arrival order affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import is_binary_label, named, quoted
from rarecast.operators.combining import latest_per_key, union_by_name
from rarecast.roles import ColumnRoles

_SUBMISSION_ORDER = ("submitted_at", "submission_id")
_OUTCOME_ORDER = ("recorded_at", "outcome_id")


def align_labels(
    submissions_df: DataFrame, outcomes_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Combine each form's latest features with its latest label, and add a ``status`` column.

    Uses a single aggregation over both feeds instead of a join, so it also works on streams.
    """
    feature_cols = [quoted(name) for name in roles.features_of(submissions_df)]
    target_col = quoted(roles.target)
    forms_df = submissions_df.select(
        roles.key, F.struct(*_SUBMISSION_ORDER, *feature_cols).alias("_form")
    )
    labels_df = outcomes_df.select(
        roles.key, F.struct(*_OUTCOME_ORDER, target_col).alias("_outcome")
    )
    status_expr = (
        "CASE WHEN submission_id IS NULL THEN 'no_features' "
        f"WHEN {is_binary_label(roles.target)} THEN 'labelled' ELSE 'unlabelled' END"
    )
    return (
        union_by_name([forms_df, labels_df])
        .groupBy(roles.key)
        .agg(*named(_form="max(_form)", _outcome="max(_outcome)"))
        .select(roles.key, "_form.*", "_outcome.*")
        .select(
            roles.key,
            *named(status=status_expr),
            "submission_id",
            "outcome_id",
            *feature_cols,
            target_col,
        )
    )


def upsert_submissions(
    existing_df: DataFrame, submissions_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Insert new forms and update existing ones from newer submissions, leaving labels unchanged.

    ``action`` is inserted, updated or kept; ``submission_id`` is the submission applied, if any.
    """
    existing_df = existing_df.drop("action", "submission_id")
    non_key_cols = [name for name in existing_df.columns if name != roles.key]
    update_cols = [
        name
        for name in non_key_cols
        if name in submissions_df.columns and name != roles.target
    ]
    incoming_df = submissions_df.select(
        roles.key, "submission_id", *map(quoted, update_cols)
    )
    latest_df = latest_per_key(incoming_df, [roles.key], _SUBMISSION_ORDER)
    is_insert = f"old.{quoted(roles.key)} IS NULL"
    is_update = "new.submitted_at > old.submitted_at"
    merge_exprs = {
        "action": f"CASE WHEN {is_insert} THEN 'inserted' WHEN {is_update} THEN 'updated' "
        "ELSE 'kept' END",
        "submission_id": f"if({is_insert} OR {is_update}, submission_id, NULL)",
    }
    for name in non_key_cols:
        old_col = f"old.{quoted(name)}"
        new_col = f"new.{quoted(name)}"
        merge_exprs[name] = (
            f"if({is_insert} OR {is_update}, {new_col}, {old_col})"
            if name in update_cols
            else old_col
        )
    joined_df = existing_df.alias("old").join(latest_df.alias("new"), roles.key, "full")
    return joined_df.select(roles.key, *named(**merge_exprs))
