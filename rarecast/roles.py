"""Column roles that identify a table's key, target and feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rarecast.functions.values import is_binary_label

# Reserved for the columns that operators add to input tables.
RESERVED_NAMES = frozenset(
    {
        "column_name",
        "data_split",
        "file_path",
        "fold",
        "line_no",
        "line_text",
        "reason",
        "score",
    }
)


@dataclass(frozen=True)
class ColumnRoles:
    """The key, target and feature column names used by operators.

    ``key`` is a unique, non-null integer column. ``target`` is 1 for the positive class and 0
    for the negative class; rows with any other value are treated as unlabelled.
    """

    key: str
    target: str
    numeric: Sequence[str]
    categorical: Sequence[str]

    def __post_init__(self) -> None:
        column_names = [self.key, self.target, *self.numeric, *self.categorical]
        if not self.numeric and not self.categorical:
            raise ValueError("at least one feature is needed")
        if len(set(column_names)) < len(column_names):
            raise ValueError(f"a column may have only one role: {column_names}")
        if not (self.key.isidentifier() and self.target.isidentifier()):
            raise ValueError(
                "the names of key and target may hold only letters, digits and '_'"
            )
        if reserved_cols := RESERVED_NAMES.intersection(column_names):
            raise ValueError(
                f"these column names are reserved: {sorted(reserved_cols)}"
            )

    def features_of(self, df: DataFrame) -> list[str]:
        """Return the feature column names in schema order; raise ValueError if any is missing."""
        feature_cols = {*self.numeric, *self.categorical}
        if missing_cols := feature_cols.difference(df.columns):
            raise ValueError(
                f"the table lacks the configured features {sorted(missing_cols)}"
            )
        return [name for name in df.columns if name in feature_cols]

    def answers_of(self, df: DataFrame) -> list[str]:
        """Return the feature column names in schema order, followed by the target."""
        return [*self.features_of(df), self.target]

    def labelled(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose target is 0 or 1."""
        return df.filter(is_binary_label(self.target))
