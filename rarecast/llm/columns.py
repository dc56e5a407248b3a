"""Column expressions shared by the text operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.values import quoted


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this does not depend on the Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def in_fold(key_col: str, n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the key as a string, mod ``n_folds``, is ``fold``; false for null."""
    checksum = F.crc32(named(key_col).cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
