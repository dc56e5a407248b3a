"""SQL helpers for identifiers, literals and value validation."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Plain decimal notation. A double represents integers of up to 15 digits exactly.
INTEGER_PATTERN = r"-?[0-9]{1,15}"
NUMBER_PATTERN = r"-?[0-9]{1,15}(?:\.[0-9]+)?"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format a string as a SQL literal, hex-encoded so that no escaping is needed."""
    return f"string(X'{value.encode().hex()}')"


def constant(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal column, regardless of its size or contents."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as settings or per-fold timings."""
    rows = constant(list(records), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def index_to_name(names: Sequence[str], index_col: str) -> Column:
    """Map a column of zero-based indices to the corresponding entries of ``names``."""
    return F.get(constant(list(names), "array<string>"), index_col)


def name_to_index(names: Sequence[str], name: str) -> Column:
    """Map the values of column ``name`` to their zero-based indices in ``names``."""
    return (
        F.array_position(constant(list(names), "array<string>"), F.col(name)) - 1
    ).cast("int")


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def regexp_full_match(expr: str, pattern: str) -> str:
    """Check that the whole string matches ``pattern``, which must not contain single quotes."""
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def is_finite(expr: str) -> str:
    """Check that a number is neither NaN nor infinite. Relies on Spark ordering NaN above inf."""
    return f"abs({expr}) < double('inf')"


def finite(column: str) -> str:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = f"double({quoted(column)})"
    return f"if({is_finite(value)}, {value}, NULL)"


def is_binary_label(column: str) -> str:
    """Check that the column value is 0 or 1."""
    return f"{quoted(column)} IN (0, 1)"


def label_or_null(column: str) -> str:
    """Return the label if it is 0 or 1, otherwise null."""
    return f"if({is_binary_label(column)}, {quoted(column)}, NULL)"


def nan_as_null(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return an expression per column, normalizing NaN to null in floating-point columns."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return [
        f"nanvl({quoted(c)}, NULL)" if c in float_cols else quoted(c) for c in columns
    ]


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def typed_array(elements: Iterable[str], element_type: str) -> str:
    """Build an array of SQL expressions, cast so that it keeps its type even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"
