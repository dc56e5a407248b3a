"""Imputation, scaling and one-hot encoding, fitted on training rows only.

Fitting produces one *term* per encoded column. Several fits can share one scan: fit ``i`` is
trained on the rows whose ``fold`` is not ``i``, as required for cross-validation.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rarecast.concurrency import run_concurrently
from rarecast.functions.values import (
    typed_array,
    constant,
    double,
    finite,
    named,
    name_to_index,
    quoted,
    text,
)
from rarecast.operators.combining import broadcast_if_small, union_by_name
from rarecast.operators.ordering import with_row_number
from rarecast.operators.profile import unpivot_categories
from rarecast.operators.statistics import describe, value_counts
from rarecast.roles import ColumnRoles
from rarecast.sources.scratch import checkpoint

# Sentinel fold for rows that belong to the training set of every fit.
NO_FOLD = -1

# A dense encoding is sent to every task and stored in full in every row. Beyond this width only
# ``sparse_one_hot``, which keeps its vocabulary in a DataFrame, is practical.
MAX_DENSE_COLUMNS = 50_000

# One expression per column is fastest, until the generated code is too large for the JVM to compile.
MAX_SPELLED_OUT_COLUMNS = 48

_TERM_COLUMNS = ("feature", "category", "fill_value", "center", "spread")


@dataclass(frozen=True)
class Term:
    """One encoded column: a numeric feature, or the indicator for one category of a feature."""

    feature: str
    category: str | None
    fill_value: float
    center: float
    spread: float

    @classmethod
    def from_row(cls, row: Row) -> "Term":
        return cls(*(row[column] for column in _TERM_COLUMNS))

    @property
    def name(self) -> str:
        return (
            self.feature if self.category is None else f"{self.feature}_{self.category}"
        )

    def value(self) -> str:
        """Return the SQL expression that computes this term from a raw row."""
        if self.category is not None:
            matches_category = f"string({quoted(self.feature)}) = {text(self.category)}"
            return f"coalesce(double({matches_category}), {double(self.fill_value)})"
        imputed_expr = f"coalesce({finite(self.feature)}, {double(self.fill_value)})"
        return f"({imputed_expr} - {double(self.center)}) / {double(self.spread)}"


@dataclass(frozen=True)
class Encoder:
    """Fitted terms in column order: the numeric features, then each feature's indicators."""

    terms: tuple[Term, ...]

    @property
    def names(self) -> list[str]:
        return [term.name for term in self.terms]

    def vector(self) -> Column:
        """Return the encoded features as an array of doubles with no nulls or NaNs."""
        if len(self.terms) <= MAX_SPELLED_OUT_COLUMNS:
            return _encode_numeric_terms(self.terms)
        numeric_terms = [term for term in self.terms if term.category is None]
        indicator_groups = groupby(
            self.terms[len(numeric_terms) :], key=lambda term: term.feature
        )
        return F.concat(
            _encode_numeric_terms(numeric_terms),
            *(_one_hot_encode(list(group)) for _, group in indicator_groups),
        )

    def compact_vector(self) -> Column:
        """Like ``vector``, but encode each categorical as a 1-based index (0 if unseen)."""
        numeric_terms = [term for term in self.terms if term.category is None]
        indicator_groups = groupby(
            self.terms[len(numeric_terms) :], key=lambda term: term.feature
        )
        index_cols = (
            _position(list(group)).cast("double") for _, group in indicator_groups
        )
        numeric_cols = (F.expr(term.value()) for term in numeric_terms)
        return F.array(*numeric_cols, *index_cols).cast("array<double>")

    def to_document(self) -> dict:
        return {"names": self.names, "terms": [asdict(term) for term in self.terms]}

    @classmethod
    def from_document(cls, document: dict) -> "Encoder":
        return cls(tuple(Term(**term) for term in document["terms"]))


def _encode_numeric_terms(terms: Sequence[Term]) -> Column:
    return F.expr(typed_array((term.value() for term in terms), "double"))


def _one_hot_encode(terms: Sequence[Term]) -> Column:
    """One-hot encode a feature by slicing a constant array of zeros that contains a single 1.

    This keeps the generated code size independent of the number of categories. An unseen category
    has index 0, which shifts the slice past the 1 and yields all zeros.
    """
    width = len(terms)
    template = constant([0.0] * (width - 1) + [1.0] + [0.0] * width, "array<double>")
    return F.slice(template, width + 1 - _position(terms), width)


def _position(terms: Sequence[Term]) -> Column:
    """Return the 1-based category index of a feature, imputing nulls with the mode."""
    mode = next(term.category for term in terms if term.fill_value == 1)
    imputed_col = F.coalesce(F.expr(f"string({quoted(terms[0].feature)})"), F.lit(mode))
    categories = constant([term.category for term in terms], "array<string>")
    return F.array_position(categories, imputed_col).cast("int")


def as_single_fit(rows: DataFrame) -> DataFrame:
    """Mark all rows as training rows of fit 0."""
    return rows.withColumn("fold", F.lit(NO_FOLD))


def fit_encoding_terms(rows: DataFrame, roles: ColumnRoles, n_fits: int) -> DataFrame:
    """Return the unordered terms of each ``fit_no``, omitting features with no valid values."""
    rows = rows.select("fold", *map(quoted, roles.features_of(rows)))
    fit_numeric = partial(_fit_numeric_terms, rows, roles.numeric, n_fits)
    fit_indicators = partial(_fit_indicator_terms, rows, roles.categorical, n_fits)
    return union_by_name(
        run_concurrently(rows.sparkSession, fit_numeric, fit_indicators)
    )


def _fit_numeric_terms(
    rows: DataFrame, columns: Sequence[str], n_fits: int
) -> DataFrame:
    """Compute each column's median, and its mean and standard deviation after median imputation.

    Pooling the moments of the observed and imputed values avoids a second pass over the imputed
    rows.
    """
    counts_df = _replicate_counts_per_fit(value_counts(rows, columns, ["fold"]), n_fits)
    missing_rate = "(n_gaps / (n_values + n_gaps))"
    sum_of_squares = (
        f"std * std * (n_values - 1) + n_values * {missing_rate} * pow(mean - p50, 2)"
    )
    term_cols = named(
        category="string(NULL)",
        fill_value="p50",
        center=f"mean + (p50 - mean) * {missing_rate}",
        spread=f"if(min_value = max_value, 1D, sqrt(({sum_of_squares}) / (n_values + n_gaps)))",
    )
    stats_df = describe(counts_df, ["fit_no", "feature"])
    return stats_df.filter("n_values > 0").select("fit_no", "feature", *term_cols)


def _fit_indicator_terms(
    rows: DataFrame, columns: Sequence[str], n_fits: int
) -> DataFrame:
    fold_counts_df = (
        unpivot_categories(rows, columns, ["fold"])
        .groupBy("fold", "feature", "category")
        .count()
    )
    counts_df = checkpoint(
        _replicate_counts_per_fit(fold_counts_df, n_fits)
        .groupBy("fit_no", "feature", "category")
        .agg(*named(n="sum(count)"))
    )
    modes_df = counts_df.groupBy("fit_no", "feature").agg(
        *named(mode="min_by(category, struct(-n, category))")
    )
    term_cols = named(fill_value="double(category = mode)", center="0D", spread="1D")
    return counts_df.join(F.broadcast(modes_df), ["fit_no", "feature"]).select(
        "fit_no", "feature", "category", *term_cols
    )


def _replicate_counts_per_fit(counts_df: DataFrame, n_fits: int) -> DataFrame:
    """Replicate each fold's counts for every fit that trains on that fold."""
    replicated_df = counts_df.selectExpr(
        "*", f"explode(sequence(0, {n_fits - 1})) AS fit_no"
    )
    return replicated_df.filter("fit_no != fold").drop("fold")


def fit_encoders(rows: DataFrame, roles: ColumnRoles, n_fits: int) -> list[Encoder]:
    """Return one encoder per fit. ``rows`` must have a ``fold`` column."""
    max_terms = MAX_DENSE_COLUMNS * n_fits
    term_rows = fit_encoding_terms(rows, roles, n_fits).take(max_terms + 1)
    if len(term_rows) > max_terms:
        raise ValueError(
            f"the categories need more than {MAX_DENSE_COLUMNS} dense columns; "
            "use sparse_one_hot for features with so many values"
        )
    feature_order = [*roles.numeric, *roles.categorical]
    term_rows.sort(
        key=lambda row: (feature_order.index(row.feature), row.category or "")
    )
    return [
        Encoder(tuple(Term.from_row(row) for row in term_rows if row.fit_no == fit_no))
        for fit_no in range(n_fits)
    ]


def fit_encoder(train: DataFrame, roles: ColumnRoles) -> Encoder:
    """Fit a single encoder on the labelled training rows."""
    return fit_encoders(as_single_fit(roles.labelled(train)), roles, 1)[0]


def encode(rows: DataFrame, roles: ColumnRoles, encoder: Encoder) -> DataFrame:
    """Return each row's key and encoded ``features``. Fails if a configured feature is missing."""
    selected_df = rows.select(roles.key, *map(quoted, roles.features_of(rows)))
    return selected_df.select(roles.key, encoder.vector().alias("features"))


def encode_training_rows(
    folds_df: DataFrame, roles: ColumnRoles, encoders: Sequence[Encoder]
) -> DataFrame:
    """Encode each fit's training rows with its own encoder, as fit_no, key, label and features."""
    key_and_label_cols = named(
        key=f"bigint({quoted(roles.key)})", label=f"int({quoted(roles.target)})"
    )
    return union_by_name(
        folds_df.filter(f"fold != {fit_no}").select(
            F.lit(fit_no).alias("fit_no"),
            *key_and_label_cols,
            encoder.vector().alias("features"),
        )
        for fit_no, encoder in enumerate(encoders)
    )


def encode_out_of_fold(
    folds_df: DataFrame, roles: ColumnRoles, n_folds: int
) -> DataFrame:
    """Encode each row's ``features`` with the encoder fitted on the other folds."""
    return union_by_name(
        folds_df.filter(f"fold = {fold}").select(
            roles.key, roles.target, "fold", encoder.vector().alias("features")
        )
        for fold, encoder in enumerate(fit_encoders(folds_df, roles, n_folds))
    )


def build_feature_catalog(train: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return one row per encoded column with its position, name and fitted statistics."""
    terms_df = fit_encoding_terms(as_single_fit(roles.labelled(train)), roles, 1)
    feature_index = name_to_index([*roles.numeric, *roles.categorical], "feature")
    indexed_df = terms_df.withColumn("feature_no", feature_index)
    return with_row_number(indexed_df, "number", ["feature_no", "category"]).select(
        *named(column_pos="int(number)", name="concat_ws('_', feature, category)"),
        *_TERM_COLUMNS,
    )


def impute(rows: DataFrame, train: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Impute missing values with the median or mode of the labelled training rows.

    ``n_filled`` is the number of values imputed in each row.
    """
    terms_df = fit_encoding_terms(as_single_fit(roles.labelled(train)), roles, 1)
    fill_values = {
        term.feature: term.fill_value if term.category is None else term.category
        for term in terms_df.filter("category IS NULL OR fill_value = 1").collect()
    }
    feature_exprs = {
        name: finite(name) if name in roles.numeric else f"string({quoted(name)})"
        for name in roles.features_of(rows)
    }
    imputed_cols = [
        F.coalesce(F.expr(expr), F.lit(fill_values.get(name))).alias(name)
        for name, expr in feature_exprs.items()
    ]
    n_filled = " + ".join(
        ["0", *(f"int({feature_exprs[name]} IS NULL)" for name in fill_values)]
    )
    return rows.select(roles.key, *imputed_cols, *named(n_filled=n_filled))


def standardise(rows: DataFrame, train: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Z-score numeric features using the labelled training rows. Missing values stay null."""
    stats_exprs = (
        f"if(min({expr}) = max({expr}), array(min({expr}), 1D), "
        f"array(avg({expr}), stddev_pop({expr})))"
        for expr in map(finite, roles.numeric)
    )
    train_stats = roles.labelled(train).selectExpr(*stats_exprs).first()
    scaled_exprs = {
        name: (
            "double(NULL)"
            if std is None
            else f"({finite(name)} - {double(avg)}) / {double(std)}"
        )
        for name, (avg, std) in zip(roles.numeric, train_stats)
    }
    return rows.select(roles.key, *named(**scaled_exprs))


def sparse_one_hot(
    rows: DataFrame, train: DataFrame, roles: ColumnRoles, columns: Sequence[str]
) -> DataFrame:
    """One-hot encode columns of any cardinality as a vector ``width`` and ``active`` indices.

    Distinct values in the labelled training rows are indexed column by column in sort order. The
    vocabulary stays distributed; a column's lookup is broadcast only if its measured size is small.
    """
    labelled_df = roles.labelled(train)
    distinct_values_df = union_by_name(
        labelled_df.select(F.lit(column_no).alias("_column_no"), name)
        .dropna()
        .distinct()
        for column_no, name in enumerate(columns)
    )
    vocabulary_df = with_row_number(
        distinct_values_df, "_entry", ["_column_no", *columns]
    )
    string_casts = ", ".join(f"string({quoted(name)})" for name in columns)
    size_aggs = named(
        entries="count(*)", n_bytes=f"sum(32L + octet_length(coalesce({string_casts})))"
    )
    column_stats = vocabulary_df.groupBy("_column_no").agg(*size_aggs).collect()

    encoded_df = rows.select(roles.key, *columns)
    index_cols = []
    for column_no, _, n_bytes in sorted(column_stats):
        index_cols.append(f"_entry_{column_no}")
        lookup_df = vocabulary_df.filter(f"_column_no = {column_no}").select(
            columns[column_no], F.col("_entry").alias(index_cols[-1])
        )
        encoded_df = encoded_df.join(
            broadcast_if_small(lookup_df, n_bytes), columns[column_no], "left"
        )
    width = sum(stats.entries for stats in column_stats)
    active_expr = f"array_compact({typed_array(index_cols, 'bigint')})"
    return encoded_df.select(roles.key, *named(width=f"{width}L", active=active_expr))
