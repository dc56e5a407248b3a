"""In-memory reference implementations that the tests compare Spark results against."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rarecast.wellbeing import ROLES, TABLE_SCHEMAS

Rows = Sequence[Mapping]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def labelled(data_dir: str, name: str = "responses") -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(ROLES.key).to_pylist()
    return [row for row in rows if row[ROLES.target] in (0, 1)]


def column(rows: Rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _is_close(list(actual_row.values()), list(expected_row.values())), (
            actual_row,
            expected_row,
        )


def _sort_key(row: Mapping) -> tuple:
    exact_values = [
        repr(v)
        for v in row.values()
        if not isinstance(v, float | list) and v is not None
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return type(found) is type(wanted) and found == wanted


def fit_reference_encoder(train_rows: Rows) -> Callable[[Rows], np.ndarray]:
    """Return an encoder that transforms one column at a time using training statistics.

    Numeric features are median-imputed and standardized. Categorical features are mode-imputed and
    one-hot encoded.
    """

    def get_numeric_column(rows: Rows, name: str) -> np.ndarray:
        values = np.array([row[name] for row in rows], dtype=float)
        return np.where(np.isfinite(values), values, np.nan)

    def encode(rows: Rows) -> np.ndarray:
        columns = []
        for name in ROLES.numeric:
            train_values = get_numeric_column(train_rows, name)
            if not np.isnan(train_values).all():
                median = np.nanmedian(train_values)
                train_values = np.nan_to_num(train_values, nan=median)
                scale = train_values.std() if np.ptp(train_values) else 1.0
                imputed = np.nan_to_num(get_numeric_column(rows, name), nan=median)
                columns.append((imputed - train_values.mean()) / scale)
        for name in ROLES.categorical:
            counts = Counter(row[name] for row in train_rows if row[name] is not None)
            mode = max(sorted(counts), key=counts.get, default=None)
            values = [mode if row[name] is None else row[name] for row in rows]
            columns += [
                [float(value == category) for value in values]
                for category in sorted(counts)
            ]
        return np.column_stack(columns)

    return encode


def brute_force_knn(
    keys: np.ndarray, vectors: np.ndarray, k: int
) -> dict[int, list[tuple]]:
    """Return each key's k nearest neighbours (excluding itself) and distances, comparing all pairs."""
    neighbours_by_key = {}
    for key, vector in zip(keys.tolist(), vectors):
        squared_distances = np.square(vectors - vector).sum(axis=1)
        nearest_indices = np.lexsort((keys, squared_distances.round(9)))[: k + 1]
        neighbours = [
            (int(keys[i]), math.sqrt(squared_distances[i]))
            for i in nearest_indices
            if keys[i] != key
        ]
        neighbours_by_key[key] = neighbours[:k]
    return neighbours_by_key


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def chances(vectors: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(vectors @ coefficients[:-1] + coefficients[-1])))


def fit_reference_logistic(
    vectors: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression (c = 1) and return the coefficients, intercept last.

    Convergence is verified by asserting that the gradient is close to zero.
    """
    design_matrix = np.column_stack([vectors, np.ones(len(vectors))])
    penalty = np.diag([1.0] * vectors.shape[1] + [0.0])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(80):
        probabilities = chances(vectors, coefficients)
        gradient = (
            design_matrix.T @ (weights * (probabilities - labels))
            + penalty @ coefficients
        )
        hessian = (
            design_matrix.T * weights * probabilities * (1 - probabilities)
        ) @ design_matrix + penalty
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-7
    return coefficients


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float:
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)
