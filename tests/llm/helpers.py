"""Synthetic text generators and single-machine reference implementations of shared steps."""

import random
from itertools import combinations
from string import ascii_lowercase

import duckdb

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def random_words(seed, n_words, letters=ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)]


def random_text(seed, n_words, letters=ascii_lowercase):
    return " ".join(random_words(seed, n_words, letters))


def brute_force_connected_components(values, are_linked):
    """Label each value with the smallest index in its connected component, comparing all pairs."""
    labels = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if labels[i] != labels[j] and are_linked(values[i], values[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with those the operator uses."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def run_duckdb_query(query, data_dir, *tables):
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(query).fetchall(), key=repr)
