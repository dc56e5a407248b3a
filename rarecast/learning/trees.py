"""Fitted tree ensembles: scoring raw rows and converting trees to and from DataFrames."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.matrices import to_matrix, coalesce_arrays
from rarecast.functions.values import constant
from rarecast.learning.binning import Binning
from rarecast.learning.groves import TreeBatch, BitsetRouter, to_padded_matrix
from rarecast.learning.growing import LEAF
from rarecast.learning.leaf_tables import LeafTable, build_leaf_tables, sum_leaf_tables
from rarecast.operators.encoding import Encoder
from rarecast.roles import ColumnRoles

# Trees are copied to every executor. Their size scales with the shard size, not the table size.
MAX_MODEL_BYTES = 2**29

# Tree traversal has a high per-call overhead, so several Arrow batches are scored together.
_BYTES_PER_STEP = 6 * 2**20

_TREE_FIELDS = "grove_no int, tree_no int, splits array<int>, values array<double>, n_rows array<bigint>"

# A model's tree batches, whether it is boosted, and its optional leaf lookup tables.
_Ensemble = tuple[Sequence[TreeBatch], bool, Sequence[LeafTable] | None]


@dataclass(frozen=True, eq=False)
class TreeModel:
    """A tree ensemble and its encoding. Boosting sums leaves as log-odds; forests average them."""

    roles: ColumnRoles
    encoder: Encoder
    binning: Binning
    groves: Sequence[TreeBatch]
    is_boosted: bool

    def score(self, rows: DataFrame) -> DataFrame:
        """Add a ``score`` column with each raw row's predicted probability of label 1."""
        self.roles.features_of(rows)
        return rows.withColumn("score", _score_column([self], [self._tables])[0])

    @cached_property
    def _tables(self) -> list[LeafTable] | None:
        return build_leaf_tables(self.groves, self.binning) if self.is_boosted else None

    def tree_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree, with nodes as arrays, as read by ``read_tree_batches``."""
        trees = []
        for batch_no, tree_batch in enumerate(self.groves):
            for splits, values, n_rows in zip(*tree_batch):
                used = slice(2 * np.count_nonzero(splits != LEAF) + 1)
                trees.append(
                    (batch_no, len(trees), splits[used], values[used], n_rows[used])
                )
        names = [field.split()[0] for field in _TREE_FIELDS.split(",")]
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*trees))), names), _TREE_FIELDS
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with thresholds in the original feature units.

        A row goes to ``left_no`` if its imputed ``feature`` is at most ``threshold`` or differs
        from ``category``, otherwise to ``right_no``. ``n_rows`` is the node's training row count.
        """
        conditions = []
        for term_no, scaled_threshold in self.binning.splits[
            ["term", "threshold"]
        ].tolist():
            term = self.encoder.terms[term_no]
            threshold = (
                scaled_threshold * term.spread + term.center
                if term.category is None
                else None
            )
            conditions.append(
                dict(feature=term.feature, threshold=threshold, category=term.category)
            )
        condition_schema = "feature string, threshold double, category string"
        conditions_array = constant(conditions, f"array<struct<{condition_schema}>>")
        explode_nodes = (
            "posexplode(arrays_zip(splits, values, n_rows)) AS (node_no, node)"
        )
        is_split = f"node.splits != {LEAF}"
        running_split_count = (
            f"count_if({is_split}) OVER (PARTITION BY tree_no ORDER BY node_no)"
        )
        return (
            self.tree_table(spark)
            .selectExpr("tree_no", explode_nodes)
            .withColumn("test", F.get(conditions_array, "node.splits"))
            .withColumn(
                "right_no",
                F.expr(f"if({is_split}, int(2 * {running_split_count}), NULL)"),
            )
            .selectExpr(
                *(
                    "tree_no",
                    "node_no",
                    "test.*",
                    "right_no - 1 AS left_no",
                    "right_no",
                ),
                "node.n_rows",
                f"if({is_split}, NULL, node.values) AS leaf_value",
            )
        )


def read_tree_batches(spark: SparkSession, path: str) -> list[TreeBatch]:
    """Read tree batches from a ``tree_table`` saved as Parquet."""
    table = spark.read.schema(_TREE_FIELDS).parquet(path).toArrow().sort_by("tree_no")
    tree_batches = []
    for _, trees in groupby(
        table.to_pandas().itertuples(index=False), key=lambda tree: tree[0]
    ):
        _, _, splits, values, n_rows = zip(*trees)
        padded_splits = to_padded_matrix(splits, LEAF, np.int32)
        tree_batches.append(
            TreeBatch(
                padded_splits,
                to_padded_matrix(values, 0, float),
                to_padded_matrix(n_rows, 0, int),
            )
        )
    return tree_batches


def model_scores_array(models: Sequence[TreeModel]) -> Column:
    """Return an array column with one score per model. The models must come from the same fit."""
    return _score_column(models, [None] * len(models))


def _score_column(
    models: Sequence[TreeModel], tables: Sequence[Sequence[LeafTable] | None]
) -> Column:
    n_bytes = sum(tree_batch.n_bytes for model in models for tree_batch in model.groves)
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"the trees take {n_bytes >> 20} MiB, too much to copy to every executor; "
            "lower trees or depth, or raise min_leaf"
        )
    binning = models[0].binning
    ensembles = [
        (model.groves, model.is_boosted, leaf_tables)
        for model, leaf_tables in zip(models, tables)
    ]

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in coalesce_arrays(batches, _BYTES_PER_STEP):
            yield _scores(vectors, binning, ensembles)

    return F.arrow_udf(score, "array<double>")(models[0].encoder.compact_vector())


def _scores(
    vectors: pa.ChunkedArray, binning: Binning, ensembles: Sequence[_Ensemble]
) -> pa.Array:
    bins = binning.bins_of_compact(to_matrix(vectors))
    scores = []
    router = BitsetRouter(bins, binning)
    for tree_batches, is_boosted, tables in ensembles:
        total = (
            sum_leaf_tables(tables, bins, binning)
            if tables
            else sum(map(router.total, tree_batches))
        )
        n_trees = sum(len(tree_batch.splits) for tree_batch in tree_batches)
        scores.append(
            np.exp(-np.logaddexp(0, -total)) if is_boosted else total / n_trees
        )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(scores)
    return pa.ListArray.from_arrays(offsets, np.column_stack(scores).clip(0, 1).ravel())
