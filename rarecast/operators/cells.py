"""Partition feature vectors into k-d tree cells of bounded size and find the cells near a point.

Oversized cells are split in two, level by level, at the mean of their highest-variance coordinate.
Each level takes one aggregation and one join. The tree is stored as one DataFrame per level, so
the number of cells can scale with the data.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.arrays import array_sum
from rarecast.functions.values import named
from rarecast.operators.combining import broadcast_if_small
from rarecast.sources.scratch import checkpoint, scratch_checkpoint

# A cell ID is its fit number followed by its path from the root, such as "3:LRL".
_ROOT_CELL = "concat(fit_no, ':')"

# Splitting on a two-valued coordinate, such as an indicator, leaves a gap that few searches
# cross. Its variance is therefore multiplied by this weight when choosing the split axis.
_GAP_WEIGHT = 16


@dataclass(frozen=True)
class CellPartitioning:
    """Points with their assigned ``cell``, and the splits made at each level of the tree.

    A point's ``horizon`` is a squared radius guaranteed to contain more points than fit in one
    cell; it is infinite if the points of its fit were never split.
    """

    points: DataFrame
    levels: tuple[DataFrame, ...]

    def within_reach(self, queries_df: DataFrame) -> DataFrame:
        """Return a row per query and ``cell`` that may hold a point within its squared ``reach``.

        From parent to child cell, the squared distance to the bounding box grows by at least its
        increase along the split axis. Summing these increases gives a lower bound on the distance
        while reading only one coordinate per level.
        """

        def squared_distance_expr(low: str, high: str) -> str:
            return (
                f"pow(greatest({low} - features[axis], features[axis] - {high}, 0D), 2)"
            )

        remaining_reach = f"reach - {squared_distance_expr('half.low', 'half.high')} + {squared_distance_expr('low', 'high')}"
        # The lambda also breaks whole-stage codegen at each level, which keeps the generated code
        # small enough for the JVM to compile.
        children_expr = (
            f"inline(nvl(transform(halves, half -> struct(half.cell, {remaining_reach} AS reach)), "
            "array(struct(cell, reach))))"
        )
        passthrough_cols = [name for name in queries_df.columns if name != "reach"]
        candidates_df = queries_df.withColumn("cell", F.expr(_ROOT_CELL))
        for level_df in self.levels:
            joined_df = candidates_df.join(level_df, "cell", "left")
            candidates_df = joined_df.selectExpr(
                *passthrough_cols, children_expr
            ).filter("reach >= 0")
        return candidates_df


def partition_into_cells(points: DataFrame, cell_rows: int) -> CellPartitioning:
    """Partition points by ``fit_no`` and ``features`` into cells of at most ``cell_rows`` rows.

    No vector may occur more than ``cell_rows`` times, since identical vectors cannot be separated.
    """
    root_cols = named(cell=_ROOT_CELL, horizon="double('inf')", last_axis="0")
    branch_expr = "CASE WHEN axis IS NULL THEN '' WHEN features[axis] <= cut THEN 'L' ELSE 'R' END"
    child_cols = named(
        cell=f"concat(cell, {branch_expr})",
        horizon="coalesce(diagonal, horizon)",
        last_axis="axis",
    )
    assigned_df = points.select("*", *root_cols)
    levels = []
    has_split = False
    with ExitStack() as stack:
        while True:
            # Delete the previous level's checkpoint as soon as the new one is written.
            with stack.pop_all():
                assigned_df = stack.enter_context(scratch_checkpoint(assigned_df))
            active_df = assigned_df.filter("last_axis IS NOT NULL")
            boxes_df = checkpoint(_compute_bounding_boxes(active_df))
            max_cell_size, n_bytes = boxes_df.selectExpr(
                "max(size)", "sum(96L + 2 * length(cell))"
            ).first()
            if has_split:
                levels.append(broadcast_if_small(_summarize_splits(boxes_df), n_bytes))
            if max_cell_size is None or max_cell_size <= cell_rows:
                return CellPartitioning(
                    checkpoint(assigned_df.drop("last_axis")), tuple(levels)
                )
            splits_df = broadcast_if_small(
                _choose_splits(boxes_df.filter(f"size > {cell_rows}")), n_bytes
            )
            assigned_df = assigned_df.join(splits_df, "cell", "left").select(
                *points.columns, *child_cols
            )
            has_split = True


def _summarize_splits(boxes_df: DataFrame) -> DataFrame:
    """Return each split ``cell`` and its children (``halves``), with bounds on the split axis."""
    bounds = named(low="low[last_axis]", high="high[last_axis]")
    children = F.collect_list(F.struct("cell", "low", "high")).alias("halves")
    return (
        boxes_df.select("cell", "last_axis", *bounds)
        .groupBy(*named(whole="left(cell, length(cell) - 1)", axis="last_axis"))
        .agg(*named(low="min(low)", high="max(high)"), children)
        .withColumnRenamed("whole", "cell")
    )


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    metrics = Summarizer.metrics("count", "min", "max", "mean", "variance")
    summary = metrics.summary(array_to_vector(F.col("features"))).alias("summary")
    metric_by_col = {
        "low": "min",
        "high": "max",
        "mean": "mean",
        "variance": "variance",
    }
    return (
        points.groupBy("cell", "last_axis")
        .agg(summary)
        .select(
            "cell",
            "last_axis",
            F.col("summary.count").alias("size"),
            *(
                vector_to_array(F.col(f"summary.{m}")).alias(name)
                for name, m in metric_by_col.items()
            ),
        )
    )


def _choose_splits(oversized_df: DataFrame) -> DataFrame:
    """Choose each cell's split axis and threshold. Neither child is empty, despite rounding."""
    # The variance reaches this bound only if the values lie at the two ends of their range.
    weight = (
        f"if(v > 0.99D * (mean[i] - low[i]) * (high[i] - mean[i]), {_GAP_WEIGHT}, 1)"
    )
    axis_scores = (
        f"transform(variance, (v, i) -> if(low[i] < high[i], v * {weight}, -1D))"
    )
    side_lengths = "zip_with(high, low, (upper, lower) -> upper - lower)"
    return oversized_df.withColumn(
        "axis",
        F.expr(f"int(array_position({axis_scores}, array_max({axis_scores}))) - 1"),
    ).select(
        "cell",
        "axis",
        *named(
            cut="if(mean[axis] < high[axis], greatest(mean[axis], low[axis]), low[axis])",
            diagonal=array_sum(side_lengths, "item * item"),
        ),
    )
