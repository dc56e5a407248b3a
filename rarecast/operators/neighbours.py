"""Nearest neighbours by Euclidean distance, without comparing all pairs.

1. Vectors are deduplicated for the search, so many duplicates cost no more than one query.
2. The vectors are partitioned into cells of bounded size, and each is queried in its own cell.
3. That gives a search radius. Only other cells whose bounding boxes intersect it can contain a
   closer neighbour, so only those are probed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarecast.functions.matrices import to_matrix
from rarecast.functions.values import double, named
from rarecast.operators.cells import CellPartitioning, partition_into_cells
from rarecast.operators.combining import (
    materialize_with_join_hint,
    with_shuffle_hint,
    union_by_name,
)
from rarecast.sources.scratch import checkpoint

ROWS_PER_CELL = 4096

# Probing only the cells within this fraction of the radius gives about 98% recall.
APPROXIMATE_RADIUS_FACTOR = 0.65

# Squared distances are rounded to this many decimals; ties are broken by the smaller key.
_DISTANCE_DECIMALS = 9
_TIE_TOLERANCE = 2 * 10.0**-_DISTANCE_DECIMALS

# Cross-cell queries are salted so that each task gets about this many times the cell size.
_QUERIES_PER_ROW = 8
_SAMPLING_STRIDE = 16
_BLOCK_ROWS = 128
_CHUNKS_PER_NEIGHBOUR = 4

# The hash comes first so that sorts rarely have to compare whole vectors.
_VECTOR_KEY_COLUMNS = ["digest", "fit_no", "features"]

_NEIGHBOURS_TYPE = (
    "array<struct<rounded: double, neighbour_id: bigint, squared: double>>"
)


def nearest_neighbours(
    points: DataFrame, count: int, reach: float = 1.0, cell_rows: int = ROWS_PER_CELL
) -> DataFrame:
    """Return up to ``count`` nearest neighbours per point within its fit, excluding itself.

    ``points`` has ``fit_no``, ``key`` and ``features`` and is read twice. The result adds
    ``place``, ``neighbour_id`` and ``distance``. With a ``reach`` below 1 fewer cells are
    probed, and a neighbour may be up to ``1 / reach`` times as far away as the true one.
    """
    k = count + 1
    if cell_rows < k:
        raise ValueError(f"cells must hold more than the {count} neighbours asked for")
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*_VECTOR_KEY_COLUMNS).orderBy("key")
    )
    ranked_df = (
        _with_vector_hash(points).withColumn("copy_no", duplicate_rank).drop("digest")
    )
    cells = partition_into_cells(ranked_df.filter(f"copy_no <= {k}"), cell_rows)

    queries_df = cells.points.filter("copy_no = 1").selectExpr(
        "fit_no", "key", "features", "cell", "horizon AS radius"
    )
    neighbours_df = _search_neighbours(
        queries_df, cells.points, ["cell"], queries_df.columns, k
    )
    if cells.levels:
        neighbours_df = _refine_across_cells(
            checkpoint(neighbours_df), cells, k, reach, cell_rows
        )

    exclude_self_expr = (
        f"slice(filter(found, item -> item.neighbour_id != key), 1, {count})"
    )
    lookup_df = _with_vector_hash(neighbours_df).select(*_VECTOR_KEY_COLUMNS, "found")
    return (
        _with_vector_hash(points)
        .join(with_shuffle_hint(lookup_df), _VECTOR_KEY_COLUMNS)
        .selectExpr(
            "fit_no",
            "key",
            "features",
            f"posexplode({exclude_self_expr}) AS (position, other)",
        )
        .selectExpr(
            "fit_no",
            "key",
            "features",
            "position + 1 AS place",
            "other.neighbour_id",
            "sqrt(other.squared) AS distance",
        )
    )


def _with_vector_hash(points: DataFrame) -> DataFrame:
    return points.withColumn("digest", F.xxhash64("fit_no", "features"))


def _refine_across_cells(
    local_df: DataFrame, cells: CellPartitioning, k: int, reach: float, cell_rows: int
) -> DataFrame:
    """Merge each query's neighbours from its own cell with any closer ones from other cells.

    ``reach`` shrinks the radius only for queries that already have ``k`` local neighbours, so
    the approximation never reduces the number of results.
    """
    radius_expr = f"least(radius, get(found, {k - 1}).squared)"
    scale_expr = f"if(size(found) < {k}, 1D, {double(reach**2)})"
    probes_df = local_df.select(
        "fit_no",
        "key",
        "features",
        *named(
            home="cell",
            radius=radius_expr,
            reach=f"{radius_expr} * {scale_expr} + {double(_TIE_TOLERANCE)}",
        ),
    )
    # Estimate each cell's load from a sample of the queries. This affects only task balance.
    sample_df = cells.within_reach(
        probes_df.filter(f"xxhash64(key) % {_SAMPLING_STRIDE} = 0")
    )
    n_salts_expr = (
        f"int(ceil(count(*) * {_SAMPLING_STRIDE} / {_QUERIES_PER_ROW * cell_rows}))"
    )
    salt_counts_df = materialize_with_join_hint(
        sample_df.groupBy("cell").agg(*named(n_lanes=n_salts_expr))
    )
    cross_cell_df = (
        cells.within_reach(probes_df).filter("cell != home").drop("home", "reach")
    )
    query_salt = F.expr("pmod(hash(key), nvl(n_lanes, 1))")
    all_salts = F.expr("explode(sequence(0, nvl(n_lanes, 1) - 1))")
    queries_df = cross_cell_df.join(salt_counts_df, "cell", "left").withColumn(
        "lane", query_salt
    )
    candidates_df = cells.points.join(salt_counts_df, "cell", "left").withColumn(
        "lane", all_salts
    )
    remote_df = _search_neighbours(
        queries_df, candidates_df, ["cell", "lane"], ["fit_no", "key"], k
    )

    distance_window = Window.partitionBy("fit_no", "key").orderBy("other")
    merged_df = (
        union_by_name([local_df.select(*remote_df.columns), remote_df])
        .selectExpr("fit_no", "key", "explode(found) AS other")
        .withColumn("place", F.row_number().over(distance_window))
        .filter(f"place <= {k}")
        .groupBy("fit_no", "key")
        .agg(*named(found="sort_array(collect_list(other))"))
    )
    return local_df.drop("found").join(with_shuffle_hint(merged_df), ["fit_no", "key"])


def _search_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    group_keys: list[str],
    keep: list[str],
    k: int,
) -> DataFrame:
    """Return each query's ``keep`` columns and its group's nearest candidates as ``found``."""
    schema = queries_df.select(
        *keep, *named(found=f"CAST(NULL AS {_NEIGHBOURS_TYPE})")
    ).schema
    candidate_keys = [f"host_{name}" for name in group_keys]
    renamed_df = candidates_df.select(*group_keys, "key", "features").toDF(
        *candidate_keys, "id", "vector"
    )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return queries.select(keep).append_column(
            "found", _find_top_k_neighbours(queries, candidates, k)
        )

    cogrouped = queries_df.groupBy(*group_keys).cogroup(
        renamed_df.groupBy(*candidate_keys)
    )
    return cogrouped.applyInArrow(search_cell, schema)


def _find_top_k_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.ChunkedArray:
    """Return up to ``k`` nearest candidates within each query's radius, sorted by distance.

    A matrix product prefilters the candidates, and per-chunk minima tighten the radius without a
    full sort. The product loses precision to cancellation, so distances for the few remaining
    candidates are recomputed from coordinate differences. Dimensions that are constant across
    all candidates, as most indicators are within a cell, are excluded from the product, as are
    queries that are out of range on those dimensions alone.
    """
    fields = [
        ("rounded", pa.float64()),
        ("neighbour_id", pa.int64()),
        ("squared", pa.float64()),
    ]
    vectors = to_matrix(candidates["vector"])
    ids = candidates["id"].to_numpy()
    is_varying = (vectors != vectors[0]).any(axis=0)
    sq_norms = np.square(vectors[:, is_varying]).sum(axis=1)
    constants = vectors[0, ~is_varying]
    candidate_matrix = np.vstack([-2 * vectors[:, is_varying].T, sq_norms])
    max_sq_norm = sq_norms.max() + constants @ constants
    chunk_starts = np.arange(
        0, len(ids), max(len(ids) // (_CHUNKS_PER_NEIGHBOUR * k), 1)
    )
    neighbour_lists = []
    for batch in queries.to_batches(_BLOCK_ROWS):
        if not batch.num_rows:
            continue
        query_vectors = to_matrix(batch["features"])
        tolerance = _TIE_TOLERANCE + 1e-13 * (
            np.square(query_vectors).sum(axis=1) + max_sq_norm
        )
        remaining_radius = batch["radius"].to_numpy() - np.square(
            query_vectors[:, ~is_varying] - constants
        ).sum(axis=1)
        in_range_idx = np.flatnonzero(remaining_radius + tolerance >= 0)
        varying_coords = query_vectors[in_range_idx][:, is_varying]
        tolerance = tolerance[in_range_idx]
        approx_distances = _rough_distances(varying_coords, candidate_matrix)
        chunk_minima = np.sort(
            np.minimum.reduceat(approx_distances, chunk_starts, axis=1)
        )
        threshold = remaining_radius[in_range_idx] - np.square(varying_coords).sum(
            axis=1
        )
        if len(chunk_starts) >= k:
            threshold = np.minimum(threshold, chunk_minima[:, k - 1])
        matched_idx = np.flatnonzero(chunk_minima[:, 0] <= threshold + tolerance)
        is_close = (
            approx_distances[matched_idx] <= (threshold + tolerance)[matched_idx, None]
        )
        row_idx, candidate_idx = np.divmod(np.flatnonzero(is_close), len(ids))

        query_idx = in_range_idx[matched_idx[row_idx]]
        sq_distances = np.square(query_vectors[query_idx] - vectors[candidate_idx]).sum(
            axis=1
        )
        rounded = sq_distances.round(_DISTANCE_DECIMALS)
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((ids[candidate_idx], rounded, query_idx))[rank < k]
        neighbours = pa.StructArray.from_arrays(
            [rounded[top_k], ids[candidate_idx[top_k]], sq_distances[top_k]],
            type=pa.struct(fields),
        )
        offsets = np.searchsorted(query_idx[top_k], np.arange(len(query_vectors) + 1))
        neighbour_lists.append(
            pa.ListArray.from_arrays(offsets.astype(np.int32), neighbours)
        )
    return pa.chunked_array(neighbour_lists, pa.list_(pa.struct(fields)))


def _rough_distances(asked: np.ndarray, screen: np.ndarray) -> np.ndarray:
    """Return squared distances minus the query's squared norm, which preserves their order."""
    return np.column_stack([asked, np.ones(len(asked))]) @ screen
