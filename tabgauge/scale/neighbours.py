"""An exact k-nearest-neighbour self-join that avoids an all-pairs comparison.

1. A k-d tree partitions the space into cells with similar point counts, even for clustered data.
2. Each cell is searched locally. The distance to a point's k-th neighbour is its search radius.
3. A point whose search radius overlaps other cells is queried against only those cells.

In low dimensions, few points need a cross-cell search. With dozens of dimensions most do, and the
join stays exact but becomes expensive. Points with the same categories are co-located. A point with
too few such neighbours is queried against every cell, which is expensive if that is common.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    shiftright,
    size,
    sort_array,
)

from tabgauge.functions.hashing import random_uniform
from tabgauge.scale.reuse import materialize, get_shuffle_partitions
from tabgauge.scale.space import KdTree, NearestNeighbourIndex
from tabgauge.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_CELL_POINTS = 4_000
MAX_CELL_POINTS = 1_000_000
MAX_TASKS = 2**16
SAMPLES_PER_CELL = 256
LEVELS_PER_PASS = 10
# Caps the broadcast tree at 88 MB. Once this depth is reached, cells grow larger instead.
MAX_DEPTH = 22
# A point ID is its cell ID followed by this many bits for its index within the cell.
PLACE_BITS = 40

NEAREST_SCHEMA = "nearest array<struct<distance double, point long>>"


def nearest_neighbours(
    df: DataFrame, axes: Sequence[str], k: int, n_points: int, n_codes: int = 0
) -> DataFrame:
    """Add a unique ID (``point``) and the ``k`` nearest neighbours (``nearest``) to each point.

    Args:
        df: Deduplicated, materialized points. Columns other than the axes are passed through.
        axes: Non-null double columns, scaled as described in ``scale.space``.
        k: The number of neighbours to find. Ties are broken arbitrarily but deterministically.
        n_points: The number of rows in ``df``.
        n_codes: The number of trailing axes that hold category codes.
    """
    keyed_df = df.withColumn("tiebreaker", F.hash(*df.columns))
    tree = _build_kd_tree(keyed_df, axes, n_codes, n_points)
    tree_bc = _broadcast_tree(df, tree)

    def apply_per_cell(
        input_df: DataFrame, search_fn: partial, schema: str
    ) -> DataFrame:
        grouped = input_df.repartitionById(
            min(2**tree.depth, MAX_TASKS), "cell"
        ).groupBy("cell")
        return grouped.applyInArrow(lambda cell: search_fn(cell), schema)

    assigned_df = _with_cell(keyed_df, axes, n_codes, tree_bc)
    local_knn_df = materialize(
        apply_per_cell(
            assigned_df,
            partial(_search_within_cell, axes=axes, n_codes=n_codes, k=k, tree=tree_bc),
            f"{assigned_df.schema.toDDL()}, point long, {NEAREST_SCHEMA}, radius double, visits array<int>",
        )
    )
    search_cols = ["point", *axes, "tiebreaker", "radius"]
    candidates_df = local_knn_df.select(
        *search_cols, "cell", lit(False).alias("visiting")
    )
    queries_df = local_knn_df.select(
        *search_cols, explode("visits").alias("cell"), lit(True)
    )
    cross_cell_knn_df = (
        apply_per_cell(
            candidates_df.union(queries_df),
            partial(_search_cross_cell, axes=axes, n_codes=n_codes, k=k),
            f"point long, {NEAREST_SCHEMA}",
        )
        .groupBy("point")
        .agg(flatten(collect_list("nearest")).alias("abroad"))
    )
    top_k = F.slice(sort_array(concat("nearest", "abroad")), 1, k)
    crosses_boundary = size("visits") > 0
    output_cols = [*df.columns, "point"]
    boundary_df = local_knn_df.filter(crosses_boundary).join(
        cross_cell_knn_df, "point", "left"
    )
    interior_df = local_knn_df.filter(~crosses_boundary).select(*output_cols, "nearest")
    return interior_df.union(
        boundary_df.select(*output_cols, coalesce(top_k, "nearest"))
    )


def mean_over_neighbours(df: DataFrame, value: str, name: str) -> DataFrame:
    """Replace ``point`` and ``neighbours`` with ``name``, the mean ``value`` of the neighbours.

    ``df`` must be materialized and contain every point from ``nearest_neighbours``. Most neighbours
    are in the same cell and are looked up locally, so only cross-cell neighbours need a join.
    """
    point_cell, neighbour_cell = (
        shiftright(c, PLACE_BITS) for c in ("point", "neighbour")
    )
    cross_cell_df = (
        df.select("point", explode("neighbours").alias("neighbour"))
        .filter(point_cell != neighbour_cell)
        .join(df.select(col("point").alias("neighbour"), value), "neighbour")
        .drop("neighbour")
    )
    base_ddl = df.drop("point", "neighbours").schema.toDDL()
    return (
        df.unionByName(cross_cell_df, allowMissingColumns=True)
        .withColumn("cell", point_cell.cast("int"))
        .repartitionById(get_shuffle_partitions(df), "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _average_in_cell(cell, value, name),
            f"{base_ddl}, {name} double",
        )
    )


def _build_kd_tree(
    df: DataFrame, axes: Sequence[str], n_codes: int, n_points: int
) -> KdTree:
    """Build the k-d tree from samples, subdividing all cells in parallel on each pass."""
    target_tasks = min(get_shuffle_partitions(df), n_points / MIN_CELL_POINTS)
    n_cells = max(n_points / MAX_CELL_POINTS, target_tasks, 1)
    depth = min(math.ceil(math.log2(n_cells)), MAX_DEPTH)
    tree = KdTree.blank(0)
    while tree.depth < depth:
        next_tree = KdTree.blank(min(tree.depth + LEVELS_PER_PASS, depth))
        fraction = SAMPLES_PER_CELL * 2**next_tree.depth / n_points
        sample_df = df.filter(random_uniform(axes, 0, "cells") < fraction)
        subdivide = partial(
            _subdivide_cell,
            axes=axes,
            n_codes=n_codes,
            depth=tree.depth,
            new_depth=next_tree.depth,
        )
        nodes = (
            _with_cell(sample_df, axes, n_codes, _broadcast_tree(df, tree))
            .groupBy("cell")
            .applyInArrow(
                lambda cell: subdivide(cell),
                "node long, axis short, threshold double, tiebreaker int, group long",
            )
            .toArrow()
        )
        for field in KdTree._fields:
            getattr(next_tree, field)[: 2**tree.depth] = getattr(tree, field)
            getattr(next_tree, field)[nodes["node"].to_numpy()] = nodes[
                field
            ].to_numpy()
        tree = next_tree
    return tree


def _broadcast_tree(df: DataFrame, tree: KdTree) -> Broadcast:
    """Broadcast the tree as plain arrays so executors can deserialize it without this library."""
    return df.sparkSession.sparkContext.broadcast(tuple(tree))


def _with_cell(
    df: DataFrame, axes: Sequence[str], n_codes: int, tree: Broadcast
) -> DataFrame:
    if KdTree(*tree.value).depth == 0:
        return df.withColumn("cell", lit(0))

    @arrow_udf("int")
    def find_cell_ids(tiebreakers: pa.Array, *coordinates: pa.Array) -> pa.Array:
        points = np.column_stack(coordinates)
        cell_ids = KdTree(*tree.value).leaf_of(points, np.asarray(tiebreakers), n_codes)
        return pa.array(cell_ids, pa.int32())

    return df.withColumn("cell", find_cell_ids("tiebreaker", *axes))


def _subdivide_cell(
    sample: pa.Table, axes: Sequence[str], n_codes: int, depth: int, new_depth: int
) -> pa.Table:
    """Build one cell's subtree and return its nodes with their IDs in the full tree."""
    points, tiebreakers = _to_numpy_arrays(sample.sort_by("tiebreaker"), axes)
    subtree, _ = KdTree.grow(points, tiebreakers, new_depth - depth, n_codes)
    local_ids = np.arange(1, len(subtree.axis))
    level_start = 2 ** np.log2(local_ids).astype(np.int64)
    root_id = 2**depth + sample["cell"][0].as_py()
    fields = {name: values[1:] for name, values in subtree._asdict().items()}
    return pa.table({"node": root_id * level_start + local_ids - level_start, **fields})


def _search_within_cell(
    cell: pa.Table, axes: Sequence[str], n_codes: int, k: int, tree: Broadcast
) -> pa.Table:
    # Sort so that point IDs and tie-breaking are deterministic across task retries.
    cell = cell.sort_by([(name, "ascending") for name in ("tiebreaker", *axes)])
    cell_id = cell["cell"][0].as_py()
    points, tiebreakers = _to_numpy_arrays(cell, axes)
    point_ids = (cell_id << PLACE_BITS) + np.arange(len(points))
    indices, distances = NearestNeighbourIndex(
        points, tiebreakers, k, n_codes
    ).nearest_to_own()
    radius = distances[:, -1]

    query_idx, leaf_ids = KdTree(*tree.value).leaves_within(points, radius, n_codes)
    query_idx = query_idx[leaf_ids != cell_id]
    leaf_ids = leaf_ids[leaf_ids != cell_id]
    cells_to_search = _to_list_array(
        np.bincount(query_idx, minlength=len(points)),
        pa.array(leaf_ids[np.argsort(query_idx, kind="stable")], pa.int32()),
    )
    new_cols = {
        "point": pa.array(point_ids),
        "nearest": _build_neighbour_lists(indices, distances, point_ids),
        "radius": pa.array(radius),
        "visits": cells_to_search,
    }
    return pa.table(dict(zip(cell.column_names, cell.columns)) | new_cols)


def _search_cross_cell(
    cell: pa.Table, axes: Sequence[str], n_codes: int, k: int
) -> pa.Table:
    is_query = cell["visiting"].to_numpy()
    queries = cell.filter(is_query)
    candidates = cell.filter(~is_query).sort_by("point")
    indices = np.full((len(queries), k), -1)
    distances = np.zeros((len(queries), k))
    if len(queries) and len(candidates):
        query_points, _ = _to_numpy_arrays(queries, axes)
        knn_index = NearestNeighbourIndex(
            *_to_numpy_arrays(candidates, axes), k, n_codes
        )
        indices, distances = knn_index.nearest_to(
            query_points, queries["radius"].to_numpy()
        )
    nearest = _build_neighbour_lists(indices, distances, candidates["point"].to_numpy())
    return pa.table({"point": queries["point"], "nearest": nearest}).filter(
        indices[:, 0] >= 0
    )


def _average_in_cell(cell: pa.Table, value: str, name: str) -> pa.Table:
    """Average neighbour values per point. Rows with null ``neighbours`` hold cross-cell values."""
    cell = cell.sort_by([("point", "ascending"), (value, "ascending")])
    base_id = cell["point"][0].as_py()
    is_local = cell["neighbours"].is_valid().to_numpy()
    local = cell.filter(is_local)
    cross_cell = cell.filter(~is_local)
    neighbours = local["neighbours"].combine_chunks()
    src = neighbours.value_parent_indices().to_numpy()
    dst = neighbours.flatten().to_numpy() - base_id
    in_cell = (dst >= 0) & (dst < len(local))
    point_idx = np.concatenate([src[in_cell], cross_cell["point"].to_numpy() - base_id])
    values = np.concatenate(
        [local[value].to_numpy()[dst[in_cell]], cross_cell[value].to_numpy()]
    )
    counts, sums = (
        np.bincount(point_idx, weights, len(local)) for weights in (None, values)
    )
    means = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
    return local.drop_columns(["point", "neighbours", "cell"]).append_column(
        name, means
    )


def _to_numpy_arrays(
    points: pa.Table, axes: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    coordinates = np.column_stack([points[axis].to_numpy() for axis in axes])
    return coordinates, points["tiebreaker"].to_numpy()


def _build_neighbour_lists(
    indices: np.ndarray, distances: np.ndarray, numbers: np.ndarray
) -> pa.Array:
    is_valid = indices >= 0
    entries = pa.StructArray.from_arrays(
        [distances[is_valid], numbers[indices[is_valid]]], names=["distance", "point"]
    )
    return _to_list_array(is_valid.sum(axis=1), entries)


def _to_list_array(lengths: np.ndarray, entries: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]), entries)
