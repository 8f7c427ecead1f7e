"""Exact Hamming-distance self-join of 64-bit fingerprints, using a grid of segment popcounts.

Each fingerprint maps to a point whose coordinates are the popcounts (set-bit counts) of its
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

Points within distance ``d`` differ in at most ``d`` coordinates. The axes are therefore split
across ``d + 1`` grids of unit cells, so that such points share a cell in at least one grid. This
lets the range join skip neighbouring cells, of which there would be exponentially many. Oversized
cells are subdivided in the same way along the axes that their grid does not use yet. The final
subdivision runs inside each task to avoid a shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    call_function,
    ceil,
    col,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from tabgauge.functions.columns import array_literal
from tabgauge.llm.scratch import checkpoint_table
from tabgauge.scale.joins import join_lookup

# The fraction of random pairs within Manhattan distance 4 is about 1e-2 for 8-bit segments, 1e-5
# for 4-bit and 1e-8 for 2-bit. Only 2-bit segments are selective enough for billions of fingerprints.
SEGMENT_BITS = 2
LARGE_CELL_THRESHOLD = 16_384
POINTS_PER_PART = 4096
MAX_GRIDS = 1000


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segment_bits: int = SEGMENT_BITS,
    crowded_cell: int = LARGE_CELL_THRESHOLD,
    points_per_part: int = POINTS_PER_PART,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    Each task reduces its verified pairs to a spanning forest, so a dense cluster produces about
    as many edges as it has members.

    Args:
        fingerprints: DataFrame with distinct values in a ``fingerprint`` column.
        max_distance: Maximum Hamming distance of a matching pair.
        segment_bits: Segment width in bits: 1, 2, 4, 8, 16 or 32.
        crowded_cell: Cells with more points than this are subdivided along additional axes.
        points_per_part: Approximate size of the parts that each final cell is split into. A task
            compares two parts. The last three arguments do not affect the connected components.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32) or max_distance < 0:
        raise ValueError(
            "segment_bits must divide 32, and max_distance must not be negative"
        )
    point = segment_popcounts(col("fingerprint"), segment_bits).alias("point")
    assigned = _assign_cells(
        fingerprints.select("*", point), max_distance + 1, segment_bits, crowded_cell
    )

    n_parts = ceil(col("count") / points_per_part)
    tiles = assigned.select(
        "*",
        pmod(xxhash64("fingerprint"), n_parts).alias("part"),
        explode(sequence(lit(0).cast("long"), n_parts - 1)).alias("partner"),
    ).select(
        "fingerprint",
        "point",
        "axes",
        xxhash64("cell", sort_array(array("part", "partner"))).alias("tile"),
    )
    return tiles.groupBy("axes", "tile").applyInArrow(
        lambda tile: _spanning_forest_edges(tile, max_distance, segment_bits),
        "a long, b long",
    )


def segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Map a fingerprint to its grid point by replacing each segment with its unary-encoded popcount.

    With this encoding, a bitmask projects a point onto a subset of the axes, and the Manhattan
    distance between two points equals the Hamming distance between their encodings.
    """
    coordinates = []
    for offset in range(0, 64, segment_bits):
        popcount = bit_count(
            shiftright(fingerprint, offset).bitwiseAND(2**segment_bits - 1)
        )
        unary = call_function("shiftleft", lit(1).cast("long"), popcount) - 1
        coordinates.append(shiftleft(unary, offset))
    return reduce(lambda a, b: a.bitwiseOR(b), coordinates)


def _assign_cells(
    points: DataFrame, n_grids: int, segment_bits: int, crowded_cell: int
) -> DataFrame:
    """Return one row per point and cell, with the cell size in ``count``, omitting singleton cells."""
    finalized_levels, grids = [], [0]
    points = points.withColumn("axes", lit(0).cast("long"))
    while True:
        refined_grids = [_refine_grid(axes, n_grids, segment_bits) for axes in grids]
        grid_index = array_position(array_literal(grids, LongType()), col("axes")).cast(
            "int"
        )
        child_grids = element_at(
            array_literal(refined_grids, ArrayType(LongType())), grid_index
        )
        grids = sorted(set(chain.from_iterable(refined_grids)))
        exploded = points.select(
            "fingerprint", "point", explode(child_grids).alias("axes")
        )
        exploded = exploded.withColumn("cell", col("point").bitwiseAND(col("axes")))
        cell_sizes = checkpoint_table(
            exploded.groupBy("axes", "cell").count().filter("count > 1")
        )
        assigned = join_lookup(exploded, cell_sizes, ["axes", "cell"])
        is_oversized = col("count") > crowded_cell
        if n_grids == 1 or n_grids ** (len(finalized_levels) + 2) > MAX_GRIDS:
            break
        if cell_sizes.filter(is_oversized).isEmpty():
            break
        finalized_levels.append(assigned.filter(~is_oversized))
        points = checkpoint_table(assigned.filter(is_oversized))
    return reduce(DataFrame.unionByName, finalized_levels, assigned)


def _refine_grid(axes: int, n_grids: int, segment_bits: int) -> list[int]:
    """Split the unused axes across ``n_grids`` child grids, each a signed bitmask of its segments."""
    segments = [
        (2**segment_bits - 1) << offset for offset in range(0, 64, segment_bits)
    ]
    unused = [segment for segment in segments if not segment & axes]
    masks = {
        axes % 2**64 + sum(unused[grid_index::n_grids]) for grid_index in range(n_grids)
    }
    return sorted((mask + 2**63) % 2**64 - 2**63 for mask in masks)


def _spanning_forest_edges(
    tile: pa.Table, max_distance: int, segment_bits: int
) -> pa.Table:
    fingerprints, unique_indices = np.unique(
        tile["fingerprint"].to_numpy(), return_index=True
    )
    points = tile["point"].to_numpy()[unique_indices]
    grids = _refine_grid(tile["axes"][0].as_py(), max_distance + 1, segment_bits)

    roots = np.arange(len(points))
    for i, j in _candidate_pairs(points, grids):
        in_range = _hamming_distance(points[i], points[j]) <= max_distance
        if in_range.any():
            i, j = i[in_range], j[in_range]
            is_match = (
                _hamming_distance(fingerprints[i], fingerprints[j]) <= max_distance
            )
            roots = _union_components(roots, i[is_match], j[is_match])
    has_parent = roots != np.arange(len(points))
    return pa.table(
        {"a": fingerprints[roots[has_parent]], "b": fingerprints[has_parent]}
    )


def _candidate_pairs(
    points: np.ndarray, grids: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of points in the same cell, with at most one per point and grid in a batch.

    After sorting by cell, each point is paired with those at offsets 1, 2, ... within its cell.
    """
    cells = points & np.array(grids)[:, None]
    order = cells.argsort().ravel()
    cells.sort()
    has_next = np.zeros(cells.shape, bool)
    has_next[:, :-1] = cells[:, :-1] == cells[:, 1:]
    indices, offset = np.flatnonzero(has_next), 1
    while len(indices):
        yield order[indices], order[indices + offset]
        indices = indices[has_next.take(indices + offset)]
        offset = offset + 1


def _union_components(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where every node points directly to its component's minimum."""
    while (is_disjoint := roots[i] != roots[j]).any():
        i = roots[i[is_disjoint]]
        j = roots[j[is_disjoint]]
        np.minimum.at(roots, np.maximum(i, j), np.minimum(i, j))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # View as unsigned, because NumPy counts the bits of a signed integer's absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))
