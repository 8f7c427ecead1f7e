"""A NumPy k-d tree for spatial partitioning in Spark and neighbour search within a partition.

Coordinates are scaled so that the metric is Manhattan distance with each axis's contribution
capped at 1. The last ``n_codes`` axes may hold integer category codes. Points with identical
codes form a group, and different groups are at least 1 apart.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabgauge.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

LEAF_SIZE = 24
GROUP_BITS = 62
SPREAD_SAMPLES = 32
QUERIES_PER_BATCH = 1024
CROSS_GROUP_QUERIES_PER_BATCH = 64
PAIRS_PER_BATCH = 512


class KdTree(NamedTuple):
    """A complete binary tree in heap order: node ``i`` has children ``2i`` and ``2i + 1``.

    A point in the node's group goes right if its coordinate on the split axis exceeds the
    threshold, or equals it and its tiebreaker is at least the node's, so duplicate coordinates
    split evenly. Points in other groups are routed by group key alone, with greater keys going
    right, so a group is only ever split spatially.
    """

    axis: np.ndarray
    threshold: np.ndarray
    tiebreaker: np.ndarray
    group: np.ndarray

    @classmethod
    def blank(cls, depth: int) -> "KdTree":
        dtypes = (np.int16, np.float64, np.int32, np.int64)
        return cls(*(np.zeros(2**depth, dtype) for dtype in dtypes))

    @classmethod
    def grow(
        cls, points: np.ndarray, tiebreakers: np.ndarray, depth: int, n_codes: int = 0
    ) -> tuple["KdTree", np.ndarray]:
        """Build a tree with ``depth`` levels of median splits along the highest-variance axis.

        Returns the tree and a matrix of each leaf's row indices, padded with -1.
        """
        tree = cls.blank(depth)
        n_points = len(points)
        slots = np.arange(-(-n_points // 2**depth) * 2**depth)
        groups = _encode_group_keys(points, n_codes)
        numeric_coords = points[:, : max(points.shape[1] - n_codes, 1)]
        # Rank the slots once per axis so that each level only has to sort integers.
        by_tiebreaker = np.argsort(tiebreakers[slots % n_points], kind="stable")
        rows = by_tiebreaker % n_points
        sorted_slots = np.array(
            [
                by_tiebreaker[np.lexsort((x[rows], groups[rows]))]
                for x in numeric_coords.T
            ]
        )
        ranks = np.empty(sorted_slots.shape, np.int32)
        np.put_along_axis(ranks, sorted_slots, slots, axis=1)
        for level in range(depth):
            slots = slots.reshape(2**level, -1)
            sample_rows = (
                slots[:, :: max(slots.shape[1] // SPREAD_SAMPLES, 1)] % n_points
            )
            axis = numeric_coords[sample_rows].var(axis=1).argmax(axis=1)
            slots = sorted_slots[axis[:, None], np.sort(ranks[axis[:, None], slots])]
            median_rows = slots[:, slots.shape[1] // 2] % n_points
            nodes = slice(2**level, 2 ** (level + 1))
            tree.axis[nodes] = axis
            tree.threshold[nodes] = points[median_rows, axis]
            tree.tiebreaker[nodes] = tiebreakers[median_rows]
            tree.group[nodes] = groups[median_rows]
        return tree, np.where(slots < n_points, slots, -1).reshape(2**depth, -1)

    @property
    def depth(self) -> int:
        return len(self.axis).bit_length() - 1

    def leaf_of(
        self, points: np.ndarray, tiebreakers: np.ndarray, n_codes: int = 0
    ) -> np.ndarray:
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        groups = _encode_group_keys(points, n_codes)
        for _ in range(self.depth):
            value = points[rows, self.axis[node]]
            threshold = self.threshold[node]
            wins_tie = (value == threshold) & (tiebreakers >= self.tiebreaker[node])
            goes_right = (value > threshold) | wins_tie
            group = self.group[node]
            node = 2 * node + np.where(groups == group, goes_right, groups > group)
        return node - len(self.axis)

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray, n_codes: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row index with every leaf that may lie within its radius."""
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        gaps = np.zeros_like(points)
        distance = np.zeros(len(points))
        groups = _encode_group_keys(points, n_codes)
        radius = np.where(_can_reach_other_groups(radius, n_codes), np.inf, radius)
        for _ in range(self.depth):
            axis = self.axis[node]
            offset = points[rows, axis] - self.threshold[node]
            if n_codes:
                side = np.sign(groups[rows] - self.group[node])
                offset = np.where(side == 0, offset, side)
            node = 2 * node + (offset > 0)
            # The far child's minimum distance only increases along the split axis.
            gap = np.minimum(np.abs(offset), 1)
            far_distance = distance - gaps[np.arange(len(rows)), axis] + gap
            far_idx = np.flatnonzero(far_distance <= radius[rows])
            far_gaps = gaps.take(far_idx, axis=0)
            far_gaps[np.arange(len(far_idx)), axis[far_idx]] = gap[far_idx]
            rows = np.concatenate([rows, rows[far_idx]])
            node = np.concatenate([node, node[far_idx] ^ 1])
            gaps = np.concatenate([gaps, far_gaps])
            distance = np.concatenate([distance, far_distance[far_idx]])
        return rows, node - len(self.axis)


class NearestNeighbourIndex:
    """Exact nearest-neighbour search among the points of one partition."""

    def __init__(
        self, points: np.ndarray, tiebreakers: np.ndarray, k: int, n_codes: int = 0
    ):
        depth = max(len(points) // max(LEAF_SIZE, 2 * k), 1).bit_length() - 1
        self.points = points
        self.k = k
        self.n_codes = n_codes
        self.tree, self.members = KdTree.grow(points, tiebreakers, depth, n_codes)
        # Indexed by (axis, leaf, slot). Padding is NaN, so it never falls within a search radius.
        self.coordinates = np.where(
            self.members >= 0, points.T[:, self.members], np.nan
        ).copy("C")
        self.sizes = _reduce_per_node(np.add, self.members >= 0)
        self.lows = _reduce_per_node(np.fmin, self.coordinates)
        self.highs = _reduce_per_node(np.fmax, self.coordinates)

    def nearest_to_own(self) -> tuple[np.ndarray, np.ndarray]:
        """Run ``nearest_to`` on the indexed points, excluding self-matches."""
        leaf, slot = np.nonzero(self.members >= 0)
        rows = self.members[leaf, slot]
        radius = np.full(len(self.points), np.inf)
        if self.members.shape[1] > self.k:
            for chunk in _chunk_slices(len(rows), PAIRS_PER_BATCH):
                leaf_distances = self._distances(self.points[rows[chunk]], leaf[chunk])
                radius[rows[chunk]] = np.fmin(
                    np.sort(leaf_distances)[:, self.k], np.inf
                )
        # Query in leaf order to keep the leaves being compared in the CPU cache.
        neighbours, distances = self.nearest_to(
            self.points[rows], radius[rows], excluded=rows
        )
        original_order = np.argsort(rows)
        return neighbours[original_order], distances[original_order]

    def nearest_to(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        excluded: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest neighbours within its radius, closest first.

        Returns row indices and distances, padded with -1 and infinity if fewer are found.
        """
        neighbours = np.full((len(queries), self.k), -1)
        distances = np.full((len(queries), self.k), np.inf)
        for batch, rows, leaves in self._candidate_leaves(queries, radius):
            query, point, distance = self._within(
                queries[batch], radius[batch], rows, leaves
            )
            if excluded is not None:
                keep_mask = point != excluded[batch][query]
                query = query[keep_mask]
                point = point[keep_mask]
                distance = distance[keep_mask]
            order = np.argsort(distance)
            order = order[np.argsort(query.astype(np.int16)[order], kind="stable")]
            rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
            top_k = order[rank < self.k]
            rank = rank[rank < self.k]
            neighbours[batch[query[top_k]], rank] = point[top_k]
            distances[batch[query[top_k]], rank] = distance[top_k]
        return neighbours, distances

    def _candidate_leaves(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, each with the (batch offset, leaf) pairs to search."""
        cross_group = _can_reach_other_groups(radius, self.n_codes)
        same_group = np.flatnonzero(~cross_group)
        cross_group = np.flatnonzero(cross_group)
        for chunk in _chunk_slices(len(same_group), QUERIES_PER_BATCH):
            batch = same_group[chunk]
            yield batch, *self.tree.leaves_within(
                queries[batch], radius[batch], self.n_codes
            )
        for chunk in _chunk_slices(len(cross_group), CROSS_GROUP_QUERIES_PER_BATCH):
            batch = cross_group[chunk]
            yield batch, *self._leaves_by_boxes(queries[batch], radius[batch])

    def _leaves_by_boxes(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate leaves by bounding box, as split thresholds do not bound other groups."""
        rows = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self.tree.depth):
            in_range, radius = self._in_reach(queries, radius, rows, nodes)
            rows = rows[in_range].repeat(2)
            nodes = (2 * nodes[in_range, None] + (0, 1)).ravel()
        return rows, nodes - len(self.members)

    def _in_reach(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of (query, node) pairs that may yield a neighbour, and tightened radii."""
        min_distance = max_distance = 0.0
        for position, low, high in zip(
            queries.T.take(rows, axis=1), self.lows, self.highs
        ):
            below = low[nodes] - position
            above = position - high[nodes]
            min_distance += np.maximum(below, above).clip(0, 1)
            max_distance -= np.minimum(below, above).clip(-1, 0)
        # A node with more than k points caps the radius, so a distant query avoids a full scan.
        radius = radius.copy()
        has_enough_points = self.sizes[nodes] > self.k
        np.minimum.at(radius, rows[has_enough_points], max_distance[has_enough_points])
        return min_distance <= radius[rows], radius

    def _within(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        rows: np.ndarray,
        leaves: np.ndarray,
    ) -> list[np.ndarray]:
        """Return query indices, point indices and distances of candidate neighbours.

        The candidates are a superset of each query's nearest neighbours within its radius.
        """
        in_range, radius = self._in_reach(
            queries, radius, rows, leaves + len(self.members)
        )
        rows, leaves = rows[in_range], leaves[in_range]

        matches = []
        for chunk in _chunk_slices(max(len(rows), 1), PAIRS_PER_BATCH):
            query, leaf = rows[chunk], leaves[chunk]
            distance = self._distances(queries[query], leaf)
            hits = np.flatnonzero(distance <= radius[query, None])
            pair, slot = np.divmod(hits, distance.shape[1])
            matches.append(
                (query[pair], self.members[leaf[pair], slot], distance.take(hits))
            )
        return [np.concatenate(column) for column in zip(*matches)]

    def _distances(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Compute the distance from each query to every point in its paired leaf."""
        gaps = self.coordinates.take(leaves, axis=1)
        gaps -= queries.T[:, :, None]
        return np.abs(gaps, out=gaps).clip(0, 1, out=gaps).sum(axis=0)


def _encode_group_keys(points: np.ndarray, n_codes: int) -> np.ndarray:
    """Pack each point's category codes into an integer key that sorts groups lexicographically.

    Only the low bits of each code are kept. A key collision just stores those groups together.
    """
    groups = np.zeros(len(points), np.int64)
    bits = max(GROUP_BITS // max(n_codes, 1), 1)
    for code in points.T[points.shape[1] - n_codes :][:GROUP_BITS]:
        groups = (groups << bits) | (code.astype(np.int64) & (2**bits - 1))
    return groups


def _can_reach_other_groups(radius: np.ndarray, n_codes: int) -> np.ndarray:
    """Return whether a search with each radius can reach other groups."""
    return (radius >= 1) & (n_codes > 0)


def _reduce_per_node(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Aggregate values indexed by (leaf, slot) into one value per node, in heap order."""
    levels = [ufunc.reduce(values, axis=-1)]
    while levels[0].shape[-1] > 1:
        levels.insert(0, ufunc(levels[0][..., ::2], levels[0][..., 1::2]))
    return np.concatenate([levels[0], *levels], axis=-1)


def _chunk_slices(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]
