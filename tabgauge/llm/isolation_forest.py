"""Anomaly detection with isolation forests (Liu, Ting and Zhou, 2008)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tabgauge.llm.sampling import sample_at_most

NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per row of each array. Node ``n`` has children 2n and 2n + 1.

    An unsplit node has an infinite threshold and stores its path length in its leftmost leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    def score(self, vector: Column) -> Column:
        """Score an array of doubles. Outliers score near 1, and inliers score 0.5 or less."""

        def anomaly_scores(vectors: pa.Array) -> pa.Array:
            points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            return pa.array(self.score_points(points))

        return arrow_udf(anomaly_scores, "double")(vector)

    def score_points(self, points: np.ndarray) -> np.ndarray:
        """Score each row of a matrix. All scores are neutral if ``sample_size`` is below two."""
        if self.sample_size < 2:
            return np.full(len(points), NEUTRAL_SCORE)
        row_indexes = np.arange(len(points))
        total_path_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(points), np.intp)
            for _ in range(len(thresholds).bit_length() - 1):
                node = 2 * node + (
                    points[row_indexes, features[node]] > thresholds[node]
                )
            total_path_length += path_lengths[node]
        return 2 ** (
            -total_path_length / len(self.cuts) / _average_path(self.sample_size)
        )


def fit_isolation_forest(
    df: DataFrame,
    vector: Column,
    key: list[str],
    n_trees: int = 200,
    sample_size: int = 64,
    seed: int = 42,
) -> IsolationForest:
    """Fit each tree on its own uniform sample of ``sample_size`` rows from ``df``.

    Samples are deliberately small: in large ones, clustered anomalies mask each other.
    Sampling hashes the unique ``key``, so it is independent of partitioning.

    Split features are chosen with probability proportional to their range (Guha et al., 2016),
    so few splits are wasted on near-constant features. Features should therefore share a scale.
    """
    sample_df = sample_at_most(df, key, n_trees * sample_size, seed).select(vector)
    sample_pool = np.array(sorted(point for (point,) in sample_df.collect()))
    sample_size = min(sample_size, len(sample_pool))
    n_leaves = 2 ** max(sample_size - 1, 1).bit_length()
    forest = IsolationForest(
        np.zeros((n_trees, n_leaves), np.int16),
        np.full((n_trees, n_leaves), np.inf),
        np.zeros((n_trees, 2 * n_leaves), np.float32),
        sample_size,
    )
    rng = np.random.default_rng(seed)

    def build_subtree(tree: int, node: int, points: np.ndarray) -> None:
        low, high = points.min(axis=0), points.max(axis=0)
        if node >= n_leaves or (low == high).all():
            leaf = node << (n_leaves.bit_length() - node.bit_length())
            forest.path_lengths[tree, leaf] = (
                node.bit_length() - 1 + _average_path(len(points))
            )
            return
        feature = rng.choice(len(low), p=(high - low) / (high - low).sum())
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
        right_mask = points[:, feature] > threshold
        build_subtree(tree, 2 * node, points[~right_mask])
        build_subtree(tree, 2 * node + 1, points[right_mask])

    for tree in range(n_trees if sample_size else 0):
        build_subtree(tree, 1, rng.choice(sample_pool, sample_size, replace=False))
    return forest


def _average_path(n: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n`` points."""
    return 2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n) if n > 2 else n - 1
