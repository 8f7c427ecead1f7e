"""Test that the distributed primitives match their single-node equivalents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullif, repeat, shiftright, when

from tabgauge.scale import joins, neighbours, ordering, reuse
from tabgauge.scale.space import NearestNeighbourIndex
from tabgauge.scale.threads import run_concurrently
from tests.comparing import assert_rows_equal


@pytest.fixture(params=["whole", "in buckets", "in stored ranges"])
def every_way(request, monkeypatch) -> None:
    if request.param != "whole":
        monkeypatch.setattr(ordering, "MAX_ROWS_SORTED_TOGETHER", 0)
    if request.param == "in stored ranges":
        monkeypatch.setattr(ordering, "MAX_BUCKETS", 2)
        monkeypatch.setattr(ordering, "MAX_BUCKET_ROWS", 40)


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.abs(points[:, None] - points).clip(0, 1).sum(axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def test_running_totals_with_skew_ties_and_nulls(table, every_way):
    rng = random.Random(1)
    groups = ["hot"] * 400 + [None] * 60 + [f"g{i % 70}" for i in range(200)]
    rows = [(g, rng.choice([None, *range(150)]), rng.randrange(5)) for g in groups]
    weighted_df = table("g string, k long, w long", rows)
    result = ordering.running_totals(weighted_df, ["g"], "k", ["w"], ties=True)

    def sum_weights_below(group: str | None, upper_bound: float) -> int:
        return sum(
            w
            for g, k, w in rows
            if g == group and (-1 if k is None else k) < upper_bound
        )

    expected = [
        (g, k, sum_weights_below(g, -1 if k is None else k), sum_weights_below(g, 999))
        for g, k, _ in rows
    ]
    assert_rows_equal(result.select("g", "k", "w_before", "w_total"), expected)


def test_running_totals_include_previous_key(spark, every_way):
    df = spark.range(500).select((col("id") % 2).alias("g"), "id")
    result = ordering.running_totals(df, ["g"], "id").select("id", "previous_id")
    assert_rows_equal(result, [(i, i - 2 if i > 1 else None) for i in range(500)])


def test_only_skewed_groups_are_split_across_buckets(spark):
    group_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(90_000).withColumn("g", group_key)
    bucketed_df = ordering.Ranges.sample(df, col("id"), ["g"]).assign(df)
    hot_key_bucket_sizes = dict(
        bucketed_df.filter("g = -1").groupBy(ordering.BUCKET_COL).count().collect()
    )
    assert max(hot_key_bucket_sizes.values()) < 30_000 / 10
    assert bucketed_df.filter("g >= 0").agg(F.max(ordering.BUCKET_COL)).first()[0] == 0


@pytest.mark.parametrize("count", [0, 1, 1234, 2000, 2001, 3000])
def test_is_in_first_n_selects_rows_by_range_narrowing(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "MAX_ROWS_SORTED_TOGETHER", 50)
    df = spark.range(3000).withColumn("a", nullif(col("id") % 3, lit(1)))
    first_n_df = df.filter(ordering.is_in_first_n(df, ["a", "id"], count, 3000))
    ordered_ids = [*range(0, 3000, 3), *range(2, 3000, 3), *range(1, 3000, 3)]
    assert {row.id for row in first_n_df.collect()} == set(ordered_ids[:count])


def test_rows_are_numbered_in_order_with_nulls_last(spark, every_way):
    df = spark.range(500).withColumn("a", nullif(col("id") % 2, lit(0)))
    numbered_df, n_rows = ordering.with_row_number(df, ["a", "id"], "no")
    ordered_ids = [*range(1, n_rows, 2), *range(0, n_rows, 2)]
    assert_rows_equal(
        numbered_df.select("no", "id"), list(enumerate(ordered_ids, start=1))
    )


@pytest.mark.parametrize("sorted_together", [50, 1000])
def test_is_in_first_n_rejects_ties_at_cutoff_for_any_sort_limit(
    spark, monkeypatch, sorted_together
):
    monkeypatch.setattr(ordering, "MAX_ROWS_SORTED_TOGETHER", sorted_together)
    df = spark.range(200).select(greatest("id", lit(196)).alias("a"))
    for count in (5, 196):
        with pytest.raises(ValueError, match="unique column"):
            ordering.is_in_first_n(df, ["a"], count, 200)
    for count in (197, 198):
        assert df.filter(ordering.is_in_first_n(df, ["a"], count, 200)).count() == count


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, nothing_fits_broadcast, how):
    join_key = when(col("id") % 3 == 0, 6).when(col("id") % 7 > 0, col("id"))
    df = spark.range(0, 900, 1, 6).withColumn("k", join_key)
    lookup_df = spark.range(0, 900, 2).select(
        col("id").alias("k"), (-col("id")).alias("v")
    )
    assert_rows_equal(
        joins.join_lookup(df, lookup_df, ["k"], how), df.join(lookup_df, ["k"], how)
    )


def test_long_strings_count_towards_broadcast_limit(spark):
    small_df = spark.range(100).withColumn("absent", lit(None).cast("string"))
    assert joins.is_broadcastable(small_df)
    assert not joins.is_broadcastable(
        small_df.withColumn("text", repeat(lit("x"), 2**20))
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(1, 400), st.integers(1, 5), st.integers(2, 50), st.integers(0, 99))
def test_search_within_a_partition_is_exact(n_points, n_dims, n_levels, seed):
    rng = np.random.default_rng(seed)
    points = np.unique(rng.integers(n_levels, size=(n_points, n_dims)), axis=0) / 20
    tiebreakers = rng.integers(2**31, size=len(points), dtype=np.int32)
    _, nearest_distances = NearestNeighbourIndex(
        points, tiebreakers, 5
    ).nearest_to_own()
    padded_distances = np.hstack(
        [pairwise_distances(points), np.full((len(points), 5), np.inf)]
    )
    assert nearest_distances == pytest.approx(np.sort(padded_distances)[:, :5])


def test_neighbour_join_is_exact_across_many_cells(table, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELL_POINTS", 100)
    monkeypatch.setattr(neighbours, "LEVELS_PER_PASS", 3)
    points = np.random.default_rng(3).normal(size=(1500, 3)) ** 3 / 50
    points[::3, 0] = 0.01
    df = table(
        "x double, y double, z double", [tuple(point) for point in points.tolist()]
    )
    result = neighbours.nearest_neighbours(df, ["x", "y", "z"], 5, len(points))
    expected_distances = np.sort(pairwise_distances(points))[:, :5]
    assert result.select(shiftright("point", 40)).distinct().count() == 16
    assert_rows_equal(
        result.select("z", *[col("nearest.distance")[i] for i in range(5)]),
        [
            (z, *distances)
            for z, distances in zip(points[:, 2].tolist(), expected_distances.tolist())
        ],
    )


def generate_mixed_points(n_points: int) -> np.ndarray:
    """Generate points with two numeric features and three Zipf-distributed categorical codes."""
    rng = np.random.default_rng(4)
    codes = rng.integers(-(2**51), 2**51, 30)[rng.zipf(3, (n_points, 3)) % 30]
    return np.hstack([rng.random((n_points, 2)), codes])


def test_search_avoids_all_pairs_comparison_within_category(monkeypatch):
    comparison_counts = []
    original_distances = NearestNeighbourIndex._distances

    def spy_distances(self, queries, leaves):
        comparison_counts.append(len(leaves) * self.members.shape[1])
        return original_distances(self, queries, leaves)

    monkeypatch.setattr(NearestNeighbourIndex, "_distances", spy_distances)
    NearestNeighbourIndex(
        generate_mixed_points(30_000), np.arange(30_000), 5, n_codes=3
    ).nearest_to_own()
    assert sum(comparison_counts) < 200 * 30_000


def test_neighbour_join_is_exact_across_categories(table, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_CELL_POINTS", 200)
    monkeypatch.setattr(neighbours, "LEVELS_PER_PASS", 2)
    points = generate_mixed_points(1500)
    df = table(
        ", ".join(f"{name} double" for name in "xyabc"), [*map(tuple, points.tolist())]
    )
    result = neighbours.nearest_neighbours(df, df.columns, 5, len(points), n_codes=3)
    expected_distances = np.sort(pairwise_distances(points))[:, :5]
    assert expected_distances.max() > 2
    assert_rows_equal(
        result.select("x", *[col("nearest.distance")[i] for i in range(5)]),
        [
            (x, *distances)
            for x, distances in zip(points[:, 0].tolist(), expected_distances.tolist())
        ],
    )


def test_cells_are_balanced_with_duplicate_coordinates(spark):
    points_df = spark.range(40_000).select(
        (col("id") % 3 / 2).alias("x"), (col("id") / 4e6).alias("y")
    )
    result = neighbours.nearest_neighbours(points_df, ["x", "y"], 5, 40_000)
    cell_sizes = [
        row["count"]
        for row in result.groupBy(shiftright("point", 40)).count().collect()
    ]
    assert cell_sizes == pytest.approx([5000] * 8, rel=0.25)


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(reuse.CHECKPOINT_SETTING)
    assert checkpoint_dir in reuse.get_shared_folder(spark)
    assert reuse.new_folder(spark, "x").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(reuse, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        reuse.get_shared_folder(spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_mean_over_neighbours_within_and_across_cells(table):
    rng = random.Random(7)
    point_ids = [
        (cell << neighbours.PLACE_BITS) + offset
        for cell in (0, 1, 9)
        for offset in range(40)
    ]
    values = {point_id: rng.random() for point_id in point_ids}
    rows = [
        (point_id, point_id, rng.sample(point_ids, point_id % 6), values[point_id])
        for point_id in reversed(point_ids)
    ]
    points_df = table("id long, point long, neighbours array<long>, x double", rows)
    assert_rows_equal(
        neighbours.mean_over_neighbours(points_df, "x", "mean"),
        [
            (
                point_id,
                x,
                (
                    sum(map(values.get, neighbour_ids)) / len(neighbour_ids)
                    if neighbour_ids
                    else None
                ),
            )
            for point_id, _, neighbour_ids, x in rows
        ],
    )
