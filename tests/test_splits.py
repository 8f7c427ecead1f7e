import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabgauge.operators import dataset, splits
from tabgauge.queries import datasets, flowers
from tabgauge.roles import Roles
from tests.comparing import assert_rows_equal, collect_by_key


def make_labelled_df(table, sizes: list[int]):
    labels = [label for label, size in enumerate(sizes) for _ in range(size)] + [None]
    return table("id long, label long", list(enumerate(labels)))


def test_ordered_split_computes_cutoff_in_double_precision(spark):
    reference_df, current_df = splits.ordered_sides(
        spark.range(90).repartition(5), ["id"]
    )
    assert sorted(row.id for row in reference_df.collect()) == list(range(62))
    assert current_df.count() == 28


def test_ordered_sides_matches_ordered_split(spark, small):
    df = flowers.load_specimens(spark, small)
    order_by = ["measured_at", "specimen_id"]
    split_df = splits.ordered_split(df, order_by, 0.998)
    _, current_df = splits.ordered_sides(df, order_by, 0.998)
    assert_rows_equal(
        current_df, split_df.filter("side = 'current'").drop("row_no", "side")
    )


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ([50, 50, 50], 0.2, [10, 10, 10]),
        ([5, 3, 2], 0.3, [1, 1, 1]),
        ([7, 7, 7], 0.2, [2, 2, 1]),
        ([14, 1], 0.2, [3, 0]),
        ([1] * 12, 0.2, [1] * 3 + [0] * 9),
        ([], 0.2, []),
    ],
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    table, sizes, share, quotas
):
    rows = splits.stratified_split(
        make_labelled_df(table, sizes), "label", "id", share
    ).collect()
    test_counts = Counter(row.label for row in rows if row.split == "test")
    assert len(rows) == sum(sizes)
    assert [test_counts[label] for label in range(len(sizes))] == quotas
    assert all(
        (r.class_rows, r.class_test_rows) == (sizes[r.label], quotas[r.label])
        for r in rows
    )


def test_stratified_split_is_random_but_reproducible(table):
    df = make_labelled_df(table, [20_000, 3000])
    split_df = splits.stratified_split(df, "label", "id")
    assert_rows_equal(
        splits.stratified_split(df.repartition(7), "label", "id"), split_df
    )
    test_ids = {
        row.id for row in split_df.filter("split = 'test' AND label = 0").collect()
    }
    assert len(test_ids) == 4000 and np.mean(list(test_ids)) == pytest.approx(
        10_000, abs=400
    )
    _, reseeded_test_df = splits.stratified_sides(df, "label", "id", seed=7)
    assert len(
        test_ids & {row.id for row in reseeded_test_df.collect()}
    ) == pytest.approx(800, abs=120)


def test_stratified_split_is_unchanged_by_hash_bucket_refinement(table, monkeypatch):
    df = make_labelled_df(table, [5000, 300, 1])
    expected_df = splits.stratified_split(df, "label", "id")
    monkeypatch.setattr(splits, "SLOT_BITS", 3)
    monkeypatch.setattr(splits, "MAX_TICKETS_SORTED", 20)
    assert_rows_equal(splits.stratified_split(df, "label", "id"), expected_df)


def test_stratified_split_without_broadcasts(table, nothing_fits_broadcast):
    split_df = splits.stratified_split(
        make_labelled_df(table, [600, 100, 5]), "label", "id"
    )
    assert_rows_equal(
        split_df.filter("split = 'test'").groupBy("label").count(),
        [(0, 120), (1, 20), (2, 1)],
    )


def test_noise_is_gaussian_and_deterministic_per_key(spark):
    df = spark.range(40_000).withColumn("x", lit(0.0))
    noisy_df = dataset.add_noise(df, {"x": 0.1}, "id")
    assert_rows_equal(dataset.add_noise(df.repartition(3), {"x": 0.1}, "id"), noisy_df)
    noise = np.sort(noisy_df.toArrow()["x"].to_numpy())
    normal_cdf = np.array([math.erfc(-x / 0.1 / math.sqrt(2)) / 2 for x in noise])
    assert np.abs(
        normal_cdf - np.arange(len(noise)) / len(noise)
    ).max() < 2 / math.sqrt(len(noise))


def test_perturb_features_applies_scaling_and_noise(spark, small):
    specimens_by_id = collect_by_key(
        flowers.load_specimens(spark, small), "specimen_id"
    )
    for row in datasets.perturb_features(spark, small).collect():
        original = np.array(
            [specimens_by_id[row.specimen_id][m] for m in flowers.MEASUREMENTS], float
        )
        expected = original * [1.15, 1, 1, 1.2] + [0, row.noise, 0, 0]
        assert np.array(row[1:5], float) == pytest.approx(expected, nan_ok=True)


def test_matrix_to_table_handles_short_and_null_arrays(table):
    matrix_df = table(
        "id int, v array<double>", [(1, [1.0, None, 3.0]), (2, [4.0]), (3, None)]
    )
    actual_df = dataset.matrix_to_table(matrix_df, "v", ["a (cm)", "b.c"])
    assert_rows_equal(actual_df, [(1, 1.0, None), (2, 4.0, None), (3, None, None)])


def test_roles_are_inferred_from_types_and_cardinality(table):
    rows = [(i, 0, 1.5, 3, True, f"k{i % 100}", f"t{i}") for i in range(101)]
    schema = "id int, y int, x double, code int, flag boolean, kind string, free string"
    assert dataset.infer_roles(
        table(schema, rows), "id", "y", categorical=["code"]
    ) == Roles("id", "y", ("x",), ("code", "flag", "kind"), ("free",))
