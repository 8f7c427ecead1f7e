"""Exact profiles on hand-made cases, and approximate ones against brute force."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tabgauge.operators import (
    association,
    distributions,
    drift,
    profile,
    screening,
    sketches,
)
from tabgauge.operators.counts import as_numbers, paired_counts, value_counts
from tabgauge.sources.tables import write_report
from tests.comparing import assert_rows, keyed

SHAPES = ["smooth", "tied", "spiked", "wild"]


def shapes(seed: int, n_rows: int) -> pd.DataFrame:
    """Related columns: continuous, rounded, mostly one value, and with extreme tails."""
    draw = np.random.default_rng(seed)
    x = draw.normal(seed / 10, size=n_rows)
    spiked = np.where(draw.random(n_rows) < 0.97, 5.0, -x)
    columns = [
        x,
        (x + draw.normal(size=n_rows)).round(),
        spiked,
        x * draw.pareto(0.8, n_rows),
    ]
    frame = pd.DataFrame(dict(zip(SHAPES, columns)))
    return frame.mask(draw.random(frame.shape) < 0.05)


def as_table(table, frame: pd.DataFrame):
    schema = ", ".join(f"{name} double" for name in frame)
    return table(
        schema,
        [*frame.itertuples(index=False, name=None), (None, math.inf, None, None)],
    )


def exact_tau_b(x: np.ndarray, y: np.ndarray) -> float:
    by_x = np.sign(x[:, None] - x)
    by_y = np.sign(y[:, None] - y)
    return (by_x * by_y).sum() / math.sqrt(np.abs(by_x).sum() * np.abs(by_y).sum())


def test_box_stats(table):
    counts = value_counts(
        table("x double", [*range(1, 9), 100, None]), as_numbers(["x"])
    )
    assert_rows(
        distributions.box_stats(counts),
        [("x", 9, 136 / 9, 3.0, 5.0, 7.0, 1.0, 8.0, 0, 1)],
    )


def test_histogram_closes_the_last_bin_and_widens_a_constant(table):
    found = distributions.histogram(
        table("x int", [0, 1, 2, 3, 4]), table("x int", [1]), ["x"], 2
    )
    assert_rows(
        found.drop("column_name"),
        [
            *[(edges, "reference", 1, 0.0, 2.0, 2) for edges in ("own", "shared")],
            *[(edges, "reference", 2, 2.0, 4.0, 3) for edges in ("own", "shared")],
            ("own", "current", 1, 0.5, 1.0, 0),
            ("own", "current", 2, 1.0, 1.5, 1),
            ("shared", "current", 1, 0.0, 2.0, 1),
            ("shared", "current", 2, 2.0, 4.0, 0),
        ],
    )


def test_dataset_summary_at_the_almost_constant_boundary(table):
    rows = [(1, 1, "a", None)] * 18 + [
        (1, 2, "", None),
        (2, 3, "a", None),
        (None, None, "", None),
    ]
    found = profile.dataset_summary(table("a int, b int, c string, d double", rows))
    assert_rows(found, [(21, 4, 25, 1, 1, 17, 1, 2)])


def test_columns_of_different_types_are_not_compared(table):
    assert profile.duplicate_columns(table("a int, b string", [(1, "1")])).count() == 0


def test_correlations_without_broadcasts_match_pandas(table, nothing_fits_broadcast):
    frame = shapes(1, 600)
    for row in association.correlation_matrix(as_table(table, frame), SHAPES).collect():
        pair = frame[[row.column_a, row.column_b]].dropna()
        expected = (len(pair), pair.corr().iloc[0, 1], pair.rank().corr().iloc[0, 1])
        assert (row.n, row.pearson, row.spearman) == pytest.approx(expected)


def test_kendall_is_close_to_the_count_over_all_pairs(table):
    frame = shapes(2, 2500)
    found = association.kendall_correlation(as_table(table, frame), SHAPES).collect()
    assert len(found) == 6
    for row in found:
        pair = frame[[row.column_a, row.column_b]].dropna().to_numpy()
        assert (row.n, row.tau_b) == pytest.approx(
            (len(pair), exact_tau_b(*pair.T)), abs=0.005
        )


def test_kendall_is_undefined_for_constant_and_empty_columns(table):
    rows = table("a int, b int, c int", [(1, 5, None), (2, 5, None)])
    found = association.kendall_correlation(rows, rows.columns)
    assert_rows(found, [("a", "b", 2, None), ("a", "c", 0, None), ("b", "c", 0, None)])


def test_cramers_v_of_independent_and_of_equal_columns(table, nothing_fits_broadcast):
    rows = table("a int, b int, c int", [(a, b, a) for a in range(3) for b in range(7)])
    assert_rows(
        association.cramers_v_matrix(rows, ["c", "b", "a"]),
        [
            ("a", "b", 21, 3, 7, 0.0),
            ("a", "c", 21, 3, 3, 1.0),
            ("b", "c", 21, 7, 3, 0.0),
        ],
    )


def test_approximate_profile_keeps_its_error_bounds(table):
    frame = shapes(3, 60_000)
    rows = as_table(table, frame).repartition(5)
    found = keyed(sketches.approx_numeric_profile(rows, SHAPES), "column_name")
    for name in SHAPES:
        row, x = found[name], frame[name].dropna()
        assert (row.n, row.min_value, row.max_value) == (len(x), x.min(), x.max())
        assert row.n_distinct == pytest.approx(x.nunique(), rel=0.04)
        for field, p in sketches.PROFILE_QUANTILES.items():
            assert (x < row[field]).mean() <= p + 0.005 and (
                x > row[field]
            ).mean() <= 1.005 - p


def test_approximate_drift_is_close_to_the_exact_scores(table):
    sides = as_table(table, shapes(1, 30_000)), as_table(table, shapes(3, 12_000))
    counts = paired_counts(*sides, as_numbers(SHAPES))
    ks, exact = (
        keyed(test(counts), "column_name")
        for test in (drift.ks_test, drift.wasserstein)
    )
    found = keyed(screening.approx_drift(*sides, SHAPES), "column_name")
    for name in SHAPES:
        assert (found[name].n_ref, found[name].n_cur) == (
            ks[name].n_ref,
            ks[name].n_cur,
        )
        assert found[name].ks == pytest.approx(ks[name].statistic, abs=0.004)
        assert found[name].wasserstein == pytest.approx(exact[name].score, abs=0.01)


def test_sketches_of_columns_without_values(table):
    nothing = table("x double", [])
    something = table("x double", [1.0, math.nan])
    assert_rows(
        sketches.approx_numeric_profile(nothing, ["x"]), [("x", 0, 0, *[None] * 7)]
    )
    assert_rows(
        screening.approx_drift(nothing, something, ["x"]),
        [("x", 0, 1, None, None, False)],
    )


def test_frequent_values_stand_out_from_many_rare_ones(table):
    values = [f"rare {i}" for i in range(58_000)]
    values += ["hot"] * 30_000 + ["edge"] * 900 + ["low"] * 400
    rows = table("s string", values + [None] * 50_000).repartition(7)
    found = keyed(sketches.approx_frequent_values(rows, ["s"]), "value")
    assert set(found) == {"hot", "edge"}
    for value, row in found.items():
        assert row.n == len(values)
        assert row.n_estimate == pytest.approx(
            Counter(values)[value], abs=0.002 * len(values)
        )


def test_stored_daily_summaries_roll_up(table, tmp_path):
    x = np.random.default_rng(4).normal(size=20_000).round(3)
    days = [datetime(2023, 3, 1, tzinfo=UTC) + timedelta(i % 61) for i in range(len(x))]
    rows = table(
        "at timestamp, x double", [*zip(days, x.tolist()), (None, 9.0), (days[0], None)]
    )
    daily = write_report(sketches.daily_summaries(rows, ["x"], "at"), str(tmp_path))
    found = keyed(sketches.roll_up(daily), "period")
    assert daily.count() == 61 and set(found) == {"2023-03", "2023-04", "all"}
    for period, row in found.items():
        own = x[[period in ("all", f"{day:%Y-%m}") for day in days]]
        assert row[2:6] == pytest.approx((len(own), own.mean(), own.min(), own.max()))
        assert row.n_distinct == pytest.approx(len(set(own)), rel=0.04)
        assert max((own < row.median).mean(), (own > row.median).mean()) <= 0.505
