"""Data quality job: profile the shared columns of two tables and their pairwise associations."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from tabgauge.functions.columns import (
    FLOATING_TYPES,
    TEMPORAL_TYPES,
    column,
    columns_of_type,
    shared_columns,
    total,
)
from tabgauge.operators import association, distributions, profile
from tabgauge.operators.counts import (
    as_numbers,
    as_text,
    as_times,
    unpivot_sides,
    paired_counts,
)
from tabgauge.operators.reshape import (
    CURRENT,
    REFERENCE,
    alias_columns,
    per_side,
    union_all,
)
from tabgauge.roles import Roles
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently, once
from tabgauge.sources.tables import Reports, write_reports

PROFILE_REPORTS = {
    "dataset_summary": "Size, missing cells, repeated rows and constant columns of both sides.",
    "numeric_profile": "Exact statistics of each numeric column on both sides.",
    "categorical_profile": "The commonest categories, and how many appeared or vanished.",
    "datetime_profile": "The span and the commonest instant of each time column.",
    "missing_values": "Missing values by column and kind.",
    "missing_by_row": "Which values are missing together, and in how many rows.",
    "duplicate_columns": "How far each two columns of the same type agree.",
    "correlation_matrix": "Pearson and Spearman correlations between the numeric features.",
    "kendall_correlation": "Kendall's tau-b between the numeric features.",
    "cramers_v_matrix": "Cramer's V between the categorical features and the label.",
}


@dataclass(frozen=True)
class CountedSides:
    """The shared columns of two tables and the paired value counts used by most profiles."""

    sides: tuple[DataFrame, DataFrame]
    numbers: DataFrame | None
    categories: DataFrame | None
    times: DataFrame | None
    time_names: list[str]

    @classmethod
    def count(
        cls, reference: DataFrame, current: DataFrame, roles: Roles
    ) -> "CountedSides":
        names = [
            name for name in shared_columns(reference, current) if name != roles.index
        ]
        sides = reference.select(*map(column, names)), current.select(
            *map(column, names)
        )
        remaining_df = sides[0].drop(*roles.features, roles.label)
        numeric_cols = [*roles.numeric, *columns_of_type(remaining_df, FLOATING_TYPES)]
        temporal_cols = columns_of_type(remaining_df, TEMPORAL_TYPES)
        categorical_cols = [
            name for name in names if name not in (*numeric_cols, *temporal_cols)
        ]

        def count_values(exprs: dict) -> DataFrame | None:
            return paired_counts(*sides, exprs) if exprs else None

        expr_groups = (
            as_numbers(numeric_cols),
            as_text(categorical_cols),
            as_times(temporal_cols),
        )
        counts = run_concurrently(
            reference.sparkSession,
            [partial(count_values, exprs) for exprs in expr_groups],
        )
        return cls(sides, *counts, temporal_cols)

    def reduce(
        self, operator: Callable[[DataFrame, list[str]], DataFrame]
    ) -> DataFrame:
        """Apply ``operator`` to each value counts table and union the results.

        The operator receives the counts unpivoted by side and the floating-point column names.
        """
        float_cols = columns_of_type(self.sides[0], FLOATING_TYPES)
        count_dfs = (self.numbers, self.categories, self.times)
        return union_all(
            operator(unpivot_sides(df), float_cols)
            for df in count_dfs
            if df is not None
        )


def quality_report(
    reference: DataFrame, current: DataFrame, roles: Roles, output: str
) -> dict[str, DataFrame]:
    """Overwrite ``PROFILE_REPORTS`` in ``output/reports/quality`` and return the saved reports."""
    reports = profile_reports(CountedSides.count(reference, current, roles), roles)
    report_dir = f"{output}/reports/quality"
    return write_reports(
        reference.sparkSession, reports, report_dir, replacing=PROFILE_REPORTS
    )


def profile_reports(counts: CountedSides, roles: Roles) -> Reports:
    """Return a builder for each report in ``PROFILE_REPORTS`` that has applicable columns."""
    sides = counts.sides
    numeric_counts = counts.numbers
    categorical_counts = counts.categories

    def bind_per_side(operator: Callable[..., DataFrame], *args: object) -> Callable:
        return partial(per_side, lambda df: operator(df, *args), *sides)

    def apply_with_stats(
        operator: Callable[..., DataFrame], arg_name: str, stats: DataFrame
    ) -> DataFrame:
        stats_by_side = [
            stats.filter(col("side") == side).drop("side")
            for side in (REFERENCE, CURRENT)
        ]
        return per_side(operator, *sides, **{arg_name: stats_by_side})

    reports = (
        _rank_correlation_reports(sides, roles.numeric)
        if len(roles.numeric) > 1
        else {}
    )
    if roles.categorical:
        categorical_cols = [*roles.categorical, roles.label]
        reports["cramers_v_matrix"] = bind_per_side(
            association.cramers_v_matrix, categorical_cols
        )
    if numeric_counts is not None:
        reports["numeric_profile"] = once(
            lambda: materialize(
                distributions.numeric_profile(unpivot_sides(numeric_counts))
            )
        )
    if categorical_counts is not None:
        reports["categorical_profile"] = partial(
            profile.categorical_profile, categorical_counts
        )
    if counts.time_names:
        profile_datetimes = partial(profile.datetime_profile, names=counts.time_names)
        reports["datetime_profile"] = partial(
            apply_with_stats, profile_datetimes, "counts", unpivot_sides(counts.times)
        )
    spreads = counts.reduce(profile.value_spreads)
    return reports | {
        "dataset_summary": partial(
            apply_with_stats, profile.dataset_summary, "spreads", spreads
        ),
        "missing_values": partial(counts.reduce, profile.missing_counted_values),
        "missing_by_row": bind_per_side(profile.missing_by_row),
        "duplicate_columns": bind_per_side(profile.duplicate_columns),
    }


def column_overview(reports: dict[str, DataFrame]) -> DataFrame:
    """Aggregate saved profile reports into one row per side and column.

    Each row has the missing value count, missingness pattern count, distinct count, top value
    share, number of duplicate or near-duplicate columns, and strongest pairwise association.
    """
    exploded_pair = explode(array("column_a", "column_b")).alias("column_name")
    cardinality_cols = ["column_name", "n_distinct", "top_share"]
    null_association = lit(None).cast("double").alias("association")
    projections = {
        "numeric_profile": cardinality_cols,
        "categorical_profile": cardinality_cols,
        "datetime_profile": cardinality_cols,
        "missing_values": ["column_name", "n_missing", null_association],
        "missing_by_row": [
            explode("columns").alias("column_name"),
            lit(1).alias("pattern"),
        ],
        "duplicate_columns": [
            exploded_pair,
            (col("verdict") != "different").cast("int").alias("twin"),
        ],
        "correlation_matrix": [exploded_pair, F.abs("spearman").alias("association")],
        "cramers_v_matrix": [exploded_pair, col("cramers_v").alias("association")],
    }
    metric_dfs = (
        reports[name].select("side", *projections[name])
        for name in projections
        if name in reports
    )
    aggregations = {
        **{name: F.max(name) for name in ("n_missing", "n_distinct", "top_share")},
        "n_patterns": total("pattern"),
        "n_twins": total("twin"),
        "max_association": F.max("association"),
    }
    return (
        union_all(metric_dfs, fill=True)
        .groupBy("side", "column_name")
        .agg(*alias_columns(aggregations))
    )


def _rank_correlation_reports(
    sides: tuple[DataFrame, DataFrame], names: Sequence[str]
) -> Reports:
    """Return Spearman and Kendall report builders that share each side's computed ranks."""

    def compute_ranks(df: DataFrame) -> DataFrame:
        return materialize(association.rank_grid(df, names))

    get_rank_grids = once(
        lambda: run_concurrently(
            sides[0].sparkSession, [partial(compute_ranks, side) for side in sides]
        )
    )

    def compute_correlation(operator: Callable[..., DataFrame]) -> DataFrame:
        return per_side(partial(operator, names=names), *sides, grid=get_rank_grids())

    return {
        "correlation_matrix": partial(
            compute_correlation, association.correlation_matrix
        ),
        "kendall_correlation": partial(
            compute_correlation, association.kendall_correlation
        ),
    }
