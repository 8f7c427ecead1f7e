"""Local outlier probabilities (Kriegel et al., 2009) under Gower distance (Gower, 1971)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    greatest,
    lit,
    shiftright,
    size,
    sqrt,
    try_divide,
    xxhash64,
)

from tabgauge.functions.columns import all_finite, column
from tabgauge.functions.probability import erf
from tabgauge.operators.reshape import alias_columns
from tabgauge.scale.joins import join_lookup
from tabgauge.scale.neighbours import mean_over_neighbours, nearest_neighbours
from tabgauge.scale.reuse import materialize

N_NEIGHBOURS = 5
# Number of standard deviations considered normal, for both distances and outlier factors.
EXTENT = 3


def outlier_rows(
    table: DataFrame,
    index: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    neighbours: int = N_NEIGHBOURS,
) -> DataFrame:
    """Compute the ``probability`` that a row has lower local density than its nearest neighbours.

    Only rows whose numeric values are all finite are scored. Numeric distances are scaled by the
    column's range, and different categories have distance 1. Identical rows are deduplicated into
    one point and share its score, so duplicates neither cause task skew nor mask each other.
    """
    numeric_exprs = {
        f"number_{i}": column(name).cast("double") for i, name in enumerate(numeric)
    }
    # Hash each category to an integer, so distinct categories are at least 1 apart.
    category_codes = {
        f"code_{i}": shiftright(xxhash64(column(name)), 12).cast("double")
        for i, name in enumerate(categorical)
    }
    key = [*numeric_exprs, *category_codes]
    valid_df = table.filter(all_finite(numeric)).select(
        column(index), *alias_columns(numeric_exprs | category_codes)
    )
    points_df = materialize(valid_df.select(key).distinct())
    n_points, *spans = points_df.agg(
        count("*"), *[F.max(c) - F.min(c) for c in numeric_exprs]
    ).first()
    scaled_exprs = {
        f"scaled_{c}": col(c) / (span or 1.0) for c, span in zip(numeric_exprs, spans)
    }
    feature_cols = [*scaled_exprs, *category_codes]
    knn_df = nearest_neighbours(
        points_df.withColumns(scaled_exprs),
        feature_cols,
        neighbours,
        n_points,
        len(category_codes),
    )

    factors_df = materialize(_compute_outlier_factors(knn_df, key))
    norm = factors_df.agg(EXTENT * sqrt(avg(F.pow("factor", 2)))).scalar()
    probability = greatest(erf(try_divide("factor", norm * math.sqrt(2))), lit(0.0))
    return join_lookup(valid_df, factors_df, key).select(
        column(index), probability.alias("probability")
    )


def _compute_outlier_factors(knn_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute each point's RMS neighbour distance divided by its neighbours' average, minus 1."""
    sum_squares = aggregate("nearest.distance", lit(0.0), lambda acc, d: acc + d * d)
    rms_distance_df = materialize(
        knn_df.select(
            *key,
            "point",
            col("nearest.point").alias("neighbours"),
            sqrt(try_divide(sum_squares, size("nearest"))).alias("spread"),
        )
    )
    return mean_over_neighbours(rms_distance_df, "spread", "around").select(
        *key, (try_divide("spread", "around") - 1).alias("factor")
    )
