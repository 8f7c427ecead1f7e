"""Pairwise correlation and association measures between columns.

Each measure returns one row per pair, with ``column_a`` sorted before ``column_b``, computed over
the ``n`` rows where both values are valid. Undefined scores, e.g. for a constant column, are null.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StringType, StructType

from tabgauge.functions.columns import array_literal, column, finite
from tabgauge.functions.verdicts import fail_if
from tabgauge.limits import Limits
from tabgauge.operators.reshape import alias_columns, create_small_df, union_all
from tabgauge.scale.joins import is_broadcastable, join_lookup, join_per_column
from tabgauge.scale.ordering import running_totals
from tabgauge.scale.reuse import materialize
from tabgauge.scale.threads import run_concurrently
from tabgauge.scale.workers import register_pickle_by_value

register_pickle_by_value(__name__)

KENDALL_BINS = 384

# A pair of indices into a list of column names.
Pair = tuple[int, int]
PAIR_TYPE = StructType().add("a", IntegerType()).add("b", IntegerType())


def rank_grid(
    table: DataFrame, names: Sequence[str], bins: int = KENDALL_BINS
) -> DataFrame:
    """Build a 2D histogram of ranks for each column pair, with exact sums of rank products.

    Both Spearman's and Kendall's correlations derive from it, so persist it when computing both.
    """
    x, y = col("rank_x"), col("rank_y")
    bin_cols = {"x": floor((x + 0.5) * bins), "y": floor((y + 0.5) * bins)}
    sums = {
        "count": count("*"),
        "xy": F.sum(x * y),
        "xx": F.sum(x * x),
        "yy": F.sum(y * y),
    }
    return (
        _ranked_pairs(table, names)
        .groupBy("a", "b", *alias_columns(bin_cols))
        .agg(*alias_columns(sums))
    )


def spearman_correlation(
    table: DataFrame, names: Sequence[str], grid: DataFrame | None = None
) -> DataFrame:
    """Compute the exact ``spearman`` correlation, using average ranks for ties."""
    grid = rank_grid(table, names, bins=1) if grid is None else grid
    spearman = _clamp(try_divide(F.sum("xy"), sqrt(F.sum("xx") * F.sum("yy"))), -1.0)
    scores = grid.groupBy("a", "b").agg(
        F.sum("count").alias("n"), spearman.alias("spearman")
    )
    return _name_pairs(scores, names, _all_pairs(names))


def correlation_matrix(
    table: DataFrame, names: Sequence[str], grid: DataFrame | None = None
) -> DataFrame:
    """Compute the ``pearson`` and ``spearman`` correlations for each column pair."""
    pair = [
        get(array_literal(list(names), StringType()), idx_col) for idx_col in ("a", "b")
    ]
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    pearson_df = (
        table.select(array(*map(finite, names)).alias("values"))
        .select("values", _explode_pairs(_all_pairs(names)))
        .select("a", "b", get("values", "a").alias("x"), get("values", "b").alias("y"))
        .dropna()
        .groupBy("a", "b")
        .agg(_clamp(pearson, -1.0).alias("pearson"))
        .select(
            least(*pair).alias("column_a"), greatest(*pair).alias("column_b"), "pearson"
        )
    )
    spearman_df = spearman_correlation(table, names, grid)
    # Use Spearman to detect constant columns: their centred ranks are exactly zero, whereas
    # floating-point error can leave their variance slightly positive.
    pearson_or_null = when(col("spearman").isNotNull(), col("pearson")).alias("pearson")
    return join_per_column(
        spearman_df, pearson_df, ["column_a", "column_b"], "left"
    ).select("column_a", "column_b", "n", pearson_or_null, "spearman")


def kendall_correlation(
    table: DataFrame,
    names: Sequence[str],
    bins: int = KENDALL_BINS,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Approximate Kendall's ``tau_b`` to within about ``3 / bins`` without comparing row pairs.

    Concordant pairs are counted from cumulative sums over the ``rank_grid``. A frequent value
    gets its own bin, so its ties are preserved.
    """
    grid = rank_grid(table, names, bins) if grid is None else grid
    cells = grid.select("a", "b", "x", "y", "count")
    scores = cells.groupBy("a", "b").applyInArrow(
        _tau_b, "a int, b int, n long, tau_b double"
    )
    return _name_pairs(scores, names, _all_pairs(names))


def cramers_v_matrix(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute uncorrected ``cramers_v`` and cardinalities ``n_a``, ``n_b`` per categorical pair.

    Only non-empty contingency table cells are counted. Each empty cell contributes its expected
    count to chi-squared, and their total is derived by subtracting the other expected counts.
    """
    names = sorted(names)
    cells = materialize(_contingency_cells(table, names))
    joined = cells
    marginals = {
        axis: cells.groupBy("a", "b", axis).agg(
            F.sum("n").alias(f"n_{axis}"), count("*").alias(f"cells_{axis}")
        )
        for axis in ("x", "y")
    }
    for axis, marginal in marginals.items():
        joined = join_lookup(joined, marginal, ["a", "b", axis])
    pair_totals = cells.groupBy("a", "b").agg(F.sum("n").alias("n_all"))

    n_all = col("n_all")
    expected = col("n_x").cast("double") * col("n_y") / n_all
    nonempty_mass = F.sum(
        col("n_x").cast("decimal(18)") * col("n_y").cast("decimal(18)")
    )
    empty_mass = (
        n_all.cast("decimal(18)") * n_all.cast("decimal(18)") - nonempty_mass
    ).cast("double")
    chi2 = F.sum(F.pow(col("n") - expected, 2) / expected) + empty_mass / n_all
    n_a, n_b = (
        F.round(F.sum(1 / col(f"cells_{axis}"))).cast("long") for axis in ("x", "y")
    )
    cramers_v = sqrt(try_divide(chi2 / n_all, least(n_a, n_b) - 1))
    scores = (
        join_per_column(joined, pair_totals, ["a", "b"])
        .groupBy("a", "b", "n_all")
        .agg(
            *alias_columns(
                {"n_a": n_a, "n_b": n_b, "cramers_v": _clamp(cramers_v, 0.0)}
            )
        )
        .withColumnRenamed("n_all", "n")
    )
    return _name_pairs(scores, names, _all_pairs(names)).fillna(0, ["n_a", "n_b"])


def theils_u(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute symmetric Theil's U (normalised mutual information) of categoricals as ``score``."""
    x = col("x")
    y = col("y")
    placeholder = lit(0).cast("long")
    groupings = {"x": (x, placeholder), "y": (placeholder, y), "both": (x, y)}
    keys = [
        struct(alias_columns({"view": lit(grouping), "x": x_key, "y": y_key}))
        for grouping, (x_key, y_key) in groupings.items()
    ]
    counts = (
        _contingency_cells(table, names)
        .select("a", "b", "n", inline(array(*keys)))
        .groupBy("a", "b", "view", "x", "y")
        .agg(F.sum("n").alias("n"))
    )

    def entropy(grouping: str) -> Column:
        n = when(col("view") == grouping, col("n"))
        nats = log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)
        return when(count(n) > 1, nats).otherwise(0.0)

    entropy_sum = entropy("x") + entropy("y")
    score = _clamp(try_divide(2 * (entropy_sum - entropy("both")), entropy_sum), 0.0)
    n_rows = F.sum(when(col("view") == "both", col("n")))
    scores = counts.groupBy("a", "b").agg(n_rows.alias("n"), score.alias("score"))
    return _name_pairs(scores, names, _all_pairs(names))


def correlation_ratio(
    table: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Compute the correlation ratio (eta) of each numeric-categorical pair as ``score``."""
    names = [*numeric, *categorical]
    pairs = list(product(range(len(numeric)), range(len(numeric), len(names))))
    exploded = table.select(
        array(*map(finite, numeric)).alias("numbers"),
        _category_codes(categorical).alias("categories"),
    ).select("*", _explode_pairs(pairs))
    x = get("numbers", "a")
    y = get("categories", col("b") - len(numeric))
    aggs = {
        "n": count(x),
        "mean": avg(x),
        "variance": var_pop(x),
        "low": F.min(x),
        "high": F.max(x),
    }
    group_stats = materialize(
        exploded.filter(x.isNotNull() & y.isNotNull())
        .groupBy("a", "b", y)
        .agg(*alias_columns(aggs))
    )
    n = col("n")
    grand_means = group_stats.groupBy("a", "b").agg(
        (F.sum(n * col("mean")) / F.sum(n)).alias("centre")
    )
    ss_between = F.sum(n * F.pow(col("mean") - col("centre"), 2))
    ratio = sqrt(try_divide(ss_between, ss_between + F.sum(n * col("variance"))))
    scores = (
        join_per_column(group_stats, grand_means, ["a", "b"])
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            when(F.min("low") < F.max("high"), ratio).alias("score"),
        )
    )
    return _name_pairs(scores, names, pairs)


def feature_associations(
    table: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    max_score: float = Limits.association,
) -> DataFrame:
    """Score each feature pair with the measure for its types and fail those above ``max_score``."""

    def compute_scores(method: str, measure: partial) -> DataFrame:
        scores = measure().withColumnRenamed("spearman", "score")
        return scores.select(
            "column_a", "column_b", lit(method).alias("method"), "n", "score"
        )

    measures = {}
    if len(numeric) > 1:
        measures["spearman"] = partial(spearman_correlation, table, numeric)
    if len(categorical) > 1:
        measures["theils_u"] = partial(theils_u, table, categorical)
    if numeric and categorical:
        measures["correlation_ratio"] = partial(
            correlation_ratio, table, numeric, categorical
        )
    actions = [
        partial(compute_scores, method, measure) for method, measure in measures.items()
    ]
    scores = union_all(run_concurrently(table.sparkSession, actions))
    return scores.withColumn("status", fail_if(col("score") > max_score))


def _all_pairs(names: Sequence[str]) -> list[Pair]:
    return list(combinations(range(len(names)), 2))


def _explode_pairs(pairs: Sequence[Pair]) -> Column:
    """Explode each row into one row per column pair, with the column indices as ``a`` and ``b``."""
    return inline(array_literal([{"a": a, "b": b} for a, b in pairs], PAIR_TYPE))


def _name_pairs(
    scores: DataFrame, names: Sequence[str], pairs: Sequence[Pair]
) -> DataFrame:
    """Replace column indices with names and add any pairs that had no valid rows in common."""
    rows = [
        {
            "a": a,
            "b": b,
            "column_a": min(names[a], names[b]),
            "column_b": max(names[a], names[b]),
        }
        for a, b in pairs
    ]
    pairs_df = create_small_df(
        scores.sparkSession, rows, "a int, b int, column_a string, column_b string"
    )
    return (
        join_per_column(pairs_df, scores, ["a", "b"], "left")
        .drop("a", "b")
        .fillna({"n": 0})
    )


def _clamp(score: Column, lower_bound: float) -> Column:
    """Clamp a score to [``lower_bound``, 1] to correct for floating-point error."""
    return when(score < lower_bound, lower_bound).when(score > 1, 1.0).otherwise(score)


def _category_codes(names: Sequence[str]) -> Column:
    """Return an array with a 64-bit hash per non-null category; hashes group faster than text."""
    values = map(column, names)
    return array(*[when(value.isNotNull(), xxhash64(value)) for value in values])


def _contingency_cells(table: DataFrame, names: Sequence[str]) -> DataFrame:
    cells = (
        table.select(_category_codes(names).alias("codes"))
        .select("codes", _explode_pairs(_all_pairs(names)))
        .select("a", "b", get("codes", "a").alias("x"), get("codes", "b").alias("y"))
    )
    return cells.dropna().groupBy(cells.columns).agg(count("*").alias("n"))


def _ranked_pairs(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``rank_x`` and ``rank_y`` for each row's finite pairs, scaled to between -0.5 and 0.5.

    A value's rank depends on the paired column, since only pairwise-complete rows count. Distinct
    values are therefore ranked once, with a count per paired column, and joined back to the rows.
    """
    fields = [f"value_{idx}" for idx in range(len(names))]
    values_df = table.select(
        [finite(name).alias(field) for name, field in zip(names, fields)]
    )
    counts = materialize(
        values_df.select("*", posexplode(array(*fields)).alias("place", "value"))
        .filter(col("value").isNotNull())
        .groupBy("place", "value")
        .agg(*[count(field).alias(field) for field in fields])
    )
    pairwise_ranks = [
        try_divide(col(f"{field}_before") + col(field) / 2, f"{field}_total") - 0.5
        for field in fields
    ]
    ranks = materialize(
        running_totals(counts, ["place"], "value", fields).select(
            "place", "value", array(*pairwise_ranks).alias("ranks")
        )
    )
    a, b = col("a"), col("b")
    return (
        _join_ranks(values_df, ranks)
        .select("ranks", _explode_pairs(_all_pairs(names)))
        .select(
            a,
            b,
            get(get("ranks", a), b).alias("rank_x"),
            get(get("ranks", b), a).alias("rank_y"),
        )
        .dropna()
    )


def _join_ranks(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace each row with an array containing the ``ranks`` of each of its values.

    If ``ranks`` is too large to broadcast, it is joined once to the unpivoted values, so the
    number of shuffles does not grow with the number of columns.
    """
    fields = df.columns
    if is_broadcastable(ranks):
        for idx, field in enumerate(fields):
            lookup = ranks.filter(col("place") == idx).drop("place")
            df = df.join(broadcast(lookup.toDF(field, f"{field}_ranks")), field, "left")
        return df.select(array(*[f"{field}_ranks" for field in fields]).alias("ranks"))

    # Materialize the non-deterministic row ids so that they stay stable across task retries.
    indexed = materialize(df.withColumn("row", monotonically_increasing_id()))
    unpivoted = indexed.select(
        "row", posexplode(array(*fields)).alias("place", "value")
    )
    ranked = join_lookup(unpivoted.dropna(), ranks, ["place", "value"], small=False)
    ranks_by_index = map_from_entries(collect_list(struct("place", "ranks"))).alias(
        "by_place"
    )
    ordered_ranks = array(*[col("by_place")[idx] for idx in range(len(fields))])
    return (
        ranked.groupBy("row").agg(ranks_by_index).select(ordered_ranks.alias("ranks"))
    )


def _tau_b(key: tuple, cells: pa.Table) -> pa.Table:
    x = cells["x"].to_numpy()
    y = cells["y"].to_numpy()
    grid = np.zeros((x.max() + 1, y.max() + 1))
    grid[x, y] = cells["count"].to_numpy()
    smaller_x = grid.cumsum(axis=0) - grid
    prefix_sums = smaller_x.cumsum(axis=1)
    concordant = prefix_sums - smaller_x
    discordant = prefix_sums[:, -1:] - prefix_sums
    n = grid.sum()
    untied_x, untied_y = (
        (m * (n - m)).sum() / 2 for m in (grid.sum(axis=1), grid.sum(axis=0))
    )
    tau_b = None
    if untied_x and untied_y:
        net_concordant = (grid * (concordant - discordant)).sum()
        tau_b = float(np.clip(net_concordant / np.sqrt(untied_x * untied_y), -1, 1))
    return pa.table(
        {
            "a": [key[0]],
            "b": [key[1]],
            "n": [int(n)],
            "tau_b": pa.array([tau_b], pa.float64()),
        }
    )
