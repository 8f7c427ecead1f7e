"""Measure model degradation under simulated feature drift to help decide when to retrain."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from tabgauge.functions.columns import column
from tabgauge.operators.dataset import add_noise, scale_columns
from tabgauge.operators.forest import ForestSettings, fit_forest, filter_trainable_rows
from tabgauge.operators.reshape import alias_columns, union_all
from tabgauge.operators.splits import ordered_sides
from tabgauge.roles import Roles
from tabgauge.scale.reuse import materialize


def drift_impact(
    table: DataFrame,
    roles: Roles,
    scale_factors: Mapping[str, float],
    noise_stddevs: Mapping[str, float],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest on older rows and evaluate it on newer rows with and without simulated drift.

    Returns one ``scenario`` per feature in ``scale_factors`` or ``noise_stddevs``, plus ``none``
    and ``all``. Each row includes the ``accuracy`` and the ``changed_share``: the fraction of
    predictions that differ from the no-drift baseline.
    """
    required_cols = [
        column(name) for name in (roles.index, *roles.numeric, roles.label)
    ]
    reference, current = (
        filter_trainable_rows(side, roles).select(required_cols)
        for side in ordered_sides(table, [roles.index])
    )
    model = fit_forest(reference, roles, settings)
    n_ref = reference.count()
    baseline_df = materialize(
        model.predict(current).withColumnRenamed("predicted", "_before")
    )

    def evaluate_scenario(scenario: str, drift_cols: set[str]) -> DataFrame:
        scaled_df = scale_columns(
            baseline_df, {c: scale_factors[c] for c in scale_factors if c in drift_cols}
        )
        drifted_df = add_noise(
            scaled_df,
            {c: noise_stddevs[c] for c in noise_stddevs if c in drift_cols},
            roles.index,
        )
        predicted = col("predicted")
        n_cur = count("*")
        metrics = {
            "scenario": lit(scenario),
            "n_ref": lit(n_ref).cast("long"),
            "n_cur": n_cur,
            "accuracy": try_divide(count_if(predicted == column(roles.label)), n_cur),
            "changed_share": try_divide(count_if(predicted != col("_before")), n_cur),
        }
        return model.predict(drifted_df).agg(*alias_columns(metrics))

    single_feature_scenarios = {
        name: {name} for name in (*scale_factors, *noise_stddevs)
    }
    scenarios = {
        "none": set(),
        **single_feature_scenarios,
        "all": set(single_feature_scenarios),
    }
    return union_all(evaluate_scenario(*scenario) for scenario in scenarios.items())
