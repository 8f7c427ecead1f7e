"""Thresholds for validation warnings, failures and drift detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Limits:
    """Default thresholds. Jobs take an instance; operators take only the threshold they need."""

    # Single-table checks.
    special_share: float = 0.001
    rare_type_share: tuple[float, float] = (0.01, 0.1)
    duplicate_share: float = 0.05
    feature_power: float = 0.8
    association: float = 0.9

    # Train/test checks.
    size_ratio: float = 0.01
    leaked_row_share: float = 0.05
    power_change: float = 0.2
    train_power: float = 0.7
    feature_drift: float = 0.2
    label_drift: float = 0.15
    multivariate_drift: float = 0.25

    # Drift of current data from a baseline.
    significance: float = 0.05
    drift_distance: float = 0.1
    drifted_column_share: float = 0.5
    missing_share_rise: float = 0.05
