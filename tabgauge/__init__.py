"""Data validation, drift analysis and classifier evaluation for tables of any size, on Spark."""

from tabgauge.limits import Limits
from tabgauge.roles import Roles

__all__ = ["Limits", "Roles"]
