"""Run the library's NumPy routines on executors that do not have tabgauge installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value instead of by reference, so tasks include their code."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
