"""Run independent Spark actions concurrently, so one job's final tasks overlap the next job."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize an action across threads: the first caller runs it while the others block."""
    lock = threading.Lock()
    cached_action = cache(action)

    def wrapper() -> Result:
        with lock:
            return cached_action()

    return wrapper
