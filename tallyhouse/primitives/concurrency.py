"""Run independent job steps concurrently so that small steps do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps in threads and return their results in order. Errors are raised only after all steps finish."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def shared(step: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``step`` on first use and caches its result."""
    lock, cached_step = Lock(), cache(step)

    def get_result() -> Result:
        with lock:
            return cached_step()

    return get_result
