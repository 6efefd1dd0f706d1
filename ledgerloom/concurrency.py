"""Submit independent Spark jobs concurrently so that small tables don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def parallel_map(
    spark: SparkSession, items: Iterable[Item], func: Callable[[Item], Result]
) -> list[Result]:
    """Map `func` over `items` concurrently, preserving order. A failure is raised only after all calls finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run `jobs` concurrently and return their results in input order."""
    return parallel_map(spark, jobs, lambda job: job())
