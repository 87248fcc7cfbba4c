"""Run independent Spark actions concurrently to make use of idle executor cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 4


def run_concurrently[Result](
    spark: SparkSession,
    *actions: Callable[[], Result],
    max_workers: int = _MAX_CONCURRENCY,
) -> list[Result]:
    """Run ``actions`` concurrently in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
