"""Submit a few independent Spark jobs concurrently, so that small jobs don't block each other."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    job: Callable[[Item], Result], items: Sequence[Item], spark: SparkSession
) -> list[Result]:
    """Run ``job`` for all items concurrently, under the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(len(items) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
