"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_WORKERS = 16


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_WORKERS,
) -> list[Result]:
    """Apply ``action`` to each item in threads that inherit the caller's job group and tags.

    Results are returned in input order. On failure, pending tasks are cancelled and running
    tasks finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrapping per item gives each thread its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions concurrently, with the same semantics as ``parallel_map``."""
    return parallel_map(spark, lambda action: action(), actions)
