"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a small number of actions, one thread each, and return their results in input order.

    The threads inherit the caller's job group.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        return [
            future.result()
            for future in [pool.submit(action) for action in thread_targets]
        ]
