"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run the actions concurrently and return their results in order.

    A small dimension can't saturate a cluster, so it is best built in parallel with a large one.
    The actions inherit the caller's job group and scratch scope. All of them finish before the
    first failure is raised.
    """
    spark = SparkSession.active()
    # Each wrapper gets its own copy of the caller's local properties, since Spark adds a query's
    # execution id to them.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
