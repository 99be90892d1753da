"""Run independent writes concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 4


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps in a thread pool and return their results in input order.

    This lets one step's tasks use cores left idle by another's final stages. All steps finish
    before the first failure is raised, and each inherits the caller's job group and scratch run.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, step) for step in thread_targets]
    return [future.result() for future in futures]
