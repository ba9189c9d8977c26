"""Concurrent submission of independent Spark actions, so that small jobs do not queue up."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently[K, V](
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run the actions in a thread pool; if any fails, raise its error after all have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
