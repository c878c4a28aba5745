"""Concurrent training of independent models."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Setting = TypeVar("Setting")
Result = TypeVar("Result")

# An iterative fit leaves the cluster idle between stages; running several improves utilization.
PARALLEL_FITS = 3


def fit_concurrently(
    spark: SparkSession,
    fit_fn: Callable[[Setting], Result],
    settings: Iterable[Setting],
    parallelism: int = PARALLEL_FITS,
) -> list[Result]:
    """Run ``fit_fn`` on each setting concurrently and return the results in input order.

    Worker threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]
