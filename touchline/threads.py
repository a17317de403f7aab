"""Submit independent Spark jobs concurrently, so the cluster is not idle while waiting for straggler tasks."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(pool: Executor, spark: SparkSession, job: Callable, *arguments) -> Future:
    """Submit `job` to the pool, inheriting the caller's job group and tags so it can be cancelled through them."""
    return pool.submit(inheritable_thread_target(spark)(job), *arguments)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run `jobs` concurrently and return their results. If one fails, its error is raised after all have finished."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [submit(pool, spark, job) for job in jobs]
    return [future.result() for future in futures]
