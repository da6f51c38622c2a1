"""Parallelism helpers for choosing task counts and running independent Spark jobs concurrently."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6


class TaskSize(NamedTuple):
    """Bounds on work per task: the minimum that justifies its overhead and the maximum it can handle."""

    at_least: int
    at_most: int


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, total_size: int, task_size: TaskSize) -> int:
    """Choose the number of tasks for a stage that holds its input in memory, such as an MLlib stage."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_size // task_size.at_least
    )
    return max(1, usable_cores, math.ceil(total_size / task_size.at_most))


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and scratch scope; return results in order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
        return [future.result() for future in futures]
