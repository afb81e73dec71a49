"""Helpers for creating a Spark session and sharing it between independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Speculative execution would duplicate a task's calls to external services.
    "spark.speculation": "false",
    # Jobs share many stages, and the default codegen cache is too small to hold their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "adlantern", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the config the jobs require. Other settings come from the cluster."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which determines how widely skewed keys are distributed."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently to avoid leaving executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
