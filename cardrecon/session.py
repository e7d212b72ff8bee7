"""Spark session setup for the CLI and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def build_session(app_name: str = "cardrecon") -> SparkSession:
    """Build a UTC session. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site of every column doubles the time it takes to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle.

    Results are returned in the order of `actions`. A failure is raised after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
