"""Spark session helpers for running the jobs. The library itself works with any session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads that repeat per period or batch reuse their generated code only if all of it stays cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with ``cores`` local threads, or on the cluster specified by spark-submit."""
    builder = SparkSession.builder.appName("dimhistory").config(map=SETTINGS)
    if cores:
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
    return builder.config(map=settings or {}).getOrCreate()


def run_concurrently(
    spark: SparkSession, func: Callable, arg_tuples: Iterable[tuple]
) -> list:
    """Run independent ``func(*args)`` calls in a thread pool, so their stages can use otherwise idle executors."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), *args)
            for args in arg_tuples
        ]
    return [future.result() for future in futures]
