"""Spark session utilities."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

# These settings reduce overhead for long-running jobs with many small batches. They do not affect results.
RECOMMENDED_SETTINGS = {
    # A batch generates more classes than the default cache size of 100, which would force recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Result = TypeVar("Result")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. If any action fails, the first error is raised after all have finished.
    Actions inherit the caller's job group, so stopping a streaming query cancels them too.
    """

    def run_action(action: Callable[[], Result]) -> Result:
        # New threads have no active session, which Spark needs to look up connectors.
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per action, since each wrapper holds one mutable copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
