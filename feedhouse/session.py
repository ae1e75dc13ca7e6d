"""Utilities for Spark session creation, concurrent job submission and broadcast variables."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by large accounts, even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries have no watermark, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("feedhouse")
        .config(map=merged_settings)
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all jobs to finish before raising the first failure, if any. The jobs inherit the
    caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


class BroadcastTuple:
    """Broadcast wrapper for a named tuple of bounded size, which tasks access through ``value``.

    Broadcasts pickle classes by reference, and this package is not installed on executors. Only
    the field values are therefore broadcast, and the class is serialized with the task closure.
    """

    def __init__(self, spark: SparkSession, value: tuple):
        self._kind = type(value)
        self._fields = spark.sparkContext.broadcast(tuple(value))

    @property
    def value(self) -> Any:
        """The named tuple, rebuilt from the broadcast field values."""
        return self._kind(*self._fields.value)

    def destroy(self) -> None:
        """Release the broadcast on the driver and executors. It cannot be used afterwards."""
        self._fields.destroy()
