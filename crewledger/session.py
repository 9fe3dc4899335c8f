"""Recommended Spark session configuration and job sizing settings."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_ROWS_KEY = "spark.crewledger.broadcastRows"
SLICE_ROWS_KEY = "spark.crewledger.sliceRows"
TASK_ROWS_KEY = "spark.crewledger.taskRows"
BATCH_BYTES_KEY = "spark.crewledger.streamBatchBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Streaming queries keep one state row per key indefinitely, so store state on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For steps that materialize their results and so never reuse a shuffle. Shuffle files are deleted as each step ends
# instead of at the driver's next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

RECOMMENDED_SETTINGS = {
    **STATE_STORE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs share most of their stages; a larger codegen cache lets each compile only once per application.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAppName("crewledger")
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[str], object], names: Collection[str]
) -> None:
    """Call ``func`` for each name in its own thread, so that the Spark jobs share the cluster, and wait for all."""
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(func), name) for name in names
        ]:
            future.result()


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "250000"))


def slice_rows(spark: SparkSession) -> int:
    """Return how many rows of one key, or of one ordered operation, a single task should handle."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "50000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task, across keys, when grouping or sorting a full history table."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per streaming micro-batch, which bounds reprocessing after a restart."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(64 << 30)))
