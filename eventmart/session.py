"""Spark session tuning and concurrent job execution.

These settings do not affect results. They never override a value set on the session, and are unset after use.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults for the CLI.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Defaults for all streaming queries. Use RocksDB because per-user or per-content state does not fit on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "eventmart") -> SparkSession:
    """Return the active session, or create one with the Spark UI disabled."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def using_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def optimize_small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that avoids launching one listing task per path and one read task per 32 files."""
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return using_defaults(spark, defaults)


def allow_subset_key_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that avoids reshuffling tables already partitioned by a subset of the join keys.

    Do not run ``salted_join`` inside it, since Spark could then ignore the salt when partitioning.
    """
    return using_defaults(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def run_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark jobs concurrently so that a small job does not leave the cluster idle."""
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inherit_context(job), item) for item in items]
        return [future.result() for future in futures]
