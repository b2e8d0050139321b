"""Support for multi-step jobs that materialize each step before starting the next."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from eventmart.session import using_defaults
from eventmart.sources.scratch import Store, intermediate_tables


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a step's result in shared scratch storage until the context exits.

    Losing an executor then recomputes at most one step, so shuffle files are cleaned up as soon as a step is written.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with using_defaults(spark, cleanup_conf), intermediate_tables(spark) as store:
        yield store
