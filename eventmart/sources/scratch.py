"""Scratch space on the cluster's shared storage, which survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from eventmart.sources.locations import Location, TempFolder

Store = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that one gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="eventmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame backed by those files.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size statistics.
    """
    return write_and_read(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with TempFolder(Location(spark, shared_folder(spark))) as folder:
        root = str(folder)
        yield lambda rows: write_and_read(rows, f"{root}/{uuid.uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from their lineage."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
