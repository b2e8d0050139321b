"""Utilities for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from eventmart.sources.locations import Location
from eventmart.sources.scratch import scratch_path

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")

# Approximate bytes of text a task processes at once. A longer text starts a new batch and is never split.
BATCH_BYTES = 3 << 20

BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_worker_cache: dict[Hashable, object] = {}
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the application's Python workers via shared scratch storage."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(files("eventmart"), "eventmart"):
                archive.writestr(name, source)
        target = Location(spark, scratch_path(spark, "eventmart") + ".zip")
        target.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(str(target))
        _shipped_app_ids.add(sc.applicationId)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size so batches rarely need re-splitting in Python, unless a limit is already set.

    Each batch is copied off-heap several times in transit. The setting is not restored, because plans run lazily.
    """
    if spark.conf.get(BATCH_LIMIT_SETTING, None) is None:
        spark.conf.set(BATCH_LIMIT_SETTING, BATCH_BYTES * 15 // 16)


@contextmanager
def task_memory(keeps: Hashable = None) -> Iterator[None]:
    """Manage memory for one task in a Python worker, which Spark reuses across jobs.

    On entry, evicts anything :func:`get_or_build_cached` stored under a key other than ``keeps``. On exit, releases
    unused memory from the default Arrow and system memory pools.
    """
    _clear_cache_on_miss(keeps)
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    keeps: Hashable = None,
) -> DataFrame:
    """Apply ``func`` via ``mapInArrow`` inside :func:`task_memory`, on batches bounded by ``text`` byte size."""

    def process_partition(batches: Batches) -> Batches:
        with task_memory(keeps):
            yield from func(_split_batches(batches))

    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def get_or_build_cached(key: Hashable, build: Callable[[], Built]) -> Built:
    """Return the value for ``key`` from this worker's single-entry cache, calling ``build`` on a miss."""
    _clear_cache_on_miss(key)
    if key not in _worker_cache:
        _worker_cache[key] = build()
    return _worker_cache[key]


def slice_by_text_bytes(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of ``texts`` of about ``BATCH_BYTES`` each."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive, non-empty slices whose total weight exceeds ``limit`` by at most their first weight."""
    starts = find_run_starts(np.cumsum(weights, dtype=np.int64) // limit)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    ]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` in a zero-copy Arrow binary array whose elements are delimited by ``offsets``."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending at the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _clear_cache_on_miss(key: Hashable) -> None:
    if key not in _worker_cache:
        _worker_cache.clear()


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"]):
            yield batch[row_slice]


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()
